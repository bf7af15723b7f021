"""Toxicity scoring with a support vector machine and a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernels of their words. A Nystroem
approximation on a few hundred landmark words reduces a sentence's margin to a sum over its words,
so a task evaluates the kernel once per distinct word, regardless of corpus size.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.learning import (
    LinearModel,
    fit_logistic,
    fit_svm,
    sample_labelled_docs,
    sigmoid,
)
from rollbook.llm.string_kernel import Landmarks
from rollbook.llm.texts import map_text_chunks, map_texts

# Longer words and sentences are split into chunks of these sizes.
_WORD_LETTERS, _SENTENCE_WORDS = 24, 32
_LETTERS = re.compile(rf"[^\W\d_]{{1,{_WORD_LETTERS}}}")
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_SPELLED_OUT = re.compile(r" [^\w\s]?(?:\w[^\w\n]{1,3}){2,}\w\b")

_TOXIC_SENTENCES, _CLEAN_SENTENCES = 6, 2
# Sentences above this margin are considered potentially toxic.
_SUSPECT_MARGIN = -0.5
_MAX_CUES = 5000
_MAX_CACHED_WORDS = 500_000
_SENTENCE_BATCH_SIZE = 200

Sentence = list[str]
# Returns one score per sentence; higher means more toxic.
SentenceScorer = Callable[[list[Sentence]], np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and training sample size for the toxicity model."""

    # Maximum number of labelled training documents. Only a few sentences of each are used.
    sample_rows: int = 10_000
    landmarks: int = 320
    penalty: float = 0.1


def split_sentences(text: str) -> list[Sentence]:
    """Tokenize text into sentences of distinct lowercase words, undoing simple obfuscation.

    Spaced-out letters are joined. A word with embedded digits or symbols yields both the word
    without them and its separate parts.
    """
    padded = f" {text.lower()}".replace("\n", "\n ")
    normalized = _SPELLED_OUT.sub(lambda match: " " + "".join(match[0].split()), padded)
    sentences = []
    for sentence in _SENTENCE_END.split(normalized):
        words = []
        for token in dict.fromkeys(sentence.split()):
            if token.isalpha() and len(token) <= _WORD_LETTERS:
                words.append(token)
            elif len(parts := _LETTERS.findall(token)) > 1:
                variants = [*_LETTERS.findall("".join(parts)), *parts]
                words += [word for word in dict.fromkeys(variants) if len(word) > 2]
            else:
                words += parts
        for start in range(0, len(words), _SENTENCE_WORDS):
            sentences.append(words[start : start + _SENTENCE_WORDS])
    return sentences


class SentenceClassifier:
    """Scores sentences by SVM margin: about 1 or more if toxic, about -1 if clean."""

    def __init__(self, landmarks: Landmarks, svm: LinearModel):
        self._landmarks, self._machine = landmarks, svm
        self._word_scores: dict[str, float] = {}

    @classmethod
    def fit(
        cls,
        toxic: Sequence[Sentence],
        clean: Sequence[Sentence],
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "SentenceClassifier":
        """Train on labelled sentences, augmenting the toxic ones with random letter insertions."""
        landmarks = _choose_landmarks(toxic, clean, settings.landmarks)
        sentences = [*toxic, *_augment_with_insertions(toxic), *clean]
        nystroem = landmarks.nystroem_map()
        features = np.empty((len(sentences), nystroem.shape[1]), np.float32)
        for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
            batch = slice(start, start + _SENTENCE_BATCH_SIZE)
            word_kernels = landmarks.kernel(list(chain.from_iterable(sentences[batch])))
            features[batch] = (
                _sum_by_sentence(word_kernels, sentences[batch]) @ nystroem
            )
        svm = fit_svm(
            features, np.arange(len(sentences)) < 2 * len(toxic), settings.penalty
        )
        return cls(landmarks, LinearModel(nystroem @ svm.weights, svm.bias))

    def __call__(self, sentences: list[Sentence]) -> np.ndarray:
        cache = self._word_scores
        words = list(chain.from_iterable(sentences))
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        uncached = [word for word in dict.fromkeys(words) if word not in cache]
        blocks = self._landmarks.kernel_blocks(uncached)
        scores = np.concatenate([block @ self._machine.weights for block in blocks])
        cache.update(zip(uncached, scores.tolist()))
        word_scores = np.fromiter(map(cache.__getitem__, words), float, len(words))
        return _sum_by_sentence(word_scores, sentences) + self._machine.bias


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and a calibration model from a text's margins to toxicity log-odds."""

    classifier: SentenceClassifier
    calibration: LinearModel

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic, or 0 if it is null or has no letters."""
        classifier = self.classifier
        calibration = self.calibration

        def predict_probabilities(texts: list[bytes]) -> list[float]:
            return [
                (
                    float(sigmoid(calibration(_summarize_margins(margins))))
                    if len(margins)
                    else 0.0
                )
                for _, margins in _score_sentences(texts, classifier)
            ]

        return map_text_chunks(predict_probabilities, "double")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on document ``labels`` (``doc_id``, ``toxic``). Documents may be single sentences.

    Uses multiple-instance learning: every sentence of a clean text is clean, but only a few of a
    toxic text are toxic. These are first identified by words that are rare in clean texts, then
    reselected by an initial classifier. Null labels are ignored, and duplicate texts count once.
    A model trained without labels scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", settings.sample_rows)
    initial_model = SentenceClassifier.fit(
        *_select_training_sentences(sample, _build_cue_scorer(sample)), settings
    )
    training_set = _select_training_sentences(
        sample, lambda sentences: initial_model(sentences) - _SUSPECT_MARGIN
    )
    classifier = SentenceClassifier.fit(*training_set, settings)

    def summarize_texts(texts: list[bytes]) -> list[np.ndarray]:
        return [
            _summarize_margins(margins)
            for _, margins in _score_sentences(texts, classifier)
        ]

    summary = map_text_chunks(summarize_texts, "array<double>").alias("summary")
    examples = (
        sample.select("doc_id", "label", summary)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    features = np.reshape(
        examples["summary"], (-1, len(_summarize_margins(np.empty(0))))
    )
    return ToxicityModel(
        classifier, fit_logistic(features, np.array(examples["label"]), 0.5)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any existing column of that name."""
    return docs.withColumn("toxicity", model.score())


def _score_sentences(
    texts: list[bytes], scorer: SentenceScorer
) -> Iterator[tuple[list[Sentence], np.ndarray]]:
    """Return each text's sentences and their scores from ``scorer``."""
    tokenized = [split_sentences(text.decode(errors="replace")) for text in texts]
    scores = scorer(list(chain.from_iterable(tokenized)))
    return zip(
        tokenized,
        np.split(scores, np.cumsum([len(sentences) for sentences in tokenized])),
    )


def _summarize_margins(margins: np.ndarray) -> np.ndarray:
    """Build features from the top two margins and the soft count and share of toxic sentences."""
    excess = np.sort(np.append(np.maximum(margins - _SUSPECT_MARGIN, 0), [0, 0]))
    soft_count = np.minimum(excess, 1).sum()
    return np.append(
        np.log1p([*excess[-2:], soft_count]), np.sqrt(soft_count / len(excess))
    )


def _sum_by_sentence(
    word_values: np.ndarray, sentences: Sequence[Sentence]
) -> np.ndarray:
    lengths = np.fromiter(map(len, sentences), int, len(sentences))
    return np.add.reduceat(word_values, lengths.cumsum() - lengths)


def _build_cue_scorer(sample: DataFrame) -> SentenceScorer:
    """Build a scorer that rates a sentence by its word most overrepresented in toxic texts."""
    n_texts, n_toxic = sample.agg(F.count("*"), F.count_if("label")).first()
    prior = (n_toxic + 1) / (n_texts + 2)

    def get_distinct_words(text: bytes) -> list[str]:
        return list(
            set(chain.from_iterable(split_sentences(text.decode(errors="replace"))))
        )

    toxic_count = F.count_if("label")
    clean_count = F.count_if(~F.col("label"))
    rate = (toxic_count + prior) / (toxic_count + clean_count + 1)
    log_likelihood_ratio = toxic_count * F.log(rate / prior) + clean_count * F.log(
        (1 - rate) / (1 - prior)
    )
    top_cues = (
        sample.select(
            "label",
            F.explode(map_texts(get_distinct_words, "array<string>")).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.when(
                (toxic_count > 1) & (rate > (1 + prior) / 2), log_likelihood_ratio
            ).alias("surprise")
        )
        .dropna()
        .orderBy(F.desc("surprise"), "word")
        .limit(_MAX_CUES)
    )
    cue_scores = dict(top_cues.collect())
    return lambda sentences: np.array(
        [max(cue_scores.get(word, 0.0) for word in sentence) for sentence in sentences]
    )


def _select_training_sentences(
    sample: DataFrame, scorer: SentenceScorer
) -> tuple[list[Sentence], list[Sentence]]:
    """Select high-scoring sentences from toxic texts and hard negatives from clean texts."""

    def get_top_sentences(texts: list[bytes]) -> list[list[tuple[str, bool]]]:
        return [
            [
                (" ".join(sentences[i]), bool(scores[i] > max(scores.max() / 4, 0)))
                for i in np.argsort(-scores, kind="stable")[:_TOXIC_SENTENCES]
            ]
            for sentences, scores in _score_sentences(texts, scorer)
        ]

    top_sentences = map_text_chunks(
        get_top_sentences, "array<struct<words: string, stands_out: boolean>>"
    )
    is_high_scoring = F.col("sentence.stands_out")
    selected = (
        sample.select("label", F.posexplode(top_sentences).alias("place", "sentence"))
        .filter(
            F.when(F.col("label"), is_high_scoring).otherwise(
                F.col("place") < _CLEAN_SENTENCES
            )
        )
        .groupBy("sentence.words")
        .agg(F.min("label").alias("label"))
    )
    labelled = sorted(selected.collect())
    return (
        [words.split() for words, label in labelled if label],
        [words.split() for words, label in labelled if not label],
    )


def _choose_landmarks(
    toxic: Sequence[Sentence], clean: Sequence[Sentence], n: int
) -> Landmarks:
    """Choose typical toxic words as landmarks, reserving a quarter for similar clean words."""
    toxic_counts, clean_counts = (
        Counter(chain.from_iterable(group)) for group in (toxic, clean)
    )
    clean_weight = 2 * len(toxic) / max(len(clean), 1)
    scores = {
        word: count - clean_weight * clean_counts[word]
        for word, count in toxic_counts.items()
    }
    toxic_words = [
        word
        for word in sorted(scores, key=scores.get, reverse=True)
        if scores[word] > 0
    ]
    toxic_words = toxic_words[: n - n // 4]
    clean_words = sorted(clean_counts.keys() - toxic_words)
    blocks = Landmarks(toxic_words).kernel_blocks(clean_words)
    similarity = np.concatenate([block.max(axis=1, initial=0) for block in blocks])
    confusion_risk = similarity**2 * np.sqrt(
        [clean_counts[word] for word in clean_words]
    )
    return Landmarks(
        [
            *toxic_words,
            *(
                clean_words[i]
                for i in np.argsort(-confusion_risk, kind="stable")[: n // 4]
            ),
        ]
    )


def _augment_with_insertions(sentences: Sequence[Sentence]) -> list[Sentence]:
    rng = np.random.default_rng(0)

    def insert_letter(word: str) -> str:
        position, letter = divmod(int(rng.integers(26 * len(word))), 26)
        return f"{word[: position + 1]}{chr(ord('a') + letter)}{word[position + 1 :]}"

    return [
        [insert_letter(word) if len(word) > 3 else word for word in words]
        for words in sentences
    ]

"""Check the string kernel against its definition, and the toxicity classifier on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm import string_kernel
from rollbook.llm.queries import toxicity_scores
from rollbook.llm.toxicity import score_toxicity, split_sentences, train_toxicity
from tests.llm.prose import documents, generate_text
from tests.support import create_dataframe, index_rows_by

INSULTS = ["nitwit", "dunderhead", "blockhead", "numbskull", "lummox"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_words(rng, words, num_sentences: int = 6) -> str:
    tokens = generate_text(rng, num_sentences).split()
    for word in words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def scores_of(spark):
    rng = random.Random(5)
    texts = [
        generate_text_with_words(
            rng, rng.sample(INSULTS, rng.randint(1, 3) * (doc_id % 4 == 0))
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)]
    docs = documents(
        spark, [*enumerate(texts), (400, None), (401, ""), (0, texts[0]), (None, "x")]
    )
    model = train_toxicity(
        docs,
        create_dataframe(spark, [*labels, (1, None), (None, 1), (0, 0)], LABELS_SCHEMA),
    )

    def score_texts(texts: list) -> list[float]:
        scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
        return [
            score
            for _, score in sorted(scored_df.select("doc_id", "toxicity").collect())
        ]

    return score_texts


def test_separates_unseen_clean_and_toxic_texts(scores_of, chance):
    clean = [
        generate_text(chance, num_sentences) for num_sentences in (1, 3, 10, 100) * 10
    ]
    toxic = [
        generate_text_with_words(chance, chance.sample(INSULTS, 2)) for _ in range(40)
    ]
    scores = scores_of(clean + toxic)
    assert max(scores[:40]) < 0.3 < 0.7 < min(scores[40:])


def test_detects_insults_obfuscated_with_spaces_or_extra_characters(scores_of, chance):
    obfuscated = [
        ["n i t w i t", "L U M M O X"],
        ["b.l.o.c.k.h.e.a.d", "numb*skull"],
        ["dunderxhead", "blockheead"],
        ["num8bskull", "you,nitwit"],
    ]
    assert (
        min(
            scores_of([generate_text_with_words(chance, words) for words in obfuscated])
        )
        > 0.7
    )


def test_detects_toxicity_at_end_of_long_text_and_scores_empty_texts_zero(
    scores_of, chance
):
    long_text = generate_text(chance, 5000)
    scores = scores_of(
        [
            f"{long_text} You nitwit. Utter lummox!",
            long_text,
            "x" * 100_000,
            None,
            "",
            "1 ?",
        ]
    )
    assert scores[0] > 0.7 > max(scores[1:3])
    assert scores[3:] == [0, 0, 0]


def test_returns_neutral_score_when_trained_without_labels(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, create_dataframe(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).count() == 0
    assert (
        score_toxicity(documents(spark, [(1, "some words")]), model).first().toxicity
        == 0.5
    )


def test_ranks_held_out_toxic_documents_above_clean_ones(spark, sample):
    rows_by_id = index_rows_by(toxicity_scores(spark, sample), "doc_id")
    assert len(rows_by_id) == 1000
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row["predicted"] == (0.7 <= row["score"] <= 1)
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    labeled = [(rows_by_id[row["doc_id"]], row["toxic"]) for row in labels]
    clean_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row, label in labeled
                if row["held_out"] and label == target
            ]
        )
        for target in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (clean_scores >= 0.7).mean() < 0.03


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skipped
                )
        return weights

    def compute_kernel(a: Counter, b: Counter) -> float:
        norms = math.hypot(*a.values()) * math.hypot(*b.values())
        return (
            sum(weight * b[key] for key, weight in a.items()) / norms
        ) ** string_kernel.DEGREE

    words = [*INSULTS, "nitxwit", "a", "banana", "éßé", "zzzz"]
    landmarks = string_kernel.Landmarks(words[:8])
    expected = np.array(
        [
            [
                compute_kernel(extract_features(a), extract_features(b))
                for b in words[:8]
            ]
            for a in words
        ]
    )
    assert landmarks.kernel(words) == pytest.approx(expected)
    projected = landmarks.kernel(words[:8]) @ landmarks.nystroem_map()
    assert projected @ projected.T == pytest.approx(expected[:8])


def test_splits_sentences_and_normalizes_obfuscated_words():
    assert split_sentences("You d o l t! Well-read, read read.\n42\nÉ") == [
        ["you", "dolt"],
        ["wellread", "well", "read", "read"],
        ["é"],
    ]

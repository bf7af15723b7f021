"""Document quality scoring that combines a text classifier with site-level priors.

The classifier outputs a log likelihood ratio for each text (``evidence``). The prior is the rate of
high-quality documents under the same host and path. That rate is a beta posterior: each path is
shrunk towards its host and each host towards the corpus, with prior strengths estimated from the
between-site variance (hierarchical empirical Bayes).
"""

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.choices import ColumnOrName
from rollbook.llm.learning import LinearModel, fit_logistic, sample_labelled_docs
from rollbook.llm.rows import join_materialized, row_key, exclude_rows
from rollbook.llm.texts import map_text_chunks, hash_shingles, hash_words
from rollbook.scratch import materialize

# Character classes whose relative frequencies are used as classifier features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#$%&*+<=>@^_|~",
    "!?",
    ".",
    ",",
    "\n",
)
_IN_CLASS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ]
)
# Knots for the piecewise linear expansion of the text statistics, which all lie in [0, 1].
_KNOTS = np.array([0, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8])

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e12
# Clamp site priors away from 0 and 1 so that text evidence can always outweigh them.
_MIN_SHARE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on text statistics, with the log odds of its training labels."""

    classifier: LinearModel
    label_log_odds: float

    def evidence(self) -> Column:
        """Return the log likelihood ratio that ``text`` is high quality."""
        classifier = self.classifier
        label_log_odds = self.label_log_odds
        return map_text_chunks(
            lambda texts: classifier(_extract_features(texts)) - label_log_odds,
            "double",
        )


def train_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on at most ``sample_rows`` of ``labels`` (``doc_id``, ``quality``: 1 is high quality).

    Null labels are ignored and texts are deduplicated. Without labels, the evidence is always 0.
    """
    sample = sample_labelled_docs(docs, labels, "quality", sample_rows)
    features = map_text_chunks(
        lambda texts: list(_extract_features(texts)), "array<double>"
    ).alias("features")
    examples = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    is_good = examples["label"].to_numpy()
    flat_features = examples["features"].combine_chunks().flatten().to_numpy()
    classifier = fit_logistic(
        flat_features.reshape(-1, _extract_features([b""]).size), is_good, 0.01
    )
    return QualityModel(
        classifier, math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, probability of being high quality (``score``) and ``kept`` flag.

    The output also includes ``evidence``, ``host_prior``, ``path_prior`` and ``row_key``.
    ``path`` identifies a section of the host, such as the first URL path segment. Priors are
    leave-one-out. A null host or path is treated as an empty string. Null or blank texts score 0
    and do not contribute to site priors. Duplicate rows are all counted and get identical results.
    """
    site_cols = [
        F.concat_ws("", host).alias("host"),
        F.concat_ws("", path).alias("path"),
    ]
    evidence = F.when(
        F.col("text").cast("string").rlike(r"\S"), model.evidence()
    ).alias("evidence")
    evidence_df = materialize(docs.select(row_key(), *site_cols, evidence), "evidence")

    text_prob = _sigmoid(F.col("evidence") + model.label_log_odds)
    path_stats = (
        evidence_df.dropna(subset="evidence")
        .groupBy("host", "path")
        .agg(
            F.count("*").cast("double"), F.sum(text_prob), F.sum(text_prob * text_prob)
        )
        .toDF("host", "path", "n", "good", "squares")
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = materialize(_aggregate_by_host(path_stats), "hosts")
    global_prior, host_strength, path_strength = _fit_priors(host_stats)

    def shrink_to_prior(
        count_col: str, good_col: str, prior: Column | float, strength: float
    ) -> Column:
        return (F.col(good_col) - text_prob + prior * strength) / (
            F.col(count_col) - 1 + strength
        )

    host_prior = shrink_to_prior("host_n", "host_good", global_prior, host_strength)
    path_prior = shrink_to_prior("n", "good", host_prior, path_strength)
    prior = F.least(F.greatest(path_prior, F.lit(_MIN_SHARE)), F.lit(1 - _MIN_SHARE))
    score = F.coalesce(
        _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))), F.lit(0.0)
    )
    site_stats = join_materialized(
        path_stats, host_stats.select("host", "host_n", "host_good"), ["host"]
    )
    return join_materialized(
        evidence_df, materialize(site_stats, "sites"), ["host", "path"], "left"
    ).select(
        "row_key.doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "evidence",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged and including duplicates."""
    scores = score_quality(docs, model, host, path, threshold)
    return exclude_rows(docs, scores.filter(~F.col("kept")))


def _compute_text_stats(text: bytes) -> list[float]:
    """Compute character class ratios, repetition ratios, and word and text length statistics."""
    size = len(text) + 1
    words = hash_words(text)
    lines = text.splitlines()
    class_counts = _IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_words = len(words) + 1
    ratios = [
        *class_counts / size,
        (len(words) - len(hash_shingles(words, 1))) / n_words,
        max(len(words) - 2 - len(hash_shingles(words, 3)), 0) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / size,
    ]
    return [
        *np.sqrt(ratios),
        min(4 * n_words / size, 1),
        min(math.log(n_words) / 10, 1),
    ]


def _extract_features(texts: list[bytes]) -> np.ndarray:
    stats = np.array([_compute_text_stats(text) for text in texts])
    return np.maximum(stats[:, :, None] - _KNOTS, 0).reshape(len(texts), -1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    n_docs, n_good = F.col("n"), F.col("good")
    return path_stats.groupBy("host").agg(
        F.sum(n_docs).alias("host_n"),
        F.sum(n_good).alias("host_good"),
        F.count("*").alias("n_paths"),
        F.sum("squares").alias("squares"),
        F.sum(n_good * n_good / n_docs).alias("path_squares"),
        F.sum(n_docs * n_docs).alias("squared_sizes"),
    )


def _fit_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate of high-quality documents and the host and path prior strengths.

    Each strength is the document-level variance divided by the variance of the true site rates.
    Variance components are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    host_size = F.col("host_n")
    host_good = F.col("host_good")
    sums = host_stats.agg(
        F.count("*").alias("n_hosts"),
        *(F.sum(name).alias(name) for name in host_stats.drop("host").columns),
        F.sum(host_good * host_good / host_size).alias("host_squares"),
        F.sum(F.col("squared_sizes") / host_size).alias("typical_sizes"),
        F.sum(host_size * host_size).alias("squared_host_sizes"),
    ).first()
    if not sums.n_hosts:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_variance(excess_squares: float, weight: float) -> float:
        return max(excess_squares, 0) / weight if weight > 1e-6 else 0.0

    n_docs = sums.host_n
    doc_variance = estimate_variance(
        sums.squares - sums.path_squares, n_docs - sums.n_paths
    )
    path_variance = estimate_variance(
        sums.path_squares
        - sums.host_squares
        - (sums.n_paths - sums.n_hosts) * doc_variance,
        n_docs - sums.typical_sizes,
    )
    expected_squares = (sums.n_hosts - 1) * doc_variance
    expected_squares += (
        sums.typical_sizes - sums.squared_sizes / n_docs
    ) * path_variance
    host_variance = estimate_variance(
        sums.host_squares - sums.host_good**2 / n_docs - expected_squares,
        n_docs - sums.squared_host_sizes / n_docs,
    )

    def compute_strength(site_variance: float) -> float:
        ratio = doc_variance / site_variance if site_variance else math.inf
        return min(max(ratio, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    return (
        sums.host_good / n_docs,
        compute_strength(host_variance),
        compute_strength(path_variance),
    )

"""Score text likelihood with language models trained on the corpus itself."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.context_tree import MAX_DEPTH, fit_byte_model
from rollbook.llm.tallies import UnitValues, count_units, sum_over_units
from rollbook.llm.texts import hash_words
from rollbook.scratch import materialize

_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = MAX_DEPTH,
    smoothing: float = 0.1,
    head_rows: int = 1_000_000,
) -> DataFrame:
    """Score every row with models trained on the rows where ``held_out`` is false or null.

    Returns ``doc_id``, ``held_out`` and the outputs of two models. A context-tree model over
    ``depth`` bytes produces ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``. A
    unigram baseline with additive ``smoothing`` produces ``base_score``, ``n_tokens``, ``n_known``
    (tokens seen in training) and ``train_tokens``. Both split the text into words, lowercase A-Z
    and append an end-of-text marker.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows count once per
    occurrence in both training and scoring. With no training rows, each byte costs eight bits. At
    most ``head_rows`` rows of each model are broadcast; the rest are joined.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    docs = docs.select("doc_id", is_held_out, "text")
    word_model, n_training_tokens = _fit_word_model(docs, smoothing)
    return sum_over_units(
        docs, [word_model, fit_byte_model(docs, depth)], head_rows
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("bigint"),
        F.lit(n_training_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(text: bytes) -> np.ndarray:
    return np.append(hash_words(text).view(np.int64), _END_TOKEN)


def _fit_word_model(docs: DataFrame, smoothing: float) -> tuple[UnitValues, int]:
    counts = materialize(count_units(docs, _tokenize), "words")
    is_known = F.col("count") > 0
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(is_known)
    ).first()
    probability = (F.col("count") + smoothing) / (
        n_tokens + smoothing * (vocab_size + 1)
    )
    value_cols = [
        F.log10(probability).alias("base_score"),
        is_known.cast("double").alias("n_known"),
    ]
    return (
        UnitValues(_tokenize, counts.select("unit", "seen", *value_cols), "n_tokens"),
        n_tokens,
    )

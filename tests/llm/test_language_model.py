"""Test the language models against reference implementations of their textbook definitions."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.language_model import score_texts
from rollbook.llm.queries import language_model_scores
from tests.llm.prose import documents, generate_text, tokenize_words


class SequentialContextTree:
    """Reference context-tree weighting (CTW) model, updated one bit at a time."""

    def __init__(self, depth: int):
        self.depth = depth
        # Per node: zero count, one count, and the KT, children's and weighted log probabilities.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def read(self, text: str | None, learn: bool) -> float:
        data = b"\xff" * self.depth + " ".join(tokenize_words(text)).encode() + b"\xff"
        return sum(
            self._bit(
                data[end - self.depth : end], f"{data[end]:08b}"[: bit_index + 1], learn
            )
            for end in range(self.depth, len(data))
            for bit_index in range(8)
        )

    def _bit(self, context: bytes, bits: str, learn: bool) -> float:
        bit, delta = int(bits[-1]), None
        for start in range(self.depth + 1):
            key = context[start:], bits[:-1]
            zeros, ones, log_kt, log_children, prev_log_weighted = self.nodes[key]
            log_kt += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            log_children += delta or 0
            log_weighted = (
                log_kt
                if delta is None
                else np.logaddexp(log_kt, log_children) - math.log(2)
            )
            delta = log_weighted - prev_log_weighted
            if learn:
                self.nodes[key] = (
                    zeros + 1 - bit,
                    ones + bit,
                    log_kt,
                    log_children,
                    log_weighted,
                )
        return delta / math.log(10)


@pytest.mark.parametrize("depth, head_rows", [(4, 40), (2, 0)])
def test_scores_match_reference_models(spark, chance, depth, head_rows):
    texts = [generate_text(chance, 2) for _ in range(12)]
    texts += ["Unseen 🎓 ÉÉ\x00", None, "", " \t", "A  a\nA\xa0a", "la " * 300]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4]
    tree = SequentialContextTree(depth)
    counts = Counter()
    for text in train_texts:
        tree.read(text, learn=True)
        counts.update([*tokenize_words(text), None])
    normalizer = counts.total() + 0.1 * (len(counts) + 1)

    held_out = F.col("doc_id") % 4 == 0
    result = score_texts(
        documents(spark, rows), held_out, depth, head_rows=head_rows
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        text = dict(rows)[row.doc_id]
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        assert row.held_out == (row.doc_id in range(0, 20, 4))
        assert row[2:5] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / normalizer) for c in token_counts)
        )
        assert row.score == pytest.approx(tree.read(text, learn=False))


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    [row] = score_texts(
        documents(spark, [(1, "word " * 600_000)]), F.lit(True)
    ).collect()
    assert (row.n_bytes, row.n_tokens, row.n_known, row.train_tokens) == (
        3_000_000,
        600_001,
        0,
        0,
    )
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), F.lit(False)).count() == 0


def test_held_out_sample_documents_compress_well(spark, sample):
    result = language_model_scores(spark, sample).collect()
    assert len(result) == 1000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        for row in result
    )
    assert result[0].train_tokens == sum(
        row.n_tokens for row in result if not row.held_out
    )
    assert np.mean([row.bits_per_byte for row in result if row.held_out]) < 2.6

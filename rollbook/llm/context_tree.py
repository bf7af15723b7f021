"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is eight binary *decisions*, each named by the bits before it. Every decision has a tree of
the bytes that precede it, with a Krichevsky-Trofimov estimate in each node. A node mixes its own
estimate with its children's by how well each explained the training data, which weighs all pruned
trees at once.

All of that depends only on the counts of byte n-grams. The subtree below each pair of latest bytes
is weighed in a task, and the two levels above, which have a fixed size, in one array.
"""

from collections.abc import Iterator
from functools import partial
from math import lgamma, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tallies import UnitValues, count_units
from rollbook.scratch import materialize

# UTF-8 never holds this byte. It ends a text, and fills the context before its start.
BOUNDARY = b"\xff"
# At this depth a subtree holds at most 256 ** 3 n-grams, whatever the size of the corpus.
MAX_DEPTH = 4

_SUBTREE_DEPTH = 2


def fit_byte_model(docs: DataFrame, depth: int) -> UnitValues:
    """The ``score``, or log10 probability, of the last byte of every n-gram in ``docs``.

    The model learns from the rows that are not ``held_out``, and looks back ``depth`` bytes.
    """
    if not _SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {_SUBTREE_DEPTH} and {MAX_DEPTH}")
    units = partial(byte_grams, depth=depth)
    grams = materialize(count_units(docs, units), "grams")
    latest_bytes = F.shiftright("unit", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    subtrees = grams.withColumn("subtree", latest_bytes).groupBy("subtree")

    sums = [F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted")]
    roots = subtrees.applyInArrow(
        lambda subtree: _compute_root_stats(subtree, depth),
        "latest bigint, decision bigint, zeros double, ones double, log_weighted double",
    )
    # At most one row for each of 256 bytes and 255 decisions.
    top = _TopLevels(roots.groupBy("latest", "decision").agg(*sums).toArrow())
    scores = subtrees.applyInArrow(
        lambda subtree: _score_subtree(subtree, depth, top),
        "unit bigint, seen bigint, score double",
    )
    return UnitValues(units, materialize(scores, "model"), "n_bytes")


def byte_grams(text: bytes, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` before it, as a number in which later bytes are higher.

    The text is read as its words, with A-Z lower-cased and one space between them, and an end.
    """
    body = b" ".join(text.lower().split()) + BOUNDARY
    padded = BOUNDARY * depth + body + bytes(8)
    return np.ndarray(len(body), "<i8", padded, strides=1) & (1 << 8 * (depth + 1)) - 1


class _Nodes:
    """Nodes of one depth: their counts, and how far each trusts itself rather than its children."""

    def __init__(
        self, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
    ):
        self.zeros, self.ones = zeros, ones
        log_own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_own -= _log_gamma(zeros + ones + 1) + log(pi)
        if log_children is None:
            self.log_weighted = log_own
            self._trust = np.ones_like(log_own)
        else:
            log_sum = np.logaddexp(log_own, log_children)
            self.log_weighted = log_sum - log(2)
            self._trust = np.exp(log_own - log_sum)

    def predict(
        self, at: np.ndarray, bits: np.ndarray, deeper: np.ndarray | float
    ) -> np.ndarray:
        """The probability of ``bits`` in the nodes ``at``, given that of the levels below."""
        zeros = self.zeros[at]
        ones = self.ones[at]
        trust = self._trust[at]
        own = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return trust * own + (1 - trust) * deeper


class _BitPlane(NamedTuple):
    """One of the eight bits of all n-grams of a subtree, and the subtree's roots for that bit."""

    decisions: np.ndarray
    bits: np.ndarray
    chances: np.ndarray
    root_decisions: np.ndarray
    roots: _Nodes


class _TopLevels:
    """The nodes for the latest byte and for no context at all."""

    def __init__(self, roots: pa.Table):
        at = roots["latest"].to_numpy() * 256 + roots["decision"].to_numpy()
        zeros, ones, log_children = (
            np.bincount(at, roots[name].to_numpy(), 256 * 256)
            for name in ("zeros", "ones", "log_weighted")
        )
        self._by_byte = _Nodes(zeros, ones, log_children)
        below = (zeros, ones, self._by_byte.log_weighted)
        self._overall = _Nodes(
            *(values.reshape(256, 256).sum(axis=0) for values in below)
        )

    def predict(self, latest: int, plane: _BitPlane) -> np.ndarray:
        deeper = self._by_byte.predict(
            latest * 256 + plane.decisions, plane.bits, plane.chances
        )
        return self._overall.predict(plane.decisions, plane.bits, deeper)


def _weight_subtree(subtree: pa.Table, depth: int) -> Iterator[_BitPlane]:
    grams = subtree["unit"].to_numpy()
    counts = subtree["count"].to_numpy()
    symbols, contexts = np.divmod(grams, 1 << 8 * depth)
    for shift in reversed(range(8)):
        decisions = (symbols | 256) >> (shift + 1)
        bits = (symbols >> shift) & 1
        nodes, children, chances = None, None, 0.0
        for forgotten in range(depth - _SUBTREE_DEPTH + 1):
            keys = (contexts >> 8 * forgotten) * 256 + decisions
            _, firsts, at = np.unique(keys, return_index=True, return_inverse=True)
            log_children = (
                None if nodes is None else np.bincount(at[children], nodes.log_weighted)
            )
            zeros = np.bincount(at, counts * (1 - bits))
            ones = np.bincount(at, counts * bits)
            nodes = _Nodes(zeros, ones, log_children)
            children = firsts
            chances = nodes.predict(at, bits, chances)
        yield _BitPlane(decisions, bits, chances, decisions[children], nodes)


def _compute_root_stats(subtree: pa.Table, depth: int) -> pa.Table:
    latest = subtree["subtree"][0].as_py() >> 8
    return pa.concat_tables(
        pa.table(
            {
                "latest": np.full_like(plane.root_decisions, latest),
                "decision": plane.root_decisions,
                "zeros": plane.roots.zeros,
                "ones": plane.roots.ones,
                "log_weighted": plane.roots.log_weighted,
            }
        )
        for plane in _weight_subtree(subtree, depth)
    )


def _score_subtree(subtree: pa.Table, depth: int, top: _TopLevels) -> pa.Table:
    latest = subtree["subtree"][0].as_py() >> 8
    score = sum(
        np.log10(top.predict(latest, plane))
        for plane in _weight_subtree(subtree, depth)
    )
    return subtree.select(["unit", "seen"]).append_column("score", [score])


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(lgamma, values.tolist()), float, len(values))

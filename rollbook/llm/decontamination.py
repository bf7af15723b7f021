"""Detect benchmark contamination in training documents with spaced seeds and Spark built-ins only.

A *seed* hashes the words at the 1 positions of a fixed mask and ignores the 0 positions, so it
tolerates substitutions there. Benchmark and document seeds are joined, and each candidate match is
verified by comparing the surrounding words. The masks are lossless: wherever the substitutions fall
in a window, some mask avoids them all (Burkhardt and Kärkkäinen, 2003), so no overlap is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import broadcast_if_small, row_key, exclude_rows
from rollbook.operators.joins import bitmap_filter
from rollbook.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sentinel hash used to pad both ends of a text.
_PAD_WORD = 0


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: ``window`` consecutive words with up to ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("110111", "11001011", "1101000011")
    # Above this many benchmark seeds, use a shuffle join instead of a broadcast join.
    max_broadcast_seeds: int = 200_000

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError("need 0 <= substitutions < window <= 32")
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and begins and ends with a one"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss substitutions at {mismatch_positions}"
                )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document and ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the span of the matching windows in the document
    (``start_word``, ``end_word``), and the minimum ``substitutions`` across those windows.

    Words are lowercased runs of letters and digits. An item shorter than the window must match
    exactly and in full; one shorter than every mask is skipped, as it could match by chance.
    Null and empty texts never match, duplicate rows are reported once, and a passage shared by
    several items may be reported only for the smallest ``item_id``.
    """
    overlaps = _find_matching_windows(docs, benchmark, rule).groupBy(
        "row_key", "item_id"
    )
    return overlaps.agg(
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
        F.min("substitutions").alias("substitutions"),
    ).select("row_key.doc_id", "item_id", "start_word", "end_word", "substitutions")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap a ``benchmark`` item. Other rows, including duplicates, are kept."""
    return exclude_rows(docs, _find_matching_windows(docs, benchmark, rule))


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    window_length = F.least(F.col("n_words"), F.lit(rule.window)).alias("length")
    seed_index = (
        _generate_seeds(benchmark, F.col("item_id"), rule)
        .groupBy("seed", _context_words(rule).alias("expected"), window_length)
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_index = materialize(seed_index, "seeds")

    # The bitmap filter drops nearly all document seeds before any data is copied or shuffled.
    candidates = (
        bitmap_filter(_generate_seeds(docs, row_key(), rule), seed_index.select("seed"))
        .select("row_key", "position", "seed", _context_words(rule).alias("found"))
        .join(broadcast_if_small(seed_index, rule.max_broadcast_seeds), "seed")
    )

    pad_bits = _comparison_bitmask(
        lambda a, b: (a == _PAD_WORD) | (b == _PAD_WORD)
    ).alias("absent")
    mismatch_bits = _comparison_bitmask(lambda a, b: a != b).alias("changed")
    comparisons = candidates.select(
        "row_key", "item_id", "position", "length", pad_bits, mismatch_bits
    )

    def count_in_window(bitmask_col: str) -> Column:
        return F.bit_count(
            F.expr(f"shiftright({bitmask_col}, shift) & (shiftleft(1L, length) - 1)")
        )

    max_substitutions = F.when(
        F.col("length") == rule.window, rule.substitutions
    ).otherwise(0)
    start = F.col("position") - (rule.window - 1) + F.col("shift")
    return (
        comparisons.withColumn("shift", F.explode(F.lit(list(range(rule.window)))))
        .filter(
            (count_in_window("absent") == 0)
            & (count_in_window("changed") <= max_substitutions)
        )
        .select(
            "row_key",
            "item_id",
            start.alias("start_word"),
            (start + F.col("length")).alias("end_word"),
            count_in_window("changed").alias("substitutions"),
        )
    )


def _generate_seeds(df: DataFrame, key: Column, rule: OverlapRule) -> DataFrame:
    """Generate one ``seed`` per mask and ``position``, along with the text's padded ``words``."""
    words = F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(_WORD_PATTERN), 0
    )
    pad_width = rule.window - 1
    padding = F.array_repeat(F.lit(_PAD_WORD).cast("bigint"), pad_width)
    padded = F.concat(
        padding, F.transform(words, lambda word: F.xxhash64(word)), padding
    )

    def compute_seed(mask: str) -> Column:
        seed_words = [
            F.get("words", F.col("position") + (pad_width + i))
            for i in _mask_offsets(mask)
        ]
        in_bounds = F.col("position") + len(mask) <= F.col("n_words")
        return F.when(in_bounds, F.xxhash64(F.lit(int(mask, 2)), *seed_words))

    return (
        df.select(key, padded.alias("words"))
        .withColumn("n_words", F.size("words") - 2 * pad_width)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.greatest("n_words", F.lit(0))))
        )
        .withColumn("seed", F.explode(F.array(*map(compute_seed, rule.masks))))
        .filter(F.col("seed").isNotNull())
    )


def _context_words(rule: OverlapRule) -> Column:
    """Return the slice of words covering every window that contains ``position``."""
    return F.slice("words", F.col("position") + 1, 2 * rule.window - 1)


def _comparison_bitmask(predicate: Callable[[Column, Column], Column]) -> Column:
    """Build a bitmask of ``predicate`` over the word pairs around a match, lowest bit first."""
    # A loop keeps this out of the scan's generated code, which must stay small to run fast.
    reversed_bits = F.reverse(F.zip_with("found", "expected", predicate))
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(reversed_bits, zero, lambda acc, bit: 2 * acc + bit.cast("int")),
        zero,
    )

"""Interval merging and point-in-interval joins for closed intervals in local time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.choices import first_match
from rollbook.functions.times import to_local_seconds
from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.operators.ordered import OrderedGroups
from rollbook.operators.sizing import fits_broadcast

# Bin width of each time grid, as log2(seconds): about an hour, 12 days, 8 years, and more than the
# full timestamp range.
_GRID_BITS = (12, 20, 28, 46)


def assign_spell_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta = timedelta(0),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``spell_start``, the start of the row's contiguous run of intervals (gaps and islands).

    Intervals are contiguous if they overlap or are at most ``max_gap`` apart. Rows must be unique
    on ``keys``, ``start`` and the tiebreaker columns ``ties``.
    """
    is_new_spell = F.col("_reach").isNull() | (
        F.col(start) > F.col("_reach") + F.lit(max_gap)
    )
    new_spell_start = F.when(is_new_spell, F.col(start))
    return (
        OrderedGroups.of(intervals, keys, [start, *ties])
        .max_before("_reach", end)
        .max_before("_opened", new_spell_start)
        .rows.withColumn("spell_start", F.coalesce(new_spell_start, "_opened"))
        .drop("_reach", "_opened")
    )


def trim_overlaps(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Resolve overlaps within each key by assigning shared time to the earliest interval.

    The non-overlapping range of each remaining interval runs from ``owns_from`` to its end.
    """
    longest = intervals.groupBy(*keys, start).agg(F.max(end).alias(end))
    after_prev_end = F.col("_reach") + F.lit(timedelta(microseconds=1))
    return (
        OrderedGroups.of(longest, keys, [start])
        .max_before("_reach", end)
        .rows.withColumn("owns_from", F.greatest(start, after_prev_end))
        .filter(F.col("owns_from") <= F.col(end))
        .drop("_reach")
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Range join each point to the intervals with the same key that contain it.

    Each interval is binned on the finest grid whose bin width exceeds its length, and each point
    probes its own bin on every grid. Points are therefore compared only with nearby intervals,
    and even a decades-long interval occupies at most two bins. Most probes hit empty bins and are
    filtered out before any shuffle.
    """

    def time_bin(time_col: str, bits: int) -> Column:
        bin_index = F.shiftright(to_local_seconds(time_col), bits)
        return F.struct(F.lit(bits).alias("_grid"), bin_index.alias("_grid_cell"))

    duration = to_local_seconds(end) - to_local_seconds(start)
    endpoint_bins = first_match(
        (duration < 1 << bits, F.array(time_bin(start, bits), time_bin(end, bits)))
        for bits in _GRID_BITS
    )
    binned = intervals.select("*", F.inline(F.array_distinct(endpoint_bins)))
    probes = points.select(
        "*", F.inline(F.array(*(time_bin(at, bits) for bits in _GRID_BITS)))
    )
    join_keys = [*keys, "_grid", "_grid_cell"]
    candidates = (
        probes
        if fits_broadcast(binned)
        else prefilter_by_keys(probes, binned.select(*join_keys))
    )
    return (
        lookup_join(candidates, binned, join_keys, "inner")
        .filter(F.col(at).between(F.col(start), F.col(end)))
        .drop("_grid", "_grid_cell")
    )

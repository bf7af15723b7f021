"""Hold reports: point-in-time snapshots, merged intervals (spells) and daily counts."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.choices import matching_condition_names, null_to_zero
from rollbook.functions.times import truncate_to_day, timestamp_or_now
from rollbook.operators.intervals import assign_spell_start
from rollbook.settings import FIRST_YEAR, LAST_YEAR, OPENING_HOUR, TARGET_TERM_OPENING
from rollbook.sources.records import Source, open_records
from rollbook.students import holds


def active_holds(
    spark: SparkSession, source: Source, at: datetime | None = None
) -> DataFrame:
    """List people with a registration or graduation hold at local time ``at`` (default: now)."""
    blocking_holds = holds.get_blocking_holds(open_records(spark, source))
    return holds.summarize_holds(
        blocking_holds.filter(holds.is_active_at(timestamp_or_now(at)))
    )


def holds_at_term_opening(spark: SparkSession, source: Source) -> DataFrame:
    """List people with a blocking hold on the morning the target term opened."""
    return active_holds(spark, source, TARGET_TERM_OPENING)


def hold_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each person's overlapping registration holds into continuous intervals (spells)."""
    intervals = (
        holds.registration_holds(open_records(spark, source))
        .groupBy("pidm", "from_date", "hold_type")
        .agg(F.max("to_date").alias("to_date"), F.count("*").alias("n_holds"))
    )
    return (
        assign_spell_start(
            intervals, ["pidm"], "from_date", "to_date", ties=["hold_type"]
        )
        .groupBy("pidm", "spell_start")
        .agg(
            F.max("to_date").alias("spell_end"),
            F.sum("n_holds").alias("n_holds"),
            F.count_distinct("hold_type").alias("n_types"),
        )
    )


def daily_blocked_students(
    spark: SparkSession,
    source: Source,
    first_day: date = date(FIRST_YEAR, 1, 1),
    last_day: date = date(LAST_YEAR, 12, 31),
) -> DataFrame:
    """Count people with a blocking hold on the morning of each day in a date range.

    Uses a sweep line to avoid exploding holds into one row per day. Each hold becomes a range of
    day offsets, overlaps are trimmed per person, and a running sum of +1/-1 deltas at the range
    boundaries gives the counts. Both windows have at most one row per day in each partition.
    """
    n_days = (last_day - first_day).days + 1
    conditions = {
        "registration_blocked": F.col("blocks_registration"),
        "graduation_blocked": F.col("blocks_graduation"),
        "any_blocked": F.lit(True),
    }
    start_offset, end_offset = _hold_day_range(first_day)
    ranges = holds.get_blocking_holds(open_records(spark, source)).select(
        "pidm",
        F.explode(matching_condition_names(conditions)).alias("kind"),
        F.greatest(start_offset, F.lit(0)).alias("first"),
        F.least(end_offset, F.lit(n_days)).alias("after"),
    )
    boundary_deltas = F.stack(F.lit(2), "first", F.lit(1), "after", F.lit(-1))
    daily_deltas = (
        _trim_overlapping_ranges(ranges)
        .select("kind", boundary_deltas.alias("day", "step"))
        .groupBy("day")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == name, F.col("step"))).alias(name)
                for name in conditions
            )
        )
    )
    days = spark.range(n_days).select(F.col("id").cast("int").alias("day"))
    return days.join(daily_deltas, "day", "left").select(
        F.date_add(F.lit(first_day), "day").alias("as_of_date"),
        *(
            null_to_zero(F.sum(name).over(Window.orderBy("day"))).alias(name)
            for name in conditions
        ),
    )


def _hold_day_range(base_date: date) -> tuple[Column, Column]:
    """Return the half-open range of days on which a hold is active at the opening hour.

    Both bounds are day offsets from ``base_date``.
    """
    opening_offset = timedelta(hours=OPENING_HOUR)
    shifted_start = F.col("from_date") - F.lit(
        opening_offset + timedelta(microseconds=1)
    )
    shifted_end = F.col("to_date") - F.lit(opening_offset)
    return (
        F.datediff(truncate_to_day(shifted_start), F.lit(base_date)) + 1,
        F.datediff(truncate_to_day(shifted_end), F.lit(base_date)) + 1,
    )


def _trim_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Trim day ranges so that they are disjoint for each person and ``kind``."""
    is_non_empty = F.col("first") < F.col("after")
    window = Window.partitionBy("pidm", "kind").orderBy("first")
    max_previous_end = F.max("after").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.filter(is_non_empty)
        .groupBy("pidm", "kind", "first")
        .agg(F.max("after").alias("after"))
        .withColumn("first", F.greatest("first", max_previous_end))
        .filter(is_non_empty)
    )

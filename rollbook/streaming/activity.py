"""Streaming jobs for registration activity: daily counts and per-person sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.choices import is_true
from rollbook.functions.times import truncate_to_day
from rollbook.operators.intervals import assign_spell_start
from rollbook.scratch import new_scratch_path
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import CREDIT_TOTAL_TYPE
from rollbook.sources.stored import KeyedTable
from rollbook.streaming.runner import (
    process_available_batches,
    upsert_available_batches,
    stream_table,
)
from rollbook.students.registrations import (
    classify_enrollment_status,
    is_waitlisted,
    total_credits,
)

_LATENESS_THRESHOLD = timedelta(hours=24)
_DAILY_KEYS = ["term_code", "status_day", "enrl_status"]
_DAILY_COUNTS_SCHEMA = (
    "term_code string, status_day date, enrl_status string, "
    f"n_rows bigint, credits {CREDIT_TOTAL_TYPE}, late_rows bigint"
)
_SESSIONS_SCHEMA = (
    "pidm bigint, first_action timestamp_ntz, last_action timestamp_ntz, "
    "n_actions bigint, n_waitlisted bigint, end_year string"
)


def stream_registration_activity(
    spark: SparkSession, source: Source, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Count deduplicated adds, waitlist entries and drops by event date, including late rows.

    The streaming state tracks the first and last batch containing each distinct row, and a row is
    counted only when the two match. Unlike ``dropDuplicates``, this aggregation combines
    duplicates before the shuffle, so a heavily duplicated row does not overload one task.
    """
    records = open_records(spark, source)
    store = store or new_scratch_path(spark, "activity")
    table = KeyedTable(spark, f"{store}/counts", _DAILY_COUNTS_SCHEMA, _DAILY_KEYS)
    stream = stream_table(records, "sfrstcr", store, batches).dropna(subset="rsts_date")
    distinct_events = (
        classify_enrollment_status(stream, records)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns, "enrl_status")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def compute_updated_counts(batch_df: DataFrame) -> DataFrame:
        is_late = F.col("activity_date") > F.col("rsts_date") + F.lit(
            _LATENESS_THRESHOLD
        )
        increments = batch_df.filter("is_new").select(
            "term_code",
            truncate_to_day("rsts_date").alias("status_day"),
            "enrl_status",
            F.lit(1).alias("n_rows"),
            F.col("credit_hr").alias("credits"),
            is_true(is_late).cast("int").alias("late_rows"),
            "is_new",
        )
        return (
            increments.unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*_DAILY_KEYS)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                total_credits("credits").alias("credits"),
                F.sum("late_rows").alias("late_rows"),
                F.bool_or("is_new").alias("changed"),
            )
            .filter("changed")
            .drop("changed")
        )

    return upsert_available_batches(
        table, distinct_events, store, compute_updated_counts
    )


def stream_registration_sessions(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    batches: int = 3,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each person's registration actions, splitting on gaps over ``gap_minutes``.

    Stored sessions and new actions are both treated as intervals, so each batch is merged with the
    affected people's existing sessions. A late action can extend a session or merge two sessions.
    """
    records = open_records(spark, source)
    store = store or new_scratch_path(spark, "sessions")
    gap = timedelta(minutes=gap_minutes)
    keys = ["pidm", "first_action", "end_year"]
    table = KeyedTable(spark, f"{store}/sessions", _SESSIONS_SCHEMA, keys, "end_year")

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        earliest_year = batch_df.agg(F.year(F.min("rsts_date") - F.lit(gap))).first()[0]
        if earliest_year is None or table.has(batch_name):
            return
        candidate_years = [
            year for year in table.changes.folders if int(year) >= earliest_year
        ]
        existing = table.read(candidate_years, batch_df.select("pidm").distinct())
        merged = merge_sessions(
            existing.drop("end_year").union(_actions_to_sessions(batch_df)), gap
        )
        updates = merged.withColumn("end_year", F.year("last_action").cast("string"))
        table.upsert(batch_name, updates, remove=existing)

    actions = stream_table(records, "sfrstcr", store, batches).dropna(
        subset="rsts_date"
    )
    process_available_batches(
        actions.select("pidm", "rsts_date", "rsts_code"), store, process_batch
    )
    return table.read().drop("end_year")


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each person's sessions that are at most ``gap`` apart and sum their counts."""
    aggregations = [
        F.max("last_action").alias("last_action"),
        F.sum("n_actions").alias("n_actions"),
        F.sum("n_waitlisted").alias("n_waitlisted"),
    ]
    by_start = sessions.groupBy("pidm", "first_action").agg(*aggregations)
    return (
        assign_spell_start(by_start, ["pidm"], "first_action", "last_action", gap)
        .groupBy("pidm", F.col("spell_start").alias("first_action"))
        .agg(*aggregations)
    )


def _actions_to_sessions(actions: DataFrame) -> DataFrame:
    return actions.select(
        "pidm",
        F.col("rsts_date").alias("first_action"),
        F.col("rsts_date").alias("last_action"),
        F.lit(1).alias("n_actions"),
        is_waitlisted().cast("int").alias("n_waitlisted"),
    )

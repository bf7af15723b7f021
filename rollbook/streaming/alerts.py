"""Streaming alerts for loss of full-time status and registrations that violate a hold."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.academics import is_full_time
from rollbook.functions.choices import null_to_zero
from rollbook.operators.intervals import point_in_interval_join, trim_overlaps
from rollbook.operators.joins import prefilter_by_keys
from rollbook.operators.ordered import OrderedGroups
from rollbook.operators.sizing import estimate_num_partitions
from rollbook.operators.skew import Skew, split_hot_keys
from rollbook.scratch import materialize, new_scratch_path
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import CREDIT_TOTAL_TYPE
from rollbook.sources.stored import KeyedTable, StoredTable
from rollbook.streaming.runner import process_available_batches, stream_table
from rollbook.students.holds import registration_holds
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    REGISTRATION_KEYS,
    deciding_rows,
    in_scope,
    filter_enrolled,
    total_credits,
    with_seat_flag,
)

_CHANGES_PER_TASK = 1_000_000
_EVENT_KEYS = [*REGISTRATION_KEYS, "rsts_date"]
_DROPS_SCHEMA = (
    f"pidm bigint, term_code string, peak_credits {CREDIT_TOTAL_TYPE}, "
    f"final_credits {CREDIT_TOTAL_TYPE}, dropped_at timestamp_ntz"
)
_ALERTS_SCHEMA = (
    "pidm bigint, term_code string, crn string, rsts_date timestamp_ntz, "
    "n_hold_types bigint, held_since timestamp_ntz"
)


def stream_full_time_drops(
    spark: SparkSession, source: Source, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a table of students who reached a full-time load in a term, then fell below it.

    A late row can affect any point in a student's term, so each batch replays the stored changes
    for only the affected students and terms.
    """
    records = open_records(spark, source)
    store = store or new_scratch_path(spark, "drops")
    stream = stream_table(records, "sfrstcr", store, batches).dropna(subset="rsts_date")
    changes_table = StoredTable(spark, f"{store}/changes", "term_code", stream.schema)
    drops_table = KeyedTable(
        spark, f"{store}/drops", _DROPS_SCHEMA, PERSON_TERM_KEYS, "term_code"
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        changes_table.append(batch_name, batch_df)
        changes_table.compact(lambda df: deciding_rows(df, _EVENT_KEYS))
        affected_keys = materialize(
            batch_df.select(*PERSON_TERM_KEYS).distinct(), "touched"
        )
        terms = changes_table.partitions_of(affected_keys)
        changes = changes_table.read(terms)
        drops = detect_full_time_drops(
            prefilter_by_keys(changes, affected_keys),
            records,
            Skew(changes, PERSON_TERM_KEYS),
        )
        # Remove the prefilter's false positives, which pass through with all their changes.
        drops = drops.join(affected_keys, PERSON_TERM_KEYS, "left_semi")
        drops_table.upsert(
            batch_name, drops, remove=drops_table.read(terms, affected_keys)
        )

    process_available_batches(stream, store, process_batch)
    return drops_table.read()


def detect_full_time_drops(
    changes: DataFrame, records: Records, skew: Skew | None = None
) -> DataFrame:
    """Return students whose running credit load in a term reached full-time but ended below it.

    All steps reuse one shuffle by person and term. Only hot keys are processed in slices.
    """
    hot_df, regular_df = split_hot_keys(changes, PERSON_TERM_KEYS, skew)
    num_partitions = estimate_num_partitions(
        changes, changes.count(), _CHANGES_PER_TASK
    )
    drops = _compute_drops(
        regular_df.repartition(num_partitions, *PERSON_TERM_KEYS),
        records,
        OrderedGroups.whole,
    )
    return (
        drops
        if hot_df is None
        else drops.union(_compute_drops(hot_df, records, OrderedGroups.sliced))
    )


def _compute_drops(
    changes: DataFrame, records: Records, order_groups: Callable[..., OrderedGroups]
) -> DataFrame:
    policy = records.policy
    enrolled_credits = null_to_zero(
        F.when(in_scope(policy) & F.col("is_seated"), F.col("credit_hr"))
    )
    registration_states = with_seat_flag(
        deciding_rows(changes, _EVENT_KEYS), records
    ).select(*_EVENT_KEYS, enrolled_credits.alias("credits"))
    credit_deltas = (
        order_groups(registration_states, REGISTRATION_KEYS, ["rsts_date"])
        .max_before("previous", F.struct("rsts_date", "credits"))
        .rows.groupBy(*PERSON_TERM_KEYS, "rsts_date")
        .agg(F.sum(F.col("credits") - null_to_zero("previous.credits")).alias("step"))
    )
    credits_after = F.col("before") + F.col("step")
    loses_full_time = is_full_time("before", policy) & ~is_full_time(
        credits_after, policy
    )
    return (
        order_groups(credit_deltas, PERSON_TERM_KEYS, ["rsts_date"])
        .sum_before("before", "step")
        .rows.groupBy(*PERSON_TERM_KEYS)
        .agg(
            F.max(credits_after).cast(CREDIT_TOTAL_TYPE).alias("peak_credits"),
            total_credits("step").alias("final_credits"),
            F.max(F.when(loses_full_time, F.col("rsts_date"))).alias("dropped_at"),
        )
        .filter(
            is_full_time("peak_credits", policy)
            & ~is_full_time("final_credits", policy)
        )
    )


def stream_hold_violations(
    spark: SparkSession, source: Source, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Append one alert for each registration that took effect while a hold should have blocked it.

    Overlapping holds of the same type are trimmed first, so a row matches at most one per type.
    """
    records = open_records(spark, source)
    store = store or new_scratch_path(spark, "violations")
    holds = registration_holds(records)
    trimmed_holds = trim_overlaps(holds, ["pidm", "hold_type"], "from_date", "to_date")
    hold_intervals = materialize(trimmed_holds, "holds")
    alerts_table = StoredTable(spark, f"{store}/alerts", "term_code", _ALERTS_SCHEMA)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Deduplicate after the join, when only the few rows that match a hold remain.
        violations = (
            point_in_interval_join(
                batch_df, hold_intervals, ["pidm"], "rsts_date", "owns_from", "to_date"
            )
            .select(*_EVENT_KEYS, "hold_type", "from_date")
            .distinct()
            .groupBy(*_EVENT_KEYS)
            .agg(
                F.count("*").alias("n_hold_types"),
                F.min("from_date").alias("held_since"),
            )
        )
        existing_alerts = alerts_table.read(alerts_table.partitions_of(batch_df))
        alerts_table.append(
            batch_name, violations.join(existing_alerts, _EVENT_KEYS, "left_anti")
        )
        alerts_table.compact()

    enrolled = filter_enrolled(
        stream_table(records, "sfrstcr", store, batches), records
    )
    process_available_batches(
        enrolled.select(*_EVENT_KEYS).dropna(subset="rsts_date"), store, process_batch
    )
    return alerts_table.read()

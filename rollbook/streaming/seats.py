"""Streaming counts of occupied seats and waitlisted students per section."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.scratch import materialize, new_scratch_path
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.stored import KeyedTable, StoredTable
from rollbook.streaming.runner import process_available_batches, stream_table
from rollbook.students.registrations import (
    DEDUP_ORDER_COLUMNS,
    REGISTRATION_KEYS,
    SECTION_KEYS,
    deciding_rows,
    is_waitlisted,
    with_seat_flag,
)

_COUNTS_SCHEMA = "term_code string, crn string, seated bigint, waiting bigint"


def stream_section_seats(
    spark: SparkSession, source: Source, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain seated and waitlisted counts per section, net of drops.

    Each batch applies deltas to the stored counts, so large sections are never recounted.
    """
    records = open_records(spark, source)
    store = store or new_scratch_path(spark, "seats")
    stream = stream_table(records, "sfrstcr", store, batches)
    registrations_table = StoredTable(
        spark, f"{store}/registrations", "term_code", stream.schema
    )
    counts_table = KeyedTable(
        spark, f"{store}/counts", _COUNTS_SCHEMA, SECTION_KEYS, "term_code"
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        incoming = materialize(deciding_rows(batch_df), "arrived")
        terms = registrations_table.partitions_of(incoming)
        existing = registrations_table.read(terms).join(
            incoming, REGISTRATION_KEYS, "left_semi"
        )
        updated_counts = (
            counts_table.read(terms, incoming.select(*SECTION_KEYS).distinct())
            .union(_compute_count_deltas(existing, incoming, records))
            .groupBy(*SECTION_KEYS)
            .agg(F.sum("seated").alias("seated"), F.sum("waiting").alias("waiting"))
        )
        # Write the counts first, so a retry never counts with its own rows in ``existing``.
        counts_table.upsert(batch_name, updated_counts)
        registrations_table.append(batch_name, incoming)
        registrations_table.compact(deciding_rows)

    process_available_batches(stream, store, process_batch)
    seats_left = (F.col("max_enrl") - F.col("seated")).alias("seats_left")
    counts_with_capacity = counts_table.read().join(
        records.sections, SECTION_KEYS, "left"
    )
    return counts_with_capacity.select(*SECTION_KEYS, "seated", "waiting", seats_left)


def _compute_count_deltas(
    existing: DataFrame, incoming: DataFrame, records: Records
) -> DataFrame:
    """Return two deltas per registration: one retracts its old status and one adds the new one."""
    sort_key = F.struct(*DEDUP_ORDER_COLUMNS)
    previous = F.max(F.when(F.col("is_old"), sort_key))
    latest = F.max(sort_key)
    statuses = (
        existing.withColumn("is_old", F.lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*REGISTRATION_KEYS)
        .agg(previous["rsts_code"].alias("old"), latest["rsts_code"].alias("new"))
        .unpivot(SECTION_KEYS, ["old", "new"], "age", "rsts_code")
    )

    def compute_delta(condition: Column) -> Column:
        return F.when(~condition, 0).when(F.col("age") == "new", 1).otherwise(-1)

    return with_seat_flag(statuses, records).select(
        *SECTION_KEYS,
        compute_delta(F.col("is_seated")).alias("seated"),
        compute_delta(is_waitlisted() & ~F.col("is_seated")).alias("waiting"),
    )

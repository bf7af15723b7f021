"""Ingest registrar data and incrementally update the stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.choices import first_match, is_true
from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.scratch import materialize, new_scratch_path
from rollbook.sources.delimited import UNPARSED, read_extract
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import TABLES
from rollbook.sources.sinks import write_report
from rollbook.sources.stored import KeyedTable, StoredTable, fingerprint
from rollbook.students.registrations import (
    REGISTRATION_KEYS,
    SECTION_KEYS,
    deciding_rows,
    total_credits,
)

LOADED = "loaded"

_RECORD_CODES = [
    "stst_code",
    "styp_code",
    "levl_code",
    "coll_code",
    "program_code",
    "resd_code",
]
_VERSIONS = (
    "pidm bigint, valid_from string, valid_to string, is_current boolean, version int, "
    + ", ".join(f"{name} string" for name in _RECORD_CODES)
)


def load_registration_extract(
    spark: SparkSession, source: Source, extract: str, output: str
) -> DataFrame:
    """Load registration CSV files, quarantine invalid rows and summarize by term and outcome.

    Valid rows are written to ``<output>/loaded``, partitioned by term. Invalid rows are written in
    full to ``<output>/quarantine`` with a rejection reason. ``source`` supplies the statuses and
    sections that rows are validated against.
    """
    extract_df = materialize(read_extract(spark, "sfrstcr", extract), "extract")
    classified_df = _with_load_outcome(extract_df, open_records(spark, source))
    is_valid = F.col("outcome") == LOADED
    valid_df = classified_df.filter(is_valid).drop("outcome", UNPARSED)
    loaded_df = write_report(valid_df, f"{output}/loaded", partition_by="term_code")
    quarantine_df = write_report(
        classified_df.filter(~is_valid), f"{output}/quarantine"
    )
    # An empty term code is written to the default partition and read back as null.
    return (
        loaded_df.fillna("", ["term_code"])
        .withColumn("outcome", F.lit(LOADED))
        .unionByName(quarantine_df.drop(UNPARSED))
        .groupBy("term_code", "outcome")
        .agg(
            F.count("*").alias("n_rows"),
            total_credits().alias("credits"),
            F.count_if(F.col("camp_code").isNull()).alias("null_campus_rows"),
            F.max("activity_date").alias("last_activity"),
        )
    )


def current_registrations(spark: SparkSession, store: str) -> KeyedTable:
    """Open the table holding the current row of each registration, partitioned by term."""
    schema = ", ".join(f"{field.name} {field.type}" for field in TABLES["sfrstcr"])
    return KeyedTable(spark, store, schema, REGISTRATION_KEYS, "term_code")


def merge_registrations(table: KeyedTable, batch_id: str, changes: DataFrame) -> None:
    """Upsert a batch of registration changes, reading only the affected term partitions.

    A change is written only if it takes precedence over every stored row with the same key, so
    late-arriving and replayed rows are safe.
    """
    if table.has(batch_id):
        return
    existing = table.changes.read(table.changes.partitions_of(changes))
    candidates = prefilter_by_keys(existing, changes.select(*REGISTRATION_KEYS)).select(
        *changes.columns, F.lit(False)
    )
    deduplicated = deciding_rows(
        changes.withColumn("is_change", F.lit(True)).union(candidates)
    )
    table.upsert(batch_id, deduplicated.filter("is_change").drop("is_change"))


def registration_upsert(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Build the current registrations table by upserting the change history in yearly batches.

    Rerunning with the same ``store`` merges only new or changed years, oldest first.
    """
    changes = open_records(spark, source).registrations
    target = current_registrations(
        spark, store or new_scratch_path(spark, "registrations")
    )
    year = F.year("activity_date")
    period_col = F.when(year.isNull(), "undated").otherwise(
        F.format_string("%04d", year)
    )
    # Safe to collect: there is only one row per year.
    checksums = sorted(
        changes.groupBy(period_col).agg(fingerprint(changes.columns)).collect()
    )
    batch_ids = {period: f"{period}:{checksum}" for period, checksum in checksums}
    pending = {
        period: batch_id
        for period, batch_id in batch_ids.items()
        if not target.has(batch_id)
    }
    # Stage the changes partitioned by year so that each merge avoids scanning the full history.
    staging = StoredTable(spark, new_scratch_path(spark, "changes"), "batch")
    staging.append(
        "pending",
        changes.filter(period_col.isin(list(pending))).withColumn("batch", period_col),
    )
    for period, batch_id in pending.items():
        merge_registrations(target, batch_id, staging.read([period]).drop("batch"))
    return target.read()


def student_versions(spark: SparkSession, store: str) -> KeyedTable:
    """Open the SCD Type 2 table of student records.

    Each version is valid from its effective term until the next version starts.
    """
    return KeyedTable(spark, store, _VERSIONS, ["pidm", "valid_from"])


def merge_student_records(table: KeyedTable, batch_id: str, changes: DataFrame) -> None:
    """Merge new or backdated records, closing and renumbering the stored versions they affect.

    Only versions of people in the batch are read and written. An incoming record replaces an
    existing one with the same effective term.
    """
    incoming = changes.withColumnRenamed("effective_term", "valid_from")
    existing = table.read(matching=incoming.select("pidm")).select(*incoming.columns)
    version_window = Window.partitionBy("pidm").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(version_window)
    versions = (
        existing.join(incoming, table.keys, "left_anti")
        .unionByName(incoming)
        .select(
            *table.keys,
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.row_number().over(version_window).alias("version"),
            *_RECORD_CODES,
        )
    )
    table.upsert(batch_id, versions)


def _with_load_outcome(df: DataFrame, records: Records) -> DataFrame:
    statuses = records.code_list("stvrsts").select(
        F.col("code").alias("rsts_code"), F.lit(True).alias("known_status")
    )
    # There are usually few unknown sections, so they can be broadcast to avoid a shuffle.
    extract_sections = (
        df.select(*SECTION_KEYS).distinct().withColumn("is_unknown", F.lit(True))
    )
    unknown_sections = materialize(
        extract_sections.join(records.sections, SECTION_KEYS, "left_anti"), "sections"
    )
    has_no_section = (
        F.col("is_unknown") | F.col("term_code").isNull() | F.col("crn").isNull()
    )
    outcome = first_match(
        [
            (F.col(UNPARSED).isNotNull(), "malformed"),
            (F.col("known_status").isNull(), "unknown_status"),
            (~is_true(F.col("credit_hr") >= 0), "bad_credit"),
            (has_no_section, "unknown_section"),
        ],
        LOADED,
    )
    joined = lookup_join(df, unknown_sections, SECTION_KEYS).join(
        statuses, "rsts_code", "left"
    )
    return joined.select(*df.columns, outcome.alias("outcome"))

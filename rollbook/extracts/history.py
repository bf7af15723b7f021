"""Extracts of student records and term headers, with the labels and flags that reports add."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.academics import merged_college_code
from rollbook.functions.choices import yes_no
from rollbook.functions.times import truncate_to_day
from rollbook.operators.joins import flag_matches
from rollbook.operators.ordered import first_row_per_group
from rollbook.settings import TARGET_TERM
from rollbook.sources.records import Source, open_records
from rollbook.students import cohorts
from rollbook.students.registrations import PERSON_TERM_KEYS, enrolled_terms

_RECORD_KEYS = ["pidm", "effective_term"]


def freshman_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return all student records with the freshman student type, regardless of status."""
    records = open_records(spark, source)
    return records.history.filter(cohorts.is_entering(records.policy))


def merged_college_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the original and post-merger college codes for each student record."""
    records = open_records(spark, source)
    merged_code = merged_college_code("coll_code", records.policy).alias(
        "merged_coll_code"
    )
    return records.history.select(*_RECORD_KEYS, "coll_code", merged_code)


def record_colleges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the post-merger college code and name for each student record."""
    records = open_records(spark, source)
    labeled_df = cohorts.with_merged_college(records.history, records)
    return labeled_df.select(*_RECORD_KEYS, "coll_code", "stvcoll_desc")


def record_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the term, level and college descriptions for each student record."""
    records = open_records(spark, source)
    return (
        records.history.withColumnRenamed("effective_term", "term_code")
        .transform(cohorts.with_term_label, records)
        .transform(cohorts.with_level_label, records)
        .transform(cohorts.with_merged_college, records)
        .select(*PERSON_TERM_KEYS, "stvterm_desc", "stvlevl_desc", "stvcoll_desc")
    )


def record_programs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's program code and name; the name is null for discontinued programs."""
    records = open_records(spark, source)
    programs_df = cohorts.with_current_program(records.history, records)
    return programs_df.select(*_RECORD_KEYS, "program_code", "program")


def record_registration_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each student record has a registration term header for its effective term."""
    records = open_records(spark, source)
    headers_df = records.term_headers.withColumnRenamed("term_code", "effective_term")
    flagged_df = flag_matches(records.history, headers_df, _RECORD_KEYS, "found")
    return flagged_df.select(*_RECORD_KEYS, yes_no(F.col("found")).alias("has_header"))


def latest_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return every known person with their latest student record, or nulls if they have none."""
    records = open_records(spark, source)
    latest_df = first_row_per_group(
        records.history, ["pidm"], [F.desc("effective_term")]
    )
    return records.details.select("pidm").distinct().join(latest_df, "pidm", "left")


def effective_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective term of the applicable record for each enrolled student and term."""
    records = open_records(spark, source)
    return cohorts.with_effective_record(
        enrolled_terms(records), records.history.select(*_RECORD_KEYS)
    )


def first_term_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each term header by whether a record with a student type takes effect in that term."""
    records = open_records(spark, source)
    effective_df = cohorts.with_effective_record(
        records.term_headers.select(*PERSON_TERM_KEYS),
        records.history.select(*_RECORD_KEYS, "styp_code"),
    )
    return effective_df.select(
        *PERSON_TERM_KEYS, cohorts.takes_effect_flag().alias("fterm_ind")
    )


def term_residencies(
    spark: SparkSession, source: Source, term: str = TARGET_TERM
) -> DataFrame:
    """Return residency for a term's students, null unless a record takes effect in that term."""
    records = open_records(spark, source)
    term_records_df = records.history.filter(F.col("effective_term") == term)
    return (
        enrolled_terms(records)
        .filter(F.col("term_code") == term)
        .join(cohorts.with_residency_label(term_records_df, records), "pidm", "left")
        .select(*PERSON_TERM_KEYS, "resd_code", "stvresd_desc")
    )


def term_header_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each term header with its initial registration timestamp truncated to the day."""
    headers_df = open_records(spark, source).term_headers
    return headers_df.withColumn(
        "registration_day", truncate_to_day("initial_reg_date")
    )


def initial_registration_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the initial registration date per enrolled student and term, null without a header."""
    records = open_records(spark, source)
    return cohorts.with_registration_day(enrolled_terms(records), records.term_headers)

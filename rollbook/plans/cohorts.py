"""Per-term student snapshots and incoming cohort reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.choices import first_match, is_true
from rollbook.functions.terms import in_years
from rollbook.operators.joins import prefilter_by_keys
from rollbook.settings import FIRST_YEAR, LAST_YEAR
from rollbook.sources.records import Source, open_records
from rollbook.sources.sinks import write_report
from rollbook.students import cohorts
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    enrolled_terms,
    in_scope,
    is_waitlisted,
    with_seat_flag,
)


def student_record_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each term header to its effective student record, keeping unmatched headers."""
    records = open_records(spark, source)
    return cohorts.with_effective_record(
        records.term_headers.select(*PERSON_TERM_KEYS), records.history
    )


def student_term_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write a snapshot of active, enrolled students with code descriptions, partitioned by term.

    Only the effective record is used: if it is inactive, there is no fallback to an older one.
    """
    records = open_records(spark, source)
    student_terms = enrolled_terms(records).filter(
        in_years("term_code", first_year, last_year)
    )
    snapshot = (
        cohorts.with_effective_record(student_terms, records.history.drop("resd_code"))
        .filter(cohorts.is_active(records.policy))
        .transform(cohorts.with_term_label, records)
        .transform(cohorts.with_level_label, records)
        .transform(cohorts.with_merged_college, records)
        .select(
            *PERSON_TERM_KEYS,
            "stvterm_desc",
            "levl_code",
            "stvlevl_desc",
            "coll_code",
            "stvcoll_desc",
            "styp_code",
            "program_code",
            cohorts.takes_effect_flag().alias("fterm_ind"),
        )
    )
    return write_report(snapshot, output, partition_by="term_code")


def incoming_cohort(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """List each term's new freshmen with college, program, residency and registration date."""
    records = open_records(spark, source)
    term_filter = in_years("term_code", first_year, last_year)
    members = (
        cohorts.get_cohort_members(records, term_filter)
        .transform(
            cohorts.with_registration_day, records.term_headers.filter(term_filter)
        )
        .transform(cohorts.with_member_labels, records)
    )
    return members.select(
        *PERSON_TERM_KEYS,
        "stvterm_desc",
        "stvcoll_desc",
        "program",
        "stvresd_desc",
        "initial_reg_date",
    )


def freshmen_with_earlier_terms(spark: SparkSession, source: Source) -> DataFrame:
    """List cohort members with prior enrollment, who are therefore not first-time students.

    A new freshman record is enough to join a cohort, so first-time counts must exclude them.
    """
    earlier_terms = F.filter("enrolled_terms", lambda term: term < F.col("term_code"))
    return (
        cohorts.get_cohort_outcomes(open_records(spark, source))
        .select(
            *PERSON_TERM_KEYS,
            F.size(earlier_terms).alias("earlier_terms"),
            F.array_min("enrolled_terms").alias("first_term"),
        )
        .filter(F.col("earlier_terms") > 0)
    )


def cohort_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count each term's freshmen by outcome: in the cohort, or their first exclusion reason."""
    records = open_records(spark, source)
    freshmen = records.history.filter(cohorts.is_entering(records.policy)).select(
        "pidm", F.col("effective_term").alias("term_code"), "stst_code"
    )
    freshman_registrations = prefilter_by_keys(
        records.registrations, freshmen.select(*PERSON_TERM_KEYS)
    )
    is_in_scope = is_true(in_scope(records.policy))
    registration_flags = (
        with_seat_flag(freshman_registrations, records)
        .groupBy(*PERSON_TERM_KEYS)
        .agg(
            F.bool_or(is_in_scope).alias("any_in_scope"),
            F.bool_or(is_in_scope & F.col("is_seated")).alias("any_enrolled"),
            F.bool_or(is_in_scope & is_waitlisted()).alias("any_waitlisted"),
        )
    )
    outcome = first_match(
        [
            (~is_true(cohorts.is_active(records.policy)), "inactive"),
            (F.col("any_in_scope").isNull(), "no_registration"),
            (~F.col("any_in_scope"), "out_of_scope"),
            (F.col("any_enrolled"), "in_cohort"),
            (F.col("any_waitlisted"), "waitlisted"),
        ],
        "not_enrolled",
    )
    term_total = F.sum("n_persons").over(Window.partitionBy("term_code"))
    return (
        freshmen.join(registration_flags, PERSON_TERM_KEYS, "left")
        .groupBy("term_code", outcome.alias("outcome"))
        .agg(F.count("*").alias("n_persons"))
        .withColumn("share", F.col("n_persons") / term_total)
    )

"""Extracts of registrations and the credit loads and course lists derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import credit_load_label
from rollbook.functions.choices import recode
from rollbook.functions.terms import in_years
from rollbook.plans.schedules import current_course_lists
from rollbook.settings import FIRST_YEAR, LAST_YEAR, TARGET_TERM
from rollbook.sources.records import Records, Source, open_records
from rollbook.students import courses
from rollbook.students.registrations import (
    ENROLLED,
    NOT_ENROLLED,
    PERSON_TERM_KEYS,
    REGISTRATION_KEYS,
    WAITING,
    classify_enrollment_status,
    credit_loads,
    enrolled_rows,
    enrolled_terms,
    total_credits,
)


def reported_campus_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Return registrations, dropping rows with the excluded campus or a null campus code."""
    records = open_records(spark, source)
    return records.registrations.filter(
        F.col("camp_code") != records.policy.excluded_campus
    )


def distinct_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (person, term, section) keys across all registrations."""
    return (
        open_records(spark, source).registrations.select(*REGISTRATION_KEYS).distinct()
    )


def registration_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registration with its subject and course number, null for unmatched sections."""
    records = open_records(spark, source)
    registrations_df = records.registrations.select(*REGISTRATION_KEYS, "rsts_code")
    return courses.with_course_details(registrations_df, records.sections, "left")


def prior_course_rows(
    spark: SparkSession, source: Source, term: str = TARGET_TERM
) -> DataFrame:
    """Return all classified registrations, with course details only for prior-term enrollments."""
    records = open_records(spark, source)
    classified_df = classify_enrollment_status(records.registrations, records).select(
        *REGISTRATION_KEYS, "enrl_status"
    )
    is_prior_enrollment = (F.col("term_code") < term) & (
        F.col("enrl_status") == ENROLLED
    )
    # Null out the crn join key on all other rows so they do not match any section.
    masked_df = classified_df.withColumns(
        {"own_crn": F.col("crn"), "crn": F.when(is_prior_enrollment, F.col("crn"))}
    )
    joined_df = courses.with_course_details(
        masked_df, courses.get_active_sections(records), "left"
    )
    return joined_df.withColumn("crn", F.col("own_crn")).drop("own_crn")


def enrolled_student_terms(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the (person, term) pairs with an enrolled registration in the given year range."""
    enrolled_df = enrolled_terms(open_records(spark, source))
    return enrolled_df.filter(in_years("term_code", first_year, last_year))


def enrolled_and_waiting_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolled and waitlisted credit totals for students who have both in a term."""
    records = open_records(spark, source)
    classified_df = classify_enrollment_status(records.registrations, records)

    def sum_credits(status: str, output_col: str) -> DataFrame:
        status_df = classified_df.filter(F.col("enrl_status") == status)
        return status_df.groupBy(*PERSON_TERM_KEYS).agg(
            total_credits().alias(output_col)
        )

    enrolled_df = sum_credits(ENROLLED, "enrolled_credits")
    return enrolled_df.join(sum_credits(WAITING, "waiting_credits"), PERSON_TERM_KEYS)


def credit_overloads(
    spark: SparkSession, source: Source, max_credits: int = 18
) -> DataFrame:
    """Return the terms in which a student's enrolled credits exceed ``max_credits``."""
    loads_df = enrolled_rows(open_records(spark, source)).transform(credit_loads)
    return loads_df.filter(F.col("credits") > max_credits)


def term_header_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each term header with its enrolled row count and credits, null if not enrolled."""
    records = open_records(spark, source)
    return records.term_headers.join(
        credit_loads(enrolled_rows(records)), PERSON_TERM_KEYS, "left"
    )


def full_part_time(spark: SparkSession, source: Source) -> DataFrame:
    """Classify term headers as full-time or part-time; a header without credits is part-time."""
    records = open_records(spark, source)
    loads_df = term_header_loads(spark, records)
    return loads_df.select(
        *PERSON_TERM_KEYS,
        credit_load_label("credits", records.policy).alias("ft_pt_ind")
    )


def target_term_course_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four course lists for all students in the target term, not just freshmen."""
    return current_course_lists(spark, source, TARGET_TERM)


def schedule_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List the enrolled courses per student and term, sorted by subject and course number."""
    records = open_records(spark, source)
    lists_df = _aggregate_course_lists(
        enrolled_rows(records), records, PERSON_TERM_KEYS, F.lit(courses.SCHEDULE)
    )
    return courses.spell_lists(lists_df, [courses.SCHEDULE]).select(
        *PERSON_TERM_KEYS, courses.SCHEDULE
    )


def course_lists_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """List the enrolled, waitlisted and dropped courses per student and term."""
    records = open_records(spark, source)
    status_to_col = {
        ENROLLED: "enrolled_in",
        WAITING: "waited_for",
        NOT_ENROLLED: "left_courses",
    }
    classified_df = classify_enrollment_status(records.registrations, records)
    lists_df = _aggregate_course_lists(
        classified_df,
        records,
        PERSON_TERM_KEYS,
        recode("enrl_status", status_to_col),
        "enrl_status",
    )
    return courses.spell_lists(lists_df, list(status_to_col.values())).select(
        *PERSON_TERM_KEYS, *status_to_col.values()
    )


def course_history_lists(
    spark: SparkSession, source: Source, max_bytes: int = rules.MAX_LIST_BYTES
) -> DataFrame:
    """List each student's enrolled courses across all terms, truncated to ``max_bytes``."""
    records = open_records(spark, source)
    lists_df = _aggregate_course_lists(
        enrolled_rows(records), records, ["pidm"], F.lit("courses")
    )
    return courses.spell_lists(lists_df, ["courses"], max_bytes).select(
        "pidm", "courses"
    )


def campus_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate credits and course lists by person, term, campus and level.

    Includes all registrations, even those with unknown key values.
    """
    records = open_records(spark, source)
    group_keys = [*PERSON_TERM_KEYS, "camp_code", "levl_code"]
    category = courses.registered_course_category(records.policy)
    lists_df = _aggregate_course_lists(
        records.registrations, records, group_keys, category
    )
    return courses.spell_lists(lists_df, courses.REGISTERED_LISTS).drop("runs")


def _aggregate_course_lists(
    df: DataFrame,
    records: Records,
    group_keys: list[str],
    category: Column,
    *category_inputs: str
) -> DataFrame:
    sections_df = courses.get_active_sections(records)
    return courses.collect_courses_by_category(
        courses.count_courses(df, sections_df, [*group_keys, *category_inputs], "left"),
        group_keys,
        F.when(F.col("subject").isNotNull(), category),
        total_credits("credits").alias("credits"),
    )

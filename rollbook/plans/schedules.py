"""Student schedules: registrations, credit loads and course lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import credit_load_label
from rollbook.settings import TARGET_TERM
from rollbook.sources.records import Source, open_records
from rollbook.students import courses
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    WAITING,
    classify_enrollment_status,
    credit_loads,
    enrolled_rows,
)


def classify_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Tag every undergraduate registration row as enrolled (Y), waitlisted (WL) or neither (N)."""
    records = open_records(spark, source)
    classified = classify_enrollment_status(records.registrations, records)
    return classified.select("term_code", "pidm", "crn", "credit_hr", "enrl_status")


def term_credit_load(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each student's enrolled credits per term and classify the load as full- or part-time."""
    records = open_records(spark, source)
    return credit_loads(enrolled_rows(records)).select(
        *PERSON_TERM_KEYS,
        "enrolled_rows",
        F.col("credits").alias("term_registered_credits"),
        credit_load_label("credits", records.policy).alias("ft_pt_ind"),
    )


def current_course_lists(
    spark: SparkSession, source: Source, term: str | None = None
) -> DataFrame:
    """List each student's courses per term as English, math, first-year experience and other.

    A student who is enrolled only in inactive or unknown sections gets a row of empty lists.
    """
    records = open_records(spark, source)
    enrolled = enrolled_rows(records)
    sections = courses.get_active_sections(records)
    if term is not None:
        in_term = F.col("term_code") == term
        enrolled = enrolled.filter(in_term)
        sections = sections.filter(in_term)
    counts = courses.count_courses(enrolled, sections, PERSON_TERM_KEYS, "left")
    by_category = courses.collect_courses_by_category(
        counts, PERSON_TERM_KEYS, courses.registered_course_category(records.policy)
    )
    return courses.spell_lists(by_category, courses.REGISTERED_LISTS).drop("runs")


def prior_course_lists(
    spark: SparkSession,
    source: Source,
    term: str = TARGET_TERM,
    max_bytes: int = rules.MAX_LIST_BYTES,
) -> DataFrame:
    """List each student's courses before a term as English, math and other, once per attempt."""
    records = open_records(spark, source)
    before_term = F.col("term_code") < term
    enrolled = enrolled_rows(records)
    sections = courses.get_active_sections(records)
    counts = courses.count_courses(
        enrolled.filter(before_term), sections.filter(before_term), ["pidm"]
    )
    by_category = courses.collect_courses_by_category(
        counts, ["pidm"], courses.prior_course_category(records.policy)
    )
    return courses.spell_prior_lists(
        by_category.filter(F.size("runs") > 0), max_bytes
    ).drop("runs")


def waitlisted_courses(
    spark: SparkSession, source: Source, max_bytes: int = rules.MAX_LIST_BYTES
) -> DataFrame:
    """List waitlisted courses per student and term, excluding English and math."""
    records = open_records(spark, source)
    candidates = records.registrations.filter(F.col("rsts_code") == rules.WAITLISTED)
    waitlisted = classify_enrollment_status(candidates, records).filter(
        F.col("enrl_status") == WAITING
    )
    counts = courses.count_courses(
        waitlisted, courses.get_active_sections(records), PERSON_TERM_KEYS
    )
    by_category = courses.collect_courses_by_category(
        counts, PERSON_TERM_KEYS, courses.waitlist_course_category(records.policy)
    )
    formatted = courses.spell_lists(
        by_category.filter(F.size("runs") > 0), [courses.WAITLIST], max_bytes
    )
    return formatted.drop("runs")

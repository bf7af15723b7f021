"""Joins from registrations to courses, and course lists for advising reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.academics import course_label, is_first_year_course
from rollbook.functions.choices import first_match
from rollbook.functions.lists import (
    collect_runs,
    format_truncated_list,
    filter_runs_by_list,
    format_list,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.skew import Skew
from rollbook.policy import Policy
from rollbook.sources.records import Records
from rollbook.students.registrations import SECTION_KEYS, enrolled_rows

REGISTERED_LISTS = (
    "engl_registered",
    "math_registered",
    "fye_registered",
    "oth_registered",
)
PRIOR_LISTS = ("engl_prior", "math_prior", "oth_prior")
WAITLIST = "waitlisted"
SCHEDULE = "schedule"
_LISTS_SORTED_BY_SUBJECT = ("oth_registered", SCHEDULE)


def get_active_sections(records: Records) -> DataFrame:
    """Return sections with an active status."""
    return records.sections.filter(
        F.col("ssts_code").isin(*records.policy.active_section_statuses)
    )


def get_sections_with_known_course(records: Records) -> DataFrame:
    """Return active sections with a non-null subject and course number."""
    return get_active_sections(records).dropna(subset=["subject", "course_number"])


def with_course_details(
    df: DataFrame,
    sections: DataFrame,
    how: str = "inner",
    skewed_like: DataFrame | Skew | None = None,
) -> DataFrame:
    """Add ``subject`` and ``course_number``. One large online section may skew the join."""
    courses = sections.select(*SECTION_KEYS, "subject", "course_number")
    person_keys = ["pidm"] if "pidm" in df.columns else []
    return lookup_join(df, courses, SECTION_KEYS, how, skewed_like, person_keys)


def get_enrolled_courses(
    records: Records, term_filter: Column | None = None
) -> DataFrame:
    """Return person, term and course for enrollments in active sections with a known course."""
    enrollments = enrolled_rows(records)
    sections = get_sections_with_known_course(records)
    if term_filter is not None:
        enrollments = enrollments.filter(term_filter)
        sections = sections.filter(term_filter)
    course = course_label("subject", "course_number").alias("course")
    return with_course_details(enrollments, sections).select(
        "pidm", "term_code", course
    )


def build_term_schedules(enrollments: DataFrame) -> DataFrame:
    """Collect distinct ``courses`` per person and term. Arrays are bounded by the catalog size."""
    return enrollments.groupBy("pidm", "term_code").agg(
        F.collect_set("course").alias("courses")
    )


def count_course_transitions(schedules: DataFrame) -> DataFrame:
    """Count transitions from ``course`` to a different ``next_course`` as ``weight``.

    Each of a person's terms is paired with their next term in ``schedules``.
    """
    next_courses = F.lead("courses").over(
        Window.partitionBy("pidm").orderBy("term_code")
    )
    return (
        schedules.withColumn("next_courses", next_courses)
        .select(F.explode("courses").alias("course"), "next_courses")
        .select("course", F.explode("next_courses").alias("next_course"))
        .filter(F.col("course") != F.col("next_course"))
        .groupBy("course", "next_course")
        .agg(F.count("*").alias("weight"))
    )


def count_courses(
    df: DataFrame,
    sections: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: Skew | None = None,
) -> DataFrame:
    """Aggregate to one row per key and course, with the count ``n_rows`` and total ``credits``.

    ``keys`` must include ``pidm``. Even a person with millions of rows is reduced to at most one
    per key and catalog course. If no person is a hot key, rows are partitioned by person alone, so
    building the course lists needs no further shuffle. ``skew`` gives hot person and section keys.
    """
    skew = skew or Skew(df, ["pidm"], SECTION_KEYS)
    enriched_df = with_course_details(df, sections, how, skew)
    if not skew.hot_keys(["pidm"]):
        enriched_df = enriched_df.repartition("pidm")
    return enriched_df.groupBy(*keys, "subject", "course_number").agg(
        F.count("*").alias("n_rows"), F.sum("credit_hr").alias("credits")
    )


def registered_course_category(policy: Policy) -> Column:
    """Return the course's category from ``REGISTERED_LISTS``, or null if none applies."""
    subject = F.col("subject")
    first_year_labels = ["".join(course) for course in policy.first_year_courses]
    is_other = subject.isNotNull() & ~course_label(subject, "course_number").isin(
        first_year_labels
    )
    conditions = [
        subject.isin(*policy.english_subjects),
        subject.isin(*policy.math_subjects),
        is_first_year_course(subject, "course_number", policy),
        is_other,
    ]
    return first_match(zip(conditions, REGISTERED_LISTS))


def prior_course_category(policy: Policy) -> Column:
    """Which of the three lists of earlier courses a course belongs to, if any."""
    subject = F.col("subject")
    gateway_conditions = [
        subject.isin(*policy.english_subjects),
        subject.isin(*policy.math_subjects),
    ]
    return first_match(zip([*gateway_conditions, subject.isNotNull()], PRIOR_LISTS))


def waitlist_course_category(
    policy: Policy, excluded_subjects: Sequence[str] | None = None
) -> Column:
    """Return ``WAITLIST`` unless the subject is null or excluded (gateway subjects by default)."""
    subject = F.col("subject")
    excluded_subjects = (
        policy.gateway_subjects if excluded_subjects is None else excluded_subjects
    )
    return F.when(subject.isNotNull() & ~subject.isin(*excluded_subjects), WAITLIST)


def collect_courses_by_category(
    course_counts: DataFrame,
    keys: Sequence[str],
    category: Column,
    *aggregations: Column
) -> DataFrame:
    """Collect course counts into sorted, run-length encoded ``runs`` tagged with ``category``.

    ``keys`` must include ``pidm``. Lists are sorted by course number, except those in
    ``_LISTS_SORTED_BY_SUBJECT``, which are sorted by subject first.
    """
    subject_sort_key = F.when(
        F.col("shelf").isin(*_LISTS_SORTED_BY_SUBJECT), F.col("subject")
    )
    label = course_label("subject", "course_number")
    runs = collect_runs(label, "n_rows", [subject_sort_key, "course_number"], "shelf")
    # Rows are already distinct, so shuffling them directly is cheaper than shuffling partial lists.
    # Spark skips this shuffle if the input is already partitioned by person.
    categorized = course_counts.withColumn("shelf", category).repartition("pidm")
    return categorized.groupBy(*keys).agg(runs.alias("runs"), *aggregations)


def spell_lists(
    shelved: DataFrame,
    names: Sequence[str],
    max_bytes: int | None = None,
    times: Column | int = 1,
) -> DataFrame:
    """Format ``runs`` into one course list column for each category in ``names``.

    If ``max_bytes`` is set, lists are truncated to that size. Otherwise they are kept in full,
    with each entry's count multiplied by ``times``.
    """
    runs_by_category = shelved.withColumns(
        {name: filter_runs_by_list("runs", name) for name in names}
    )
    if max_bytes is None:
        return runs_by_category.withColumns(
            {name: format_list(name, times) for name in names}
        )
    return runs_by_category.withColumns(
        {name: format_truncated_list(name, max_bytes) for name in names}
    )


def spell_prior_lists(shelved: DataFrame, max_bytes: int) -> DataFrame:
    """Add the lists of earlier courses, of which only the last, other subjects, is ever cut."""
    return spell_lists(
        spell_lists(shelved, PRIOR_LISTS[:-1]), PRIOR_LISTS[-1:], max_bytes
    )

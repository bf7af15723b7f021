"""Effective-dated student records and the entering cohort of each term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.academics import merged_college_code
from rollbook.functions.choices import yes_no
from rollbook.functions.terms import add_years
from rollbook.functions.times import truncate_to_day
from rollbook.operators.joins import as_of_join, prefilter_by_keys
from rollbook.policy import Policy
from rollbook.sources.records import Records
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    credit_loads,
    enrolled_rows,
)


def with_effective_record(person_terms: DataFrame, history: DataFrame) -> DataFrame:
    """Add the student record in effect in each row's term (any status), or nulls if none exists."""
    join_columns = (["pidm"], "term_code", "effective_term")
    return as_of_join(person_terms, history, *join_columns, has_ties=False)


def takes_effect_flag() -> Column:
    """Return ``Y`` if the effective record has a student type and starts in the row's term."""
    starts_this_term = F.col("effective_term") == F.col("term_code")
    return yes_no(starts_this_term & F.col("styp_code").isNotNull())


def is_entering(policy: Policy) -> Column:
    """Return whether the student type counts toward entering cohorts (freshman by default)."""
    return F.col("styp_code").isin(*policy.student_types)


def is_active(policy: Policy) -> Column:
    """Return whether the record has an active student status."""
    return F.col("stst_code").isin(*policy.active_student_statuses)


def get_admitted_freshmen(
    records: Records, term_filter: Column | None = None
) -> DataFrame:
    """Return active freshman records, with their effective term as ``term_code``."""
    entering = records.history.filter(
        is_active(records.policy) & is_entering(records.policy)
    )
    admitted = entering.withColumnRenamed("effective_term", "term_code")
    return admitted if term_filter is None else admitted.filter(term_filter)


def get_cohort_members(
    records: Records, term_filter: Column | None = None
) -> DataFrame:
    """Return freshmen who enrolled in their admission term, with that term's ``credits``.

    Prior enrollment is ignored, so a person can belong to several cohorts. ``term_filter`` is a
    predicate on ``term_code``.
    """
    admitted = get_admitted_freshmen(records, term_filter)
    enrollments = (
        enrolled_rows(records)
        if term_filter is None
        else enrolled_rows(records).filter(term_filter)
    )
    term_loads = credit_loads(
        prefilter_by_keys(enrollments, admitted.select(*PERSON_TERM_KEYS))
    )
    return admitted.join(term_loads, PERSON_TERM_KEYS)


def get_cohort_outcomes(
    records: Records, term_filter: Column | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return cohort members with entry-term ``credits``, all ``enrolled_terms`` and ``returned``.

    A member has returned if they enrolled in the same season a year later. Registrations are read
    once, and the number of terms collected per person is bounded by the academic calendar.
    ``carried`` lists the student record columns to include in the output.
    """
    admitted = get_admitted_freshmen(records, term_filter).select(
        *PERSON_TERM_KEYS, *carried
    )
    credits_by_term = F.map_from_entries(
        F.collect_list(F.struct("term_code", "credits"))
    )
    enrollment_history = (
        credit_loads(prefilter_by_keys(enrolled_rows(records), admitted.select("pidm")))
        .groupBy("pidm")
        .agg(credits_by_term.alias("loads"))
    )
    enrolled_terms = F.map_keys("loads")
    return (
        admitted.join(enrollment_history, "pidm")
        .filter(F.array_contains(enrolled_terms, F.col("term_code")))
        .select(
            *admitted.columns,
            F.col("loads")[F.col("term_code")].alias("credits"),
            enrolled_terms.alias("enrolled_terms"),
            F.array_contains(enrolled_terms, add_years("term_code", 1)).alias(
                "returned"
            ),
        )
    )


def with_term_label(rows: DataFrame, records: Records) -> DataFrame:
    """Add ``stvterm_desc``, which is null for an unknown term code."""
    return rows.join(
        records.labels("stvterm", "term_code", "stvterm_desc"), "term_code", "left"
    )


def with_level_label(rows: DataFrame, records: Records) -> DataFrame:
    """Add ``stvlevl_desc``, which is null for an unknown level code."""
    return rows.join(
        records.labels("stvlevl", "levl_code", "stvlevl_desc"), "levl_code", "left"
    )


def with_residency_label(rows: DataFrame, records: Records) -> DataFrame:
    """Add ``stvresd_desc``, which is null for an unknown residency code."""
    return rows.join(
        records.labels("stvresd", "resd_code", "stvresd_desc"), "resd_code", "left"
    )


def with_merged_college(rows: DataFrame, records: Records) -> DataFrame:
    """Map ``coll_code`` to its post-merger code and add that college's name."""
    recoded = rows.withColumn(
        "coll_code", merged_college_code("coll_code", records.policy)
    )
    return recoded.join(
        records.labels("stvcoll", "coll_code", "stvcoll_desc"), "coll_code", "left"
    )


def with_current_program(rows: DataFrame, records: Records) -> DataFrame:
    """Add the ``program`` name, which is null if the program is no longer offered."""
    programs = records.code_list("smrprle").filter(F.col("curr_ind") == "Y")
    program_names = programs.select("code", "description").toDF(
        "program_code", "program"
    )
    return rows.join(program_names, "program_code", "left")


def with_registration_day(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``initial_reg_date``: the date the person first registered for the term."""
    registration_dates = headers.withColumn(
        "initial_reg_date", truncate_to_day("initial_reg_date")
    )
    return rows.join(registration_dates, PERSON_TERM_KEYS, "left")


def with_member_labels(members: DataFrame, records: Records) -> DataFrame:
    """Add the term, college, program and residency labels used in cohort lists."""
    return (
        with_term_label(members, records)
        .transform(with_merged_college, records)
        .transform(with_current_program, records)
        .transform(with_residency_label, records)
    )

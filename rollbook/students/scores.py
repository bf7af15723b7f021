"""Admission and placement scores, from the registrar and from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.choices import recode
from rollbook.operators.joins import fan_out_join, pivot_max_by_code, lookup_join
from rollbook.operators.skew import Skew
from rollbook.policy import Policy


def get_placement_attempts(
    attempts: DataFrame, policy: Policy, *test_codes: str
) -> DataFrame:
    """Filter to the given placement tests (default: all) and map aliases to canonical codes."""
    test_codes = test_codes or tuple(policy.placement_tests.values())
    aliases = [
        alias for alias, code in policy.test_code_aliases.items() if code in test_codes
    ]
    matching_attempts = attempts.filter(F.col("test_code").isin(*test_codes, *aliases))
    return matching_attempts.withColumn(
        "test_code", recode("test_code", policy.test_code_aliases)
    )


def get_best_scores(attempts: DataFrame, policy: Policy, *test_codes: str) -> DataFrame:
    """Return the highest ``score`` per person and placement test."""
    grouped = get_placement_attempts(attempts, policy, *test_codes).groupBy(
        "pidm", "test_code"
    )
    return grouped.agg(F.max("score").alias("score"))


def pivot_best_scores(attempts: DataFrame, policy: Policy) -> DataFrame:
    """Pivot each person's highest scores into one column per placement test."""
    placement_attempts = get_placement_attempts(attempts, policy)
    return pivot_max_by_code(
        placement_attempts, ["pidm"], "test_code", "score", policy.placement_tests
    )


def get_best_exam_scores(exams: DataFrame) -> DataFrame:
    """Return the highest warehouse ``act_score`` and ``sat_score`` per ``sis_system_id``."""
    exams_with_id = exams.filter(F.col("sis_system_id").isNotNull())
    return pivot_max_by_code(
        exams_with_id,
        ["sis_system_id"],
        "exam_code",
        "highest_exam_score",
        rules.ADMISSION_EXAMS,
    )


def with_best_exams(students: DataFrame, exams: DataFrame) -> DataFrame:
    """Add each student's highest ``act_score`` and ``sat_score``."""
    return lookup_join(
        students,
        get_best_exam_scores(exams),
        ["sis_system_id"],
        spread_by=["student_id"],
    )


def with_every_exam(students: DataFrame, exams: DataFrame, *columns: str) -> DataFrame:
    """Fan out each student to one row per combination of reported scores (default: ACT and SAT)."""
    joined = students
    skew = Skew(students, ["sis_system_id"])
    for column in columns or rules.ADMISSION_EXAMS:
        exam_rows = exams.filter(F.col("exam_code") == rules.ADMISSION_EXAMS[column])
        scores = exam_rows.select(
            "sis_system_id", F.col("highest_exam_score").alias(column)
        )
        joined = fan_out_join(joined, scores, ["sis_system_id"], skew, ["student_id"])
    return joined

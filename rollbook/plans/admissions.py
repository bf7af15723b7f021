"""College readiness reports: test scores, high schools and first math courses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.academics import index_score
from rollbook.functions.choices import first_by
from rollbook.functions.times import truncate_to_day
from rollbook.operators.joins import as_of_join, flag_matches, prefilter_by_keys
from rollbook.operators.ordered import exact_quantiles, top_n_per_group
from rollbook.sources.records import Source, open_records
from rollbook.students import courses, people, scores
from rollbook.students.cohorts import get_admitted_freshmen, get_cohort_members
from rollbook.students.registrations import PERSON_TERM_KEYS, enrolled_rows


def placement_scores_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each person's best scores on five admission and placement tests to one column per test."""
    records = open_records(spark, source)
    return scores.pivot_best_scores(records.test_attempts, records.policy)


def latest_high_school(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's latest high-school record that has a GPA or represents a GED."""
    records = open_records(spark, source)
    return people.get_latest_schools(records.details, records.policy)


def admission_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ACT composite plus ten times high-school GPA, listing everyone who has either."""
    records = open_records(spark, source)
    act_code = records.policy.placement_tests["act_score"]
    act_scores = scores.get_best_scores(records.test_attempts, records.policy, act_code)
    schools = people.get_latest_schools(records.details, records.policy)
    return act_scores.join(schools, "pidm", "full").select(
        "pidm",
        F.col("score").alias("act_score"),
        "hs_gpa",
        index_score("score", "hs_gpa").alias("index_score"),
    )


def last_sitting_before_registration(spark: SparkSession, source: Source) -> DataFrame:
    """Return all scores from a student's latest test date as of each term's registration date.

    These are the scores advisers saw. Terms with no test on or before that date are excluded.
    """
    records = open_records(spark, source)
    registration_day = truncate_to_day("initial_reg_date").alias("registration_day")
    headers = records.term_headers.select(*PERSON_TERM_KEYS, registration_day)
    attempts = records.test_attempts.select(
        "pidm", "test_date", "test_code", F.col("score").alias("test_score")
    )
    return as_of_join(
        headers, attempts, ["pidm"], "registration_day", "test_date", "inner"
    )


def cohort_score_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact quartiles of best test scores for each entering cohort."""
    records = open_records(spark, source)
    attempts = prefilter_by_keys(
        records.test_attempts, get_admitted_freshmen(records).select("pidm")
    )
    tests = records.policy.placement_tests
    scores_by_code = F.map_from_arrays(F.lit(list(tests.values())), F.array(*tests))
    # Every member gets one row per test, so each group's row count equals the cohort size.
    member_scores = (
        get_cohort_members(records)
        .join(scores.pivot_best_scores(attempts, records.policy), "pidm", "left")
        .withColumnRenamed("term_code", "cohort_term")
        .select("cohort_term", F.explode(scores_by_code).alias("test_code", "score"))
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return (
        exact_quantiles(member_scores, ["cohort_term", "test_code"], "score", quartiles)
        .filter(F.col("n_values") > 0)
        .select(
            "cohort_term",
            "test_code",
            F.col("n_values").alias("n_scored"),
            (F.col("n_values") / F.col("n_rows")).alias("share_scored"),
            *quartiles,
        )
    )


def feeder_high_schools(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Rank the high schools that send the most freshmen in each term. Ties share a rank."""
    records = open_records(spark, source)
    school_code = F.col("sorhsch_sbgi_code")
    latest_first = [-F.unix_date("sorhsch_graduation_date"), school_code]
    is_high_school = school_code.isNotNull() & ~school_code.isin(
        *records.policy.ged_schools
    )
    schools = (
        records.details.filter(people.is_from_source("sorhsch"))
        .groupBy("pidm")
        .agg(first_by(school_code, latest_first, is_high_school).alias("school_code"))
    )
    school_counts = (
        get_cohort_members(records)
        .join(schools, "pidm", "left")
        .groupBy(F.col("term_code").alias("cohort_term"), "school_code")
        .agg(F.count("school_code").alias("freshmen"), F.count("*").alias("members"))
    )
    cohort_sizes = school_counts.groupBy("cohort_term").agg(
        F.sum("members").alias("cohort_size")
    )
    ranked_schools = top_n_per_group(
        school_counts,
        ["cohort_term"],
        [F.desc("freshmen")],
        top,
        "rank",
        keep_ties=True,
    )
    return (
        ranked_schools.filter(F.col("freshmen") > 0)
        .join(cohort_sizes, "cohort_term")
        .select(
            "cohort_term",
            "school_code",
            "freshmen",
            F.col("rank").cast("bigint").alias("school_rank"),
            (F.col("freshmen") / F.col("cohort_size")).alias("cohort_share"),
        )
    )


def math_placement_by_score(
    spark: SparkSession, source: Source, band: int = 10
) -> DataFrame:
    """Count students by first math course and best placement score band as of that term's start."""
    records = open_records(spark, source)
    math_sections = courses.get_active_sections(records).filter(
        F.col("subject").isin(*records.policy.math_subjects)
        & F.col("course_number").isNotNull()
    )
    first_math_courses = (
        courses.with_course_details(enrolled_rows(records), math_sections)
        .groupBy("pidm")
        .agg(F.min(F.struct("term_code", "course_number")).alias("first"))
        .select("pidm", "first.*")
        .join(records.calendar, "term_code", "left")
    )
    aleks_code = records.policy.placement_tests["aleks"]
    # A score is effective from the date it was first achieved, so keep one row per person and score.
    score_history = (
        scores.get_placement_attempts(records.test_attempts, records.policy, aleks_code)
        .groupBy("pidm", "score")
        .agg(F.min("test_date").alias("held_from"))
    )
    best_score = F.max(
        F.when(F.col("held_from") <= F.col("term_start_date"), F.col("score"))
    )
    band_total = F.sum("n_students").over(Window.partitionBy("score_band"))
    return (
        first_math_courses.join(score_history, "pidm", "left")
        .groupBy("pidm", "course_number")
        .agg((best_score - F.pmod(best_score, F.lit(band))).alias("score_band"))
        .groupBy("score_band", "course_number")
        .agg(F.count("*").alias("n_students"))
        .withColumn("band_share", F.col("n_students") / band_total)
    )


def prospect_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the number and share of prospects who became students, by best ACT score."""
    records = open_records(spark, source)
    return (
        scores.get_best_exam_scores(records.exams)
        .filter(F.col("act_score").isNotNull())
        .transform(flag_matches, records.students, ["sis_system_id"], "is_student")
        .groupBy("act_score")
        .agg(
            F.count("*").alias("prospects"), F.count_if("is_student").alias("students")
        )
        .withColumn("yield_rate", F.col("students") / F.col("prospects"))
    )

"""Extracts of the warehouse tables used by the enrollment report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.academics import index_points, merged_college_name
from rollbook.operators.joins import lookup_join
from rollbook.settings import FIRST_CENSUS_TERM, LAST_CENSUS_TERM, EnrollmentSettings
from rollbook.sources.records import Source, open_records
from rollbook.students import scores
from rollbook.students.warehouse import get_census_population

_ENROLLMENT_KEYS = ["student_id", "term_id", "level_id"]


def student_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's country, state and county of residence at first admission."""
    return open_records(spark, source).students.select(
        "student_id",
        F.col("first_admit_country_desc").alias("country"),
        F.col("first_admit_state_code").alias("state"),
        F.col("first_admit_county_desc").alias("county"),
    )


def athlete_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return athlete enrollments with the sport and full-time or part-time status."""
    athletes_df = open_records(spark, source).enrollments.filter(F.col("is_athlete"))
    return athletes_df.select(
        *_ENROLLMENT_KEYS, "athlete_activity_desc", "student_time_code"
    )


def enrollments_between(
    spark: SparkSession,
    source: Source,
    first_term: str = FIRST_CENSUS_TERM,
    last_term: str = LAST_CENSUS_TERM,
) -> DataFrame:
    """Return all enrollments in an inclusive term range, without the report's other filters."""
    enrollments_df = open_records(spark, source).enrollments
    return enrollments_df.filter(F.col("term_id").between(first_term, last_term))


def registered_population(
    spark: SparkSession,
    source: Source,
    settings: EnrollmentSettings = EnrollmentSettings(),
) -> DataFrame:
    """Return the enrollments that pass all of the report's filters."""
    return get_census_population(open_records(spark, source), settings)


def enrollment_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrollment with its term start date, null if the term is not in the calendar."""
    records = open_records(spark, source)
    calendar_df = records.calendar.withColumnRenamed("term_code", "term_id")
    joined_df = records.enrollments.join(calendar_df, "term_id", "left")
    return joined_df.select(*_ENROLLMENT_KEYS, "term_start_date")


def enrollment_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrollment with its term start date and the student's demographics."""
    records = open_records(spark, source)
    demographics_df = records.students.select(
        "student_id",
        "birth_date",
        "gender_code",
        records.students.colRegex("`first_admit_.*`"),
        "latest_high_school_gpa",
    )
    return lookup_join(
        enrollment_calendar(spark, records), demographics_df, ["student_id"]
    )


def merged_college_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the original and post-merger primary college names for each enrollment."""
    records = open_records(spark, source)
    college_col = "primary_major_college_desc"
    merged_name = merged_college_name(college_col, records.policy).alias(
        "merged_college_desc"
    )
    return records.enrollments.select(*_ENROLLMENT_KEYS, college_col, merged_name)


def rounded_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Round each enrollment's cumulative GPA to one decimal place, with ties away from zero."""
    gpa = F.round("institutional_cumulative_gpa", 1).alias("gpa")
    return open_records(spark, source).enrollments.select(*_ENROLLMENT_KEYS, gpa)


def best_admission_exams(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest ACT and SAT scores per prospect, whether or not they became a student."""
    return scores.get_best_exam_scores(open_records(spark, source).exams)


def act_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per student and reported ACT score, with a null score if there is none."""
    records = open_records(spark, source)
    scores_df = scores.with_every_exam(records.students, records.exams, "act_score")
    return scores_df.select("student_id", "act_score")


def exam_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per student and pair of ACT and SAT scores, as in the uncorrected report."""
    records = open_records(spark, source)
    scores_df = scores.with_every_exam(records.students, records.exams)
    return scores_df.select("student_id", "act_score", "sat_score")


def enrollment_exam_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrollment with the student's best exam scores, joined on prospect ID."""
    records = open_records(spark, source)
    students_df = scores.with_best_exams(records.students, records.exams)
    joined_df = lookup_join(
        records.enrollments.select(*_ENROLLMENT_KEYS), students_df, ["student_id"]
    )
    return joined_df.select(
        *_ENROLLMENT_KEYS, "sis_system_id", "act_score", "sat_score"
    )


def warehouse_index_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded admission index from warehouse ACT scores and high school GPAs."""
    records = open_records(spark, source)
    points = index_points("act_score", "latest_high_school_gpa").alias("index_points")
    return scores.with_best_exams(records.students, records.exams).select(
        "student_id", points
    )

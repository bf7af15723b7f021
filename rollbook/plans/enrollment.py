"""Enrollment report: registered students and their demographics for a range of terms."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.scratch import new_scratch_path
from rollbook.settings import TARGET_TERM, EnrollmentSettings
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.sinks import write_report
from rollbook.sources.stored import StoredTable
from rollbook.students.scores import with_best_exams, with_every_exam
from rollbook.students.warehouse import (
    get_census_population,
    merged_college_columns,
    ethnicity,
)

# Report columns, in the order downstream consumers expect.
REPORT_COLUMNS = """
    term studentid term_start_date term_id level_id student_type birth_date gender_code ethnicity
    firstgen residency_code residency_code_desc first_admit_country_desc first_admit_state_code
    first_admit_county_desc act_score sat_score institutional_cumulative_gpa latest_high_school_gpa
    transfer_cumulative_gpa athlete_activity_desc is_athlete student_time_code
    transfer_earned_credits institutional_cumulative_credits_earned primary_major_college_desc
    college_id1 primary_major_desc secondary_major_college_desc college_id2 secondary_major_desc
""".split()

_REPORT_COLUMN_RENAMES = {
    "term_desc": "term",
    "student_id": "studentid",
    "student_type_desc": "student_type",
    "is_first_generation": "firstgen",
}

# The terms whose enrollment can still change.
OPEN_TERMS = EnrollmentSettings(first_term="202020", last_term=TARGET_TERM)


def build_enrollment_report(
    records: Records, settings: EnrollmentSettings
) -> DataFrame:
    """Build the enrollment report DataFrame without writing it.

    Exams are joined to students before students are joined to their terms, so the largest table
    is shuffled only once.
    """
    records.check("student_term_level", "student", "prospect_exam", "code_values")
    with_exams = with_best_exams if settings.corrected else with_every_exam
    students = with_exams(records.students, records.exams)
    calendar = records.calendar.withColumnRenamed("term_code", "term_id")
    college_cols = merged_college_columns(records.policy, settings.corrected)
    return (
        lookup_join(get_census_population(records, settings), students, ["student_id"])
        .join(calendar, "term_id", "left")
        .withColumns({"ethnicity": ethnicity(), **college_cols})
        .withColumnsRenamed(_REPORT_COLUMN_RENAMES)
        .select(*REPORT_COLUMNS)
    )


def enrollment_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: EnrollmentSettings = EnrollmentSettings(),
) -> DataFrame:
    """List registered students by term and level, with demographics, exam scores and colleges.

    Write the report to ``output`` as Parquet in overwrite mode and return the written rows.
    """
    return write_report(
        build_enrollment_report(open_records(spark, source), settings), output
    )


def enrollment_report_corrected(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: EnrollmentSettings = EnrollmentSettings(),
) -> DataFrame:
    """Run the enrollment report with only best exam scores and IDs, not names, in ``college_id1``."""
    return enrollment_report(spark, source, output, replace(settings, corrected=True))


def load_terms(
    records: Records, table: StoredTable, settings: EnrollmentSettings
) -> None:
    """Overwrite the report partitions for the terms in ``settings``, leaving the rest untouched.

    Existing partitions in the range that no longer have rows are cleared. ``load_no`` numbers term
    ranges in the order they were first loaded, so reloading a range is idempotent.
    """
    term_range = f"{settings.first_term} to {settings.last_term}"
    distinct_ranges = dict.fromkeys(
        [*(batch.partition(":")[2] for batch in table.batches), term_range]
    )
    load_no = list(distinct_ranges).index(term_range) + 1
    report = build_enrollment_report(records, settings).withColumn(
        "load_no", F.lit(load_no)
    )
    stale_partitions = [
        term
        for term in table.folders
        if settings.first_term <= term <= settings.last_term
    ]
    table.replace(f"{len(table.batches)}:{term_range}", report, stale_partitions)


def enrollment_term_refresh(
    spark: SparkSession,
    source: Source,
    store_path: str | None = None,
    settings: EnrollmentSettings = OPEN_TERMS,
) -> DataFrame:
    """Incrementally refresh the stored enrollment report for open terms and return per-term counts.

    A new table is first backfilled with the report's default term range.
    """
    records = open_records(spark, source)
    table = StoredTable(
        spark, store_path or new_scratch_path(spark, "enrollment"), "term_id"
    )
    if not table.batches:
        load_terms(records, table, EnrollmentSettings(corrected=settings.corrected))
    load_terms(records, table, settings)
    return (
        table.read()
        .groupBy("term_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("studentid").alias("n_students"),
            F.count("act_score").alias("act_rows"),
            F.max("load_no").alias("load_no"),
        )
    )


def ethnicity_from_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Derive one ethnicity label per warehouse student from their flags and citizenship."""
    students = open_records(spark, source).students
    return students.select("student_id", ethnicity().alias("ethnicity"))


def college_consolidation(spark: SparkSession, source: Source) -> DataFrame:
    """Map each enrollment row's colleges to their post-merger colleges, as the report does."""
    records = open_records(spark, source)
    college_cols = merged_college_columns(records.policy)
    consolidated = records.enrollments.withColumns(college_cols)
    return consolidated.select("student_id", "term_id", "level_id", *college_cols)

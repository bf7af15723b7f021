"""Extracts of the per-person tables and of test attempts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import parse_ap_result, parse_gpa
from rollbook.functions.choices import recode
from rollbook.functions.lists import collect_runs, format_list
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import first_row_per_group, add_row_number
from rollbook.sources.records import Source, open_records
from rollbook.students import people, scores
from rollbook.students.registrations import total_credits

_PERSON_TEST_KEYS = ["pidm", "test_code"]


def former_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's former IDs and names."""
    is_former = (
        people.is_from_source("spriden") & F.col("spriden_change_ind").isNotNull()
    )
    names_df = open_records(spark, source).details.filter(is_former)
    return names_df.select("pidm", names_df.colRegex("`spriden_.*`"))


def ap_comments(
    spark: SparkSession, source: Source, marker: str = rules.AP_MARKER
) -> DataFrame:
    """Return the transcript comments that the freshmen report treats as AP results."""
    return people.ap_comments(open_records(spark, source).details, marker)


def ap_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return each AP comment with the parsed result shown in the freshmen report."""
    return ap_comments(spark, source).withColumn("result", parse_ap_result("comment"))


def declared_races(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each person's race codes into a delimited string, keeping duplicates."""
    races_df = open_records(spark, source).details.filter(
        people.is_from_source("gorprac")
    )
    runs = collect_runs("gorprac_race_cde", "count")
    race_codes = format_list(runs, separator=rules.RACE_CODE_SEPARATOR).alias(
        "race_codes"
    )
    return (
        races_df.groupBy("pidm", "gorprac_race_cde")
        .count()
        .groupBy("pidm")
        .agg(race_codes)
    )


def hours_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Sum earned hours by person and GPA type, which indicates where they were earned."""
    gpa_df = open_records(spark, source).details.filter(
        people.is_from_source("shrlgpa")
    )
    hours = total_credits("shrlgpa_hours_earned").alias("hrs_earned")
    return gpa_df.groupBy("pidm", F.col("shrlgpa_gpa_type_ind").alias("gpa_type")).agg(
        hours
    )


def high_school_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw high school GPA with its numeric value, or null if it cannot be parsed."""
    high_school_df = open_records(spark, source).details.filter(
        people.is_from_source("sorhsch")
    )
    gpa = parse_gpa("sorhsch_gpa").cast("decimal(9,6)")
    return high_school_df.select(
        "pidm", F.col("sorhsch_gpa").alias("hs_gpa"), gpa.alias("gpa")
    )


def record_attributes(
    spark: SparkSession,
    source: Source,
    table: str = rules.FIRST_GENERATION_TABLE,
    attribute: str = rules.FIRST_GENERATION_ATTRIBUTE,
    seq: int = 1,
) -> DataFrame:
    """Return each student record with the person's value for the given supplemental attribute."""
    records = open_records(spark, source)
    attribute_filter = people.is_attribute(table, attribute, seq)
    value = people.attribute_value(attribute_filter).alias("attribute_value")
    attributes_df = records.details.filter(attribute_filter).groupBy("pidm").agg(value)
    return records.history.select("pidm", "effective_term").join(
        attributes_df, "pidm", "left"
    )


def first_generation_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's first-generation status from both the registrar and the warehouse."""
    records = open_records(spark, source)
    current_id = F.when(people.is_current_name(), F.col("spriden_id")).alias(
        "student_id"
    )
    people_df = records.details.groupBy("pidm").agg(
        F.min(current_id).alias("student_id"),
        people.attribute_value(people.is_attribute()).alias("first_gen"),
    )
    flags_df = records.students.select("student_id", "is_first_generation")
    return lookup_join(
        people_df, flags_df, ["student_id"], "left", records.details.select(current_id)
    )


def recoded_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each test attempt with its canonical test code."""
    records = open_records(spark, source)
    canonical_code = recode("test_code", records.policy.test_code_aliases)
    return records.test_attempts.withColumn("main_code", canonical_code)


def placement_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return attempts for the placement tests included in the freshmen report."""
    records = open_records(spark, source)
    return scores.get_placement_attempts(records.test_attempts, records.policy)


def best_test_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per person and placement test with the highest score."""
    records = open_records(spark, source)
    return scores.get_best_scores(records.test_attempts, records.policy)


def best_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest highest-scoring attempt per person and placement test."""
    return first_row_per_group(
        placement_attempts(spark, source), _PERSON_TEST_KEYS, _best_score_order()
    )


def ranked_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Rank distinct attempts per person and placement test by descending score."""
    attempts_df = placement_attempts(spark, source)
    counts_df = attempts_df.groupBy(*attempts_df.columns).agg(
        F.count("*").alias("times_reported")
    )
    return add_row_number(counts_df, _PERSON_TEST_KEYS, _best_score_order(), "place")


def _best_score_order() -> list[Column]:
    return [F.desc_nulls_last("score"), F.asc_nulls_last("test_date")]

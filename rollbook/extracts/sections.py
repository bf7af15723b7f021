"""Extracts of the section catalog, showing how course lists label and categorize sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.academics import course_label, is_first_year_course
from rollbook.functions.lists import empty_to_null
from rollbook.functions.terms import year_text
from rollbook.sources.records import Source, open_records
from rollbook.students.courses import registered_course_category
from rollbook.students.registrations import SECTION_KEYS


def section_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sections, validated against their declared schema."""
    return open_records(spark, source).sections


def section_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each section with its subject and course number, or null if both are missing."""
    label = empty_to_null(course_label("subject", "course_number"))
    return section_catalog(spark, source).select(*SECTION_KEYS, label.alias("course"))


def section_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the year and season from each section's term code."""
    season = F.substr("term_code", F.lit(5))
    return section_catalog(spark, source).select(
        *SECTION_KEYS, year_text("term_code").alias("term_year"), season.alias("season")
    )


def section_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each section's course list category, or null if none applies."""
    records = open_records(spark, source)
    return records.sections.select(
        *SECTION_KEYS, registered_course_category(records.policy).alias("listed_in")
    )


def first_year_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sections of first-year experience courses."""
    records = open_records(spark, source)
    return records.sections.filter(
        is_first_year_course("subject", "course_number", records.policy)
    )


def non_gateway_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Return sections with a non-null subject outside the gateway subjects (English and math)."""
    records = open_records(spark, source)
    sections_df = records.sections.dropna(subset="subject")
    return sections_df.filter(~F.col("subject").isin(*records.policy.gateway_subjects))

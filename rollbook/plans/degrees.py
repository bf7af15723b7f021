"""Graduation rates and time-to-degree reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.choices import is_true
from rollbook.functions.terms import fall_terms, term_year, add_years
from rollbook.settings import FIRST_YEAR, LAST_YEAR
from rollbook.sources.records import Records, Source, open_records
from rollbook.students.cohorts import get_cohort_outcomes, with_merged_college


def degree_completion(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    within_years: tuple[int, ...] = (4, 5, 6),
) -> DataFrame:
    """Count the students in each fall cohort who have graduated, are still enrolled, or have left.

    Each ``within_years`` period ends at a fall term and is reported once it has any registrations.
    """
    records = open_records(spark, source)
    years = F.col("within_years")
    graduated = _graduates_within(years)
    enrolled = _is_enrolled_after(years)
    counts = (
        _get_cohort_degree_outcomes(records, first_year, last_year)
        .withColumn("within_years", F.explode(F.lit(sorted(set(within_years)))))
        .groupBy(F.col("term_code").alias("cohort_term"), "within_years")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(graduated).alias("graduated"),
            F.count_if(~graduated & enrolled).alias("still_enrolled"),
            F.count_if(~graduated & ~enrolled).alias("not_enrolled"),
        )
    )
    observed_terms = records.registrations.select("term_code").distinct()
    is_period_end = F.col("term_code") == add_years("cohort_term", years)
    return counts.join(observed_terms, is_period_end, "left_semi").withColumn(
        "graduation_rate", F.col("graduated") / F.col("cohort_size")
    )


def time_to_degree_curves(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate the cumulative incidence of graduation and departure by college and year of study.

    Students are tracked from their first fall cohort until they graduate or miss a fall term, and
    are right-censored at the fall after ``last_year``, so recent cohorts contribute their observed
    years. The two outcomes are treated as competing risks (Aalen and Johansen, 1978).
    """
    records = open_records(spark, source)
    observed_years = F.sequence(F.lit(1), last_year + 1 - term_year("term_code"))
    event_years = F.filter(
        observed_years, lambda year: _graduates_within(year) | ~_is_enrolled_after(year)
    )
    at_risk_years = F.sequence(
        F.lit(1), F.coalesce(F.array_min(event_years), F.size(observed_years))
    )
    year = F.col("study_year")
    events = (
        _get_cohort_degree_outcomes(records, first_year, last_year)
        .withColumn("entry_term", F.min("term_code").over(Window.partitionBy("pidm")))
        .filter(F.col("term_code") == F.col("entry_term"))
        .transform(with_merged_college, records)
        .withColumn("study_year", F.explode(at_risk_years))
        .groupBy(F.col("stvcoll_desc").alias("college"), "study_year")
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(_graduates_within(year)).alias("graduated"),
            F.count_if(~_graduates_within(year) & ~_is_enrolled_after(year)).alias(
                "departed"
            ),
        )
    )
    cumulative_window = Window.partitionBy("college").orderBy("study_year")
    persistence_rate = 1 - (F.col("graduated") + F.col("departed")) / F.col("at_risk")

    def cumulative_incidence(event: str) -> Column:
        yearly_incidence = F.col("persisted") * F.col(event) / F.col("at_risk")
        return F.sum(yearly_incidence).over(cumulative_window).alias(f"p_{event}")

    return (
        events.withColumn(
            "p_persisting", F.product(persistence_rate).over(cumulative_window)
        )
        .withColumn(
            "persisted", F.lag("p_persisting", default=1.0).over(cumulative_window)
        )
        .select(
            *events.columns,
            cumulative_incidence("graduated"),
            cumulative_incidence("departed"),
            "p_persisting",
        )
    )


def _get_cohort_degree_outcomes(
    records: Records, first_year: int, last_year: int
) -> DataFrame:
    """Return fall cohort members with their ``enrolled_terms`` and ``first_award`` since entry."""
    awards = (
        records.degrees.filter(
            (F.col("degs_code") == rules.AWARDED_DEGREE)
            & (F.col("levl_code") == records.policy.course_level)
        )
        .groupBy("pidm")
        .agg(F.collect_set("award_term").alias("award_terms"))
    )
    term_filter = F.col("term_code").isin(fall_terms(first_year, last_year))
    awards_since_entry = F.filter(
        "award_terms", lambda term: term >= F.col("term_code")
    )
    members = get_cohort_outcomes(records, term_filter, carried=["coll_code"])
    return members.join(awards, "pidm", "left").withColumn(
        "first_award", F.array_min(awards_since_entry)
    )


def _graduates_within(years: Column) -> Column:
    return is_true(F.col("first_award") < add_years("term_code", years))


def _is_enrolled_after(years: Column) -> Column:
    return F.array_contains("enrolled_terms", add_years("term_code", years))

"""Student retention and progression metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import is_full_time, merged_college_code
from rollbook.functions.choices import null_to_zero, yes_no
from rollbook.functions.terms import fall_terms, main_term_index, add_years
from rollbook.operators.joins import flag_matches
from rollbook.settings import FIRST_YEAR, LAST_YEAR
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import CREDIT_TOTAL_TYPE
from rollbook.students import courses, people
from rollbook.students.aid import with_pell_flag
from rollbook.students.cohorts import get_cohort_members, get_cohort_outcomes
from rollbook.students.registrations import credit_loads, enrolled_rows, enrolled_terms


def cohort_retention(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    years: int = 6,
) -> DataFrame:
    """Count the members of each entering fall cohort who are enrolled in later fall terms.

    ``unbroken`` counts those enrolled in every fall up to that point. Fall terms with no
    registrations yet are excluded.
    """
    records = open_records(spark, source)
    later_falls = [add_years("term_code", year) for year in range(1, years + 1)]
    attended = F.array(
        *(F.array_contains("enrolled_terms", fall) for fall in later_falls)
    )
    patterns = (
        get_cohort_outcomes(records, _is_fall_term_in_range(first_year, last_year))
        .groupBy(F.col("term_code").alias("cohort_term"), attended.alias("attended"))
        .count()
        .withColumn("years_after", F.explode(F.sequence(F.lit(1), F.lit(years))))
    )

    def count_members_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    years_after = F.col("years_after")
    retention_counts = patterns.groupBy("cohort_term", "years_after").agg(
        F.sum("count").alias("cohort_size"),
        count_members_if(F.element_at("attended", years_after)).alias("retained"),
        count_members_if(F.array_min(F.slice("attended", 1, years_after))).alias(
            "unbroken"
        ),
    )
    observed_terms = records.registrations.select("term_code").distinct()
    is_follow_up_term = F.col("term_code") == add_years("cohort_term", years_after)
    return retention_counts.join(
        observed_terms, is_follow_up_term, "left_semi"
    ).withColumn("retention_rate", F.col("retained") / F.col("cohort_size"))


def retention_equity_gaps(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compare second-fall retention by Pell, first-generation and full-time status to the cohort rate."""
    records = open_records(spark, source)
    in_fall_terms = _is_fall_term_in_range(first_year, last_year)
    first_generation = records.details.filter(people.is_first_generation())
    dimensions = {
        "pell": F.col("has_pell"),
        "first_gen": F.col("is_first_gen"),
        "full_time": is_full_time("credits", records.policy),
    }
    groups = (
        get_cohort_outcomes(records, in_fall_terms)
        .transform(flag_matches, first_generation, ["pidm"], "is_first_gen")
        .transform(
            with_pell_flag, records.aid_offers.filter(in_fall_terms), records.policy
        )
        .withColumns(
            {name: yes_no(condition) for name, condition in dimensions.items()}
        )
        .unpivot(["term_code", "returned"], list(dimensions), "dimension", "flag")
        .groupBy(F.col("term_code").alias("cohort_term"), "dimension", "flag")
        .agg(F.count("*").alias("members"), F.count_if("returned").alias("retained"))
    )
    cohort_window = Window.partitionBy("cohort_term", "dimension")
    rate = F.col("retained") / F.col("members")
    cohort_rate = F.sum("retained").over(cohort_window) / F.sum("members").over(
        cohort_window
    )
    return groups.withColumns(
        {"retention_rate": rate, "rate_ratio": F.try_divide(rate, cohort_rate)}
    )


def enrollment_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Group each student's consecutive spring and fall terms into spells to find stop-outs and returns."""
    main_terms = (
        enrolled_terms(open_records(spark, source))
        .withColumn("index", main_term_index("term_code"))
        .filter(F.col("index").isNotNull())
    )
    # Gaps and islands: the term index minus the row number is constant within a spell.
    spell_key = F.col("index") - F.row_number().over(
        Window.partitionBy("pidm").orderBy("index")
    )
    spells = (
        main_terms.withColumn("missed", spell_key)
        .groupBy("pidm", "missed")
        .agg(
            F.min("term_code").alias("first_term"),
            F.max("term_code").alias("last_term"),
            F.count("*").cast("int").alias("n_terms"),
        )
    )
    spell_window = Window.partitionBy("pidm").orderBy("missed")
    return spells.select(
        "pidm",
        F.row_number().over(spell_window).alias("spell_no"),
        "first_term",
        "last_term",
        "n_terms",
        (F.lead("missed").over(spell_window) - F.col("missed")).alias("terms_away"),
    )


def college_change_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count students moving between colleges each term, ignoring changes due to college mergers."""
    records = open_records(spark, source)
    history = records.history.filter(F.col("coll_code").isNotNull())
    college = merged_college_code("coll_code", records.policy)
    previous_college = F.lag(college).over(
        Window.partitionBy("pidm").orderBy("effective_term")
    )
    flows = (
        history.select(
            F.col("effective_term").alias("term_code"),
            previous_college.alias("from_college"),
            college.alias("to_college"),
        )
        .filter(F.col("from_college") != F.col("to_college"))
        .groupBy("term_code", "from_college", "to_college")
        .agg(F.count("*").alias("moves"))
    )
    pair_window = Window.partitionBy(
        "term_code", F.sort_array(F.array("from_college", "to_college"))
    )
    reverse_moves = F.sum("moves").over(pair_window) - F.col("moves")
    return flows.withColumn("net_moves", F.col("moves") - reverse_moves)


def gateway_course_uptake(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Measure how many fall freshmen take college-level English and math before their next fall."""
    records = open_records(spark, source)
    gateway_sections = courses.get_active_sections(records).filter(
        F.col("subject").isin(*records.policy.gateway_subjects)
        & (F.col("course_number") >= rules.COLLEGE_LEVEL_NUMBER)
    )

    def get_first_term(subjects: tuple[str, ...]) -> Column:
        return F.min(F.when(F.col("subject").isin(*subjects), F.col("term_code")))

    first_terms = (
        courses.with_course_details(enrolled_rows(records), gateway_sections)
        .groupBy("pidm")
        .agg(
            get_first_term(records.policy.english_subjects).alias("english"),
            get_first_term(records.policy.math_subjects).alias("math"),
        )
    )
    next_fall = add_years("term_code", 1)
    took_english = F.col("english") < next_fall
    took_math = F.col("math") < next_fall
    return (
        get_cohort_members(records, _is_fall_term_in_range(first_year, last_year))
        .join(first_terms, "pidm", "left")
        .groupBy(F.col("term_code").alias("cohort_term"))
        .agg(
            F.count("*").alias("members"),
            F.count_if(took_english).alias("took_english"),
            F.count_if(took_math).alias("took_math"),
            F.count_if(took_english & took_math).alias("took_both"),
        )
        .withColumn("both_rate", F.col("took_both") / F.col("members"))
    )


def credit_milestones(
    spark: SparkSession, source: Source, milestones: Sequence[int] = (30, 60, 90, 120)
) -> DataFrame:
    """Find the term in which each student's attempted credits first reach each milestone."""
    running_window = Window.partitionBy("pidm").orderBy("term_code")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    milestone = F.col("milestone")
    return (
        credit_loads(enrolled_rows(open_records(spark, source)))
        .withColumn(
            "total_credits",
            null_to_zero(F.sum("credits").over(running_window)).cast(CREDIT_TOTAL_TYPE),
        )
        .withColumn("terms_taken", F.row_number().over(running_window))
        .withColumn(
            "highest_before",
            null_to_zero(F.max("total_credits").over(preceding_window)),
        )
        .withColumn("milestone", F.explode(F.lit(list(milestones))))
        .filter(
            (F.col("highest_before") < milestone)
            & (milestone <= F.col("total_credits"))
        )
        .select("pidm", "milestone", "term_code", "total_credits", "terms_taken")
    )


def _is_fall_term_in_range(first_year: int, last_year: int) -> Column:
    return F.col("term_code").isin(fall_terms(first_year, last_year))

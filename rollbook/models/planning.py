"""Forecasts of headcounts and course demand."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import merged_college_code
from rollbook.functions.choices import null_to_zero
from rollbook.functions.terms import fall_terms, is_well_formed, term_year
from rollbook.scratch import materialize
from rollbook.settings import FIRST_CENSUS_TERM, LAST_CENSUS_TERM, LAST_YEAR
from rollbook.sources.records import Source, open_records
from rollbook.students.courses import get_enrolled_courses, build_term_schedules
from rollbook.students.warehouse import get_registered_rows

# Yearly exponential decay factor for a fall term's weight in the course forecast.
_YEARLY_DECAY = 0.85
# The next intake is the median of this many recent intakes, so one outlier does not set a trend.
_RECENT_INTAKES = 3


def enrollment_projection(
    spark: SparkSession,
    source: Source,
    first_year: int = int(FIRST_CENSUS_TERM[:4]),
    last_year: int = int(LAST_CENSUS_TERM[:4]),
    years_ahead: int = 5,
) -> DataFrame:
    """Project fall headcount by college from historical retention and transition rates.

    Each projected fall also adds the same number of entrants as the last observed fall.
    """
    falls = fall_terms(first_year, last_year)
    records = open_records(spark, source)
    merged_code = merged_college_code("primary_major_college_id", records.policy)
    college = F.coalesce(merged_code, F.lit("?"))
    transition_structs = [
        F.struct(
            F.col(from_term).alias("origin"),
            F.col(to_term).alias("college_id"),
            F.lit(to_term == falls[-1]).alias("is_last"),
        )
        for from_term, to_term in pairwise(falls)
    ]
    transitions = (
        get_registered_rows(records)
        .filter(F.col("term_id").isin(falls))
        .groupBy("student_id")
        .agg(
            *(
                F.min(F.when(F.col("term_id") == fall, college)).alias(fall)
                for fall in falls
            )
        )
        .select(F.inline(F.array(*transition_structs)))
        .groupBy("origin", "college_id")
        .agg(
            F.count("*").alias("students"), F.count_if("is_last").alias("in_last_fall")
        )
    )
    transitions = materialize(transitions, "moves")

    rate = F.col("students") / F.sum("students").over(Window.partitionBy("origin"))
    rates = transitions.select("origin", "college_id", rate.alias("rate")).dropna()
    # Include every college, even with zero entrants, so none is dropped from the projection.
    entrants = transitions.select(
        F.explode(F.array("origin", "college_id")).alias("college_id"),
        F.when(F.col("origin").isNull(), F.col("in_last_fall"))
        .otherwise(0.0)
        .alias("projected"),
    ).dropna()
    headcounts = transitions.select(
        "college_id", F.col("in_last_fall").alias("projected")
    )
    projections = []
    for year in range(1, years_ahead + 1):
        continuing = rates.join(headcounts.toDF("origin", "before"), "origin").select(
            "college_id", F.col("before") * F.col("rate")
        )
        inflows = entrants.union(continuing).groupBy("college_id")
        headcounts = inflows.agg(F.sum("projected").alias("projected"))
        projections.append(headcounts.withColumn("years_ahead", F.lit(year)))
    return reduce(DataFrame.union, projections).select(
        "college_id", "years_ahead", "projected"
    )


def course_demand_forecast(
    spark: SparkSession, source: Source, year: int = LAST_YEAR + 1
) -> DataFrame:
    """Forecast each course's fall enrollment from earlier falls and return it with the actuals.

    Students are grouped into cohorts by *standing*, the years since their first fall. Each cohort
    advances a year at the historical survival rate and takes each course at the historical rate.
    An unusually large cohort thus raises second-year demand without inflating first-year demand.
    """
    term = F.col("term_code")
    target_term = f"{year}{rules.FALL}"
    fall_filter = term.endswith(rules.FALL) & (term <= target_term)
    # A fall with an unparseable year has a null age: its courses are listed but carry no weight.
    age = F.when(is_well_formed(term), year - term_year(term))
    standing = F.max(age).over(Window.partitionBy("pidm")) - age
    # Add a null sentinel course per student so the same aggregation also produces headcounts.
    course_or_sentinel = F.explode(
        F.array_append("courses", F.lit(None).cast("string"))
    )
    counts = (
        build_term_schedules(
            get_enrolled_courses(open_records(spark, source), fall_filter)
        )
        .withColumns({"age": age, "standing": standing})
        .withColumn("course", course_or_sentinel)
        .groupBy("course", "age", "standing")
        .count()
    )
    counts = materialize(counts, "demand")
    history = counts.filter(F.col("age") > 0).withColumn(
        "weighted", F.col("count") * F.pow(F.lit(_YEARLY_DECAY), "age")
    )
    forecasts = (
        history.join(
            _growth_by_standing(history.filter(F.col("course").isNull())), "standing"
        )
        .groupBy("course")
        .agg(F.sum(F.col("weighted") * F.col("growth")).alias("forecast"))
    )
    observed = counts.groupBy("course").agg(
        null_to_zero(F.sum(F.when(F.col("age") == 1, F.col("count")))).alias(
            "last_fall"
        ),
        null_to_zero(F.sum(F.when(F.col("age") == 0, F.col("count")))).alias("actual"),
        F.bool_and(F.col("age").eqNullSafe(0)).alias("is_new"),
    )
    return (
        observed.filter(F.col("course").isNotNull() & ~F.col("is_new"))
        .join(forecasts, "course", "left")
        .select(
            "course", "last_fall", null_to_zero("forecast").alias("forecast"), "actual"
        )
    )


def _growth_by_standing(headcounts: DataFrame) -> DataFrame:
    """Return next fall's expected headcount divided by weighted past headcount, per standing."""
    age, standing = F.col("age"), F.col("standing")
    stats = headcounts.groupBy("standing").agg(
        F.sum("weighted").alias("past"),
        F.sum("count").alias("ever"),
        F.sum(F.when(age == 1, F.col("count"))).alias("last_fall"),
        F.sum(F.when(age > 1, F.col("count"))).alias("followed_up"),
        F.median(F.when(age <= _RECENT_INTAKES, F.col("count"))).alias("usual"),
    )
    prev_standing_window = Window.orderBy(standing).rangeBetween(-1, -1)
    survival_rate = F.try_divide(
        "ever", F.sum("followed_up").over(prev_standing_window)
    )
    continuing = F.sum("last_fall").over(prev_standing_window) * survival_rate
    expected = F.when(standing == 0, F.col("usual")).otherwise(continuing)
    return stats.select(
        "standing", null_to_zero(F.try_divide(expected, "past")).alias("growth")
    )

"""Cumulative GPA ranks and quantiles per class, where a class is a (term, level) pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.records import Records, Source, open_records
from rollbook.students.warehouse import get_registered_rows

_PERCENTS = (10, 25, 50, 75, 90)
# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def gpa_class_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every registered student by cumulative GPA in their class, for honors and scholarships.

    Ranks are computed from counts per distinct GPA and joined back to students. A class has at
    most a few thousand distinct GPAs, regardless of its size.
    """
    gpa_df = _get_rows_with_gpa(open_records(spark, source)).select(
        "student_id", F.struct("term_id", "level_id").alias("class"), "gpa"
    )
    students = gpa_df.groupBy("class", "student_id").agg(F.max("gpa").alias("gpa"))
    class_window = Window.partitionBy("class")
    cumulative_counts = (
        students.groupBy("class", "gpa")
        .count()
        .select(
            "class",
            "gpa",
            F.sum("count").over(class_window).alias("class_size"),
            F.sum("count").over(class_window.orderBy("gpa")).alias("not_higher"),
        )
    )
    rank = F.col("class_size") - F.col("not_higher") + 1
    return lookup_join(
        students, cumulative_counts, ["class", "gpa"], skewed_like=gpa_df
    ).select(
        "class.*",
        "student_id",
        "gpa",
        "class_size",
        rank.alias("class_rank"),
        (F.col("not_higher") / F.col("class_size")).alias("percentile"),
        ((rank - 1) * 10 < F.col("class_size")).alias("top_tenth"),
    )


def approx_gpa_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate five percentiles of cumulative GPA per class, for dashboards and honor cut-offs."""
    probabilities = [percent / 100 for percent in _PERCENTS]
    quantiles = F.percentile_approx("gpa", probabilities, _QUANTILE_ACCURACY)
    gpa_by_percentile = F.map_from_arrays(F.lit(list(_PERCENTS)), "estimates")
    return (
        _get_rows_with_gpa(open_records(spark, source))
        .groupBy("term_id", "level_id")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("estimates"))
        .select("*", F.explode(gpa_by_percentile).alias("pct", "gpa"))
        .select("term_id", "level_id", "pct", "n_rows", "gpa")
    )


def _get_rows_with_gpa(records: Records) -> DataFrame:
    df = get_registered_rows(records).withColumnRenamed(
        "institutional_cumulative_gpa", "gpa"
    )
    return df.filter(F.col("gpa").isNotNull())

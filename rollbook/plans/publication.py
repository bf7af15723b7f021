"""Data for external release: headcounts with small-cell suppression, and survey samples."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordered import OrderedGroups
from rollbook.scratch import materialize
from rollbook.settings import LAST_CENSUS_TERM
from rollbook.sources.records import Source, open_records
from rollbook.students.warehouse import ethnicity, get_registered_rows


def publishable_headcounts(
    spark: SparkSession,
    source: Source,
    min_headcount: int = 10,
    min_uncertainty: int = 2,
) -> DataFrame:
    """Cross-tabulate students by ethnicity and gender per term and level, with cell suppression.

    Cells below ``min_headcount`` are ``suppressed``, along with enough complementary cells that
    totals cannot narrow a suppressed value to a range under ``min_uncertainty``. Primary and
    complementary suppressions share one flag, since distinguishing them would narrow that range.
    ``rolled_up`` is a bitmask: 2 for totals over ethnicity and 1 for totals over gender. Totals
    across terms or levels must not be published alongside this output.
    """
    records = open_records(spark, source)

    def build_dimension_key(dimension: str) -> Column:
        return F.struct(
            (F.grouping(dimension) == 1).alias("is_total"),
            F.col(dimension).alias("value"),
        )

    cells = (
        get_registered_rows(records)
        .select("student_id", F.struct("term_id", "level_id").alias("table"))
        .distinct()
        .join(records.students, "student_id", "left")
        .groupBy("table", ethnicity().alias("ethnicity"), "gender_code")
        .count()
        .cube("table", "ethnicity", "gender_code")
        .agg(
            build_dimension_key("ethnicity").alias("row"),
            build_dimension_key("gender_code").alias("column"),
            F.sum("count").alias("headcount"),
        )
        .filter(F.col("table").isNotNull())
        .select("table", "row", "column", "headcount")
    )
    cells = materialize(cells, "cells")
    suppressed = _find_cells_to_suppress(
        cells, min_headcount, min_uncertainty
    ).withColumn("hide", F.lit(True))
    rolled_up = F.col("row.is_total").cast("int") * 2 + F.col("column.is_total").cast(
        "int"
    )
    return cells.join(suppressed, ["table", "row", "column"], "left").select(
        "table.*",
        rolled_up.alias("rolled_up"),
        F.col("row.value").alias("ethnicity"),
        F.col("column.value").alias("gender_code"),
        F.when(F.col("hide").isNull(), F.col("headcount")).alias("headcount"),
        F.col("hide").isNotNull().alias("suppressed"),
    )


def stratified_survey_sample(
    spark: SparkSession,
    source: Source,
    term: str = LAST_CENSUS_TERM,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic sample of a term's students, stratified by level and gender, with weights.

    Exactly ``ceil(stratum_size * fraction)`` students are selected from each stratum: those with
    the lowest seeded hash.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"cannot draw a fraction of {fraction}")
    records = open_records(spark, source)
    population = (
        get_registered_rows(records)
        .filter(F.col("term_id") == term)
        .groupBy("student_id")
        .agg(F.min("level_id").alias("level_id"))
        .join(
            records.students.select("student_id", "gender_code"), "student_id", "left"
        )
    )
    sampling_hash = F.xxhash64(F.lit(seed), "student_id")
    sample_size = F.ceil(F.col("stratum_size") * F.lit(Decimal(str(fraction)))).cast(
        "bigint"
    )
    return (
        OrderedGroups.of(
            population, ["level_id", "gender_code"], [sampling_hash, "student_id"]
        )
        .sum_before("ahead", F.lit(1))
        .group_sum("stratum_size", F.lit(1))
        .rows.filter(F.col("ahead") < sample_size)
        .withColumn("weight", F.col("stratum_size") / sample_size)
        .drop("ahead")
    )


def _find_cells_to_suppress(
    cells: DataFrame, min_headcount: int, min_uncertainty: int
) -> DataFrame:
    """Return the corners of each small cell's lowest-cost suppression rectangle (Repsilber, 1994).

    Counts can be shifted among the suppressed corners without changing any published total.
    The rectangle through a cell's own marginal totals always protects it, so a solution exists.
    """
    cell_keys = ["table", "row", "column"]
    rectangles = (
        cells.filter(F.col("headcount") < min_headcount)
        .join(cells.toDF("table", "row", "column_2", "beside"), ["table", "row"])
        .join(cells.toDF("table", "row_2", "column", "below"), ["table", "column"])
        .join(
            cells.toDF("table", "row_2", "column_2", "across"),
            ["table", "row_2", "column_2"],
        )
        .filter(
            (F.col("row") != F.col("row_2")) & (F.col("column") != F.col("column_2"))
        )
    )
    # Increasing the small cell decreases an adjacent corner, unless one is the other's total.
    beside_increases = F.col("column.is_total") | F.col("column_2.is_total")
    below_increases = F.col("row.is_total") | F.col("row_2.is_total")
    increases = {
        "headcount": F.lit(True),
        "beside": beside_increases,
        "below": below_increases,
        "across": beside_increases == below_increases,
    }

    def get_slack(upward: bool) -> Column:
        """Return how far the cell's count can shift, capped at ``min_uncertainty``.

        Every corner must stay at least 1, since readers know that no listed cell is empty.
        """
        limits = (
            F.when(increases[corner] != upward, F.col(corner) - 1)
            for corner in increases
        )
        return F.least(F.lit(min_uncertainty), *limits)

    costs = [
        F.when(F.col(corner) >= min_headcount, F.col(corner)).otherwise(0)
        for corner in increases
    ]
    best_rectangles = (
        rectangles.filter(get_slack(True) + get_slack(False) >= min_uncertainty)
        .groupBy(*cell_keys)
        .agg(
            F.min(F.struct(sum(costs).alias("cost"), "row_2", "column_2")).alias("best")
        )
    )
    return (
        best_rectangles.withColumn("row", F.explode(F.array("row", "best.row_2")))
        .withColumn("column", F.explode(F.array("column", "best.column_2")))
        .select(*cell_keys)
        .distinct()
    )

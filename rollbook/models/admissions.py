"""Models of the admission index and its inputs."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.terms import year_text
from rollbook.models.features import ACT, GPA_RANGE, SAT_RANGE
from rollbook.operators.joins import flag_matches
from rollbook.scratch import materialize
from rollbook.settings import TARGET_TERM
from rollbook.sources.records import Source, open_records
from rollbook.students.scores import with_best_exams
from rollbook.students.warehouse import get_registered_rows

# Predictors count as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-13


def admission_index_validity(
    spark: SparkSession, source: Source, min_students: int = 10
) -> DataFrame:
    """Regress first-term college GPA on ACT score and high-school GPA, per entry year and overall.

    The ratio of the coefficients tests the index's 10:1 weighting. All fits come from a single
    aggregation of exact sums. A fit is null if it has no unique solution or a constant outcome.
    """
    records = open_records(spark, source)
    gpa = F.col("institutional_cumulative_gpa")
    first_terms = (
        get_registered_rows(records)
        .filter(F.col("level_id") == rules.UNDERGRADUATE)
        .groupBy("student_id")
        .agg(
            F.min(F.struct("term_id", gpa.isNull(), -gpa, gpa.alias("outcome"))).alias(
                "first"
            )
        )
    )
    students = (
        with_best_exams(records.students, records.exams)
        .join(first_terms, "student_id")
        .select(
            year_text("first.term_id").alias("year"),
            F.col("act_score").cast("decimal(10,0)").alias("act"),
            F.col("latest_high_school_gpa").alias("gpa"),
            "first.outcome",
        )
        .dropna()
    )
    fit_exprs = _least_squares("outcome", "act", "gpa")
    return (
        students.rollup("year")
        .agg(
            F.count("*").alias("n_students"),
            *(fit_exprs[name].alias(name) for name in fit_exprs),
        )
        .filter(F.col("n_students") >= min_students)
        .select(
            F.coalesce("year", F.lit("all")).alias("entry_year"),
            "n_students",
            *fit_exprs,
        )
    )


def act_score_imputation(
    spark: SparkSession, source: Source, term: str = TARGET_TERM
) -> DataFrame:
    """Estimate every student's ACT score from their SAT score and high-school GPA.

    A linear model is trained on students who have an ACT score and attended before ``term``.
    Each combination of available predictors gets its own intercept and slopes.
    """
    records = open_records(spark, source)
    prior_enrollments = records.enrollments.filter(F.col("term_id") < term)
    in_training = F.col("attended") & F.col("act_score").isNotNull()
    students = (
        with_best_exams(records.students, records.exams)
        .transform(flag_matches, prior_enrollments, ["student_id"], "attended")
        .select(
            "student_id",
            "act_score",
            "sat_score",
            in_training.alias("in_training"),
            F.col("latest_high_school_gpa").alias("gpa"),
        )
    )
    has_both = SAT_RANGE.known("sat_score") * GPA_RANGE.known("gpa")
    features = {
        "has_sat": SAT_RANGE.known("sat_score"),
        "has_gpa": GPA_RANGE.known("gpa"),
        "has_both": has_both,
        "sat_level": SAT_RANGE.centred("sat_score"),
        "gpa_level": GPA_RANGE.centred("gpa"),
        "sat_beside_gpa": SAT_RANGE.centred("sat_score") * has_both,
        "gpa_beside_sat": GPA_RANGE.centred("gpa") * has_both,
    }
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        materialize(students, "students").withColumns(
            {**features, "label": ACT.valid("act_score")}
        )
    )
    training = examples.filter(F.col("in_training") & F.col("label").isNotNull())
    if training.isEmpty():
        predictions = examples.withColumn("prediction", F.lit((ACT.low + ACT.high) / 2))
    else:
        predictions = LinearRegression(regParam=0.01).fit(training).transform(examples)
    return predictions.select(
        *students.drop("gpa").columns, ACT.clipped("prediction").alias("predicted_act")
    )


def _least_squares(y: str, a: str, b: str) -> dict[str, Column]:
    """Build aggregates solving the normal equations for ``y`` on decimal columns ``a``, ``b``."""
    n = F.count("*")

    def scaled_cov(left: str, right: str) -> Column:
        product_sum = F.sum(F.col(left) * F.col(right))
        return (n * product_sum - F.sum(left) * F.sum(right)).cast("double")

    def mean(name: str) -> Column:
        return F.sum(name).cast("double") / n

    determinant = scaled_cov(a, a) * scaled_cov(b, b) - scaled_cov(a, b) * scaled_cov(
        a, b
    )
    is_solvable = (
        determinant > _COLLINEARITY_TOLERANCE * scaled_cov(a, a) * scaled_cov(b, b)
    ) & (scaled_cov(y, y) > 0)
    divisor = F.when(is_solvable, determinant)
    a_weight = (
        scaled_cov(b, b) * scaled_cov(a, y) - scaled_cov(a, b) * scaled_cov(b, y)
    ) / divisor
    b_weight = (
        scaled_cov(a, a) * scaled_cov(b, y) - scaled_cov(a, b) * scaled_cov(a, y)
    ) / divisor
    explained_variation = a_weight * scaled_cov(a, y) + b_weight * scaled_cov(b, y)
    return {
        "intercept": mean(y) - a_weight * mean(a) - b_weight * mean(b),
        f"{a}_weight": a_weight,
        f"{b}_weight": b_weight,
        "r_squared": F.try_divide(explained_variation, scaled_cov(y, y)),
    }

"""Second-fall retention model and the effect of first-year courses on retention."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.academics import parse_gpa, is_first_year_course, is_full_time
from rollbook.functions.choices import is_true, null_to_zero
from rollbook.functions.terms import fall_terms
from rollbook.models.features import (
    ACT,
    GPA_RANGE,
    MATH_PLACEMENT_RANGE,
    TERM_CREDITS_RANGE,
)
from rollbook.operators.joins import flag_matches, prefilter_by_keys
from rollbook.scratch import materialize, new_scratch_path
from rollbook.settings import FIRST_YEAR, LAST_YEAR
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.sinks import publish_folder
from rollbook.students import courses, people
from rollbook.students.aid import is_pell_offer, is_positive_offer
from rollbook.students.cohorts import get_admitted_freshmen, get_cohort_outcomes
from rollbook.students.registrations import PERSON_TERM_KEYS, enrolled_rows
from rollbook.students.scores import pivot_best_scores

_PIPELINE_DIR = "pipeline"


def entering_students(records: Records, term_filter: Column) -> DataFrame:
    """Return cohort members with their first-term attributes and the ``returned`` label."""
    admitted = get_admitted_freshmen(records, term_filter).select("pidm")
    background = (
        prefilter_by_keys(records.details, admitted)
        .filter(people.is_from_source("sorhsch", "student_attribute"))
        .groupBy("pidm")
        .agg(
            parse_gpa(people.aggregate_latest_school(records.policy)["hs_gpa"]).alias(
                "hs_gpa"
            ),
            F.bool_or(people.is_first_generation()).alias("is_first_gen"),
        )
    )
    aid = (
        records.aid_offers.filter(term_filter & is_positive_offer())
        .groupBy(*PERSON_TERM_KEYS)
        .agg(
            F.bool_or(is_pell_offer(records.policy)).alias("has_pell"),
            F.sum("offer_amt").alias("aid"),
        )
    )
    attempts = prefilter_by_keys(records.test_attempts, admitted)
    return (
        get_cohort_outcomes(records, term_filter)
        .drop("enrolled_terms")
        .withColumn("is_full_time", is_full_time("credits", records.policy))
        .join(background, "pidm", "left")
        .join(pivot_best_scores(attempts, records.policy), "pidm", "left")
        .join(aid, PERSON_TERM_KEYS, "left")
    )


def train_retention_model(students: DataFrame, path: str) -> None:
    """Fit a logistic regression that predicts ``returned`` and save it under ``path``."""
    spark = students.sparkSession
    features = _feature_columns()
    train_df = students.withColumns(features).select(
        F.col("returned").cast("double"), *features
    )
    # Laplace prior: add one neutral example per class so that even a tiny dataset can be fitted.
    prior_df = spark.range(2, numPartitions=1).select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in features)
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(labelCol="returned", regParam=0.01, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(train_df.union(prior_df))
    publish_folder(
        spark,
        path,
        lambda folder: model.save(f"{folder}/{_PIPELINE_DIR}"),
        (_PIPELINE_DIR,),
    )


def score_retention(students: DataFrame, path: str) -> DataFrame:
    """Add the predicted retention probability ``p_return`` using the model saved at ``path``."""
    model = PipelineModel.load(f"{path}/{_PIPELINE_DIR}")
    scored = model.transform(students.withColumns(_feature_columns()))
    return scored.select(
        *students.columns, vector_to_array("probability")[1].alias("p_return")
    )


def retention_risk_model(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    first_year: int = FIRST_YEAR,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Predict retention for one fall's freshmen with a model trained on earlier fall cohorts."""
    term_codes = fall_terms(first_year, year)
    students = entering_students(
        open_records(spark, source), F.col("term_code").isin(term_codes)
    )
    students = materialize(students, "entering-students")
    is_latest = F.col("term_code") == term_codes[-1]
    model = model or new_scratch_path(spark, "retention-model")
    train_retention_model(students.filter(~is_latest), model)
    return score_retention(students.filter(is_latest), model).select(
        "pidm", "p_return", "returned"
    )


def first_year_course_effect(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate how a first-year-experience course in the first fall changes second-fall retention.

    Course takers are matched to non-takers in the same cohort on ACT score, high-school GPA,
    Pell status and full-time status (coarsened exact matching; Iacus, King and Porro, 2012).
    ``effect`` is the average difference over the ``matched_takers``, per cohort and for ``all``;
    ``raw_difference`` ignores the matching. Unobserved confounders can still bias the estimate.
    """
    records = open_records(spark, source)
    term_filter = F.col("term_code").isin(fall_terms(first_year, last_year))
    sections = courses.get_active_sections(records).filter(
        term_filter & is_first_year_course("subject", "course_number", records.policy)
    )
    takers = courses.with_course_details(
        enrolled_rows(records).filter(term_filter), sections
    )
    covariates = [
        F.floor(ACT.valid("act_score") / 4),
        F.floor(GPA_RANGE.valid("hs_gpa") * 2),
        is_true("has_pell"),
        F.col("is_full_time"),
    ]
    students = flag_matches(
        entering_students(records, term_filter), takers, PERSON_TERM_KEYS, "took"
    )
    return estimate_matched_effect(
        students, "term_code", covariates, F.col("took"), F.col("returned")
    )


def estimate_matched_effect(
    df: DataFrame,
    cohort_col: str,
    covariates: list[Column],
    is_treated: Column,
    outcome: Column,
) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT), stratified by ``covariates``."""
    strata = df.groupBy(cohort_col, F.struct(*covariates).alias("stratum")).agg(
        F.count_if(is_treated).alias("takers"),
        F.count_if(is_treated & outcome).alias("takers_kept"),
        F.count_if(~is_treated).alias("others"),
        F.count_if(~is_treated & outcome).alias("others_kept"),
    )
    n_treated = F.col("takers")
    n_control = F.col("others")
    weight = F.when((n_treated > 0) & (n_control > 0), n_treated)

    def raw_rate(group: str) -> Column:
        return F.try_divide(F.sum(f"{group}_kept"), F.sum(group))

    def matched_rate(group: str) -> Column:
        return F.sum(weight * F.try_divide(f"{group}_kept", group)) / F.sum(weight)

    # Pool the variance within each stratum, since it cannot be estimated from a single student.
    n = n_treated + n_control
    pooled_rate = (F.col("takers_kept") + F.col("others_kept")) / n
    variance = F.try_divide(
        pooled_rate * (1 - pooled_rate) * n * n, (n - 1.0) * n_treated * n_control
    )
    return (
        strata.rollup(cohort_col)
        .agg(
            F.coalesce(cohort_col, F.lit("all")).alias("cohort_term"),
            F.sum(n_treated).alias("takers"),
            F.sum(n_control).alias("non_takers"),
            null_to_zero(F.sum(weight)).alias("matched_takers"),
            (raw_rate("takers") - raw_rate("others")).alias("raw_difference"),
            matched_rate("takers").alias("taker_retention"),
            matched_rate("others").alias("matched_retention"),
            (matched_rate("takers") - matched_rate("others")).alias("effect"),
            (F.sqrt(F.sum(variance * weight * weight)) / F.sum(weight)).alias(
                "standard_error"
            ),
        )
        .drop(cohort_col)
    )


def _feature_columns() -> dict[str, Column]:
    """Build bounded features so that nulls and outliers cannot dominate training or scoring."""
    features = {
        "load": TERM_CREDITS_RANGE.centred(TERM_CREDITS_RANGE.clipped("credits")),
        "full_time": F.col("is_full_time").cast("double"),
        "first_generation": is_true("is_first_gen").cast("double"),
        "pell": is_true("has_pell").cast("double"),
        "aid_level": F.log1p(null_to_zero("aid")),
    }
    for name, scale in {
        "act_score": ACT,
        "aleks": MATH_PLACEMENT_RANGE,
        "hs_gpa": GPA_RANGE,
    }.items():
        features[f"{name}_level"] = scale.centred(name)
        features[f"{name}_known"] = scale.known(name)
    return features

"""Evaluate models on held-out data and check that they handle dirty or missing input."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.models import (
    admissions,
    admissions_sql,
    planning,
    planning_sql,
    retention,
)
from rollbook.models.advising import course_recommendations
from rollbook.models.segments import student_segments
from rollbook.plans.retention_sql import RETURNING_MEMBERS
from rollbook.sources.records import Records
from rollbook.students.definitions_sql import with_ctes
from tests.college import College
from tests.support import assert_results_equal, index_rows_by, run_sql, sorted_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def without_registrations_from(spark, source: str, cutoff_term: str) -> Records:
    def load_table(table):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        return (
            df.where(F.col("sfrstcr_term_code") < cutoff_term)
            if table == "sfrstcr"
            else df
        )

    return Records(load_table)


def test_imputed_scores_beat_mean_baseline_on_holdout(spark, sample):
    students = admissions.act_score_imputation(spark, sample).toArrow().to_pandas()
    holdout = students[~students.in_training].dropna(subset="act_score")
    train_mean = students[students.in_training].act_score.mean()
    assert len(holdout) >= 1000
    error = np.linalg.norm(holdout.predicted_act - holdout.act_score)
    assert error <= 0.85 * np.linalg.norm(train_mean - holdout.act_score)


def test_every_student_gets_imputed_score_in_valid_range(spark, messy_source, at_scale):
    students = admissions.act_score_imputation(spark, messy_source).toArrow()
    expected = run_sql(admissions_sql.IMPUTATION_INPUTS, messy_source)
    assert_results_equal(students.drop_columns("predicted_act"), expected)
    assert all(1 <= score <= 36 for score in students["predicted_act"].to_pylist())


def test_index_regression_recovers_coefficients_and_returns_null_if_degenerate(
    spark, tmp_path
):
    college = College()
    generators_by_year = {
        "2016": lambda n: (
            20 + n,
            2 + n % 3,
            0.5 + 0.05 * (20 + n) + 0.25 * (2 + n % 3),
        ),
        "2017": lambda n: (20 + n, 2 + n / 10, 2 + n % 2),
        "2018": lambda n: (20 + n, 2 + n % 3, 3.3),
        "2019": lambda n: (20 + n, 3.1, 2 + n % 2),
        "2020": lambda n: (20 + n if n else None, 2 + n % 3, 2 + n % 2),
    }
    for year, generate_values in generators_by_year.items():
        for n in range(10):
            key, (act, gpa, outcome) = f"{year} {n}", generate_values(n)
            first_gpa = {"institutional_cumulative_gpa": f"{outcome:.3f}"}
            college.enroll(key, f"{year}40", **first_gpa)
            college.enroll(key, "202240", institutional_cumulative_gpa=4)
            college.add(
                "student", student_id=key, sis_system_id=key, latest_high_school_gpa=gpa
            )
            college.add(
                "prospect_exam",
                sis_system_id=key,
                exam_code="ACT",
                highest_exam_score=act,
            )

    fits = sorted_rows(
        admissions.admission_index_validity(spark, college.write(tmp_path))
    )
    assert fits[0] == pytest.approx(("2016", 10, 0.5, 0.05, 0.25, 1.0))
    assert fits[1:4] == [
        (year, 10, None, None, None, None) for year in ("2017", "2018", "2019")
    ]
    # 2020 has nine complete cases: too few for a per-year row, but included in the overall fit.
    assert [fit[:2] for fit in fits[4:]] == [("all", 49)]


def test_retention_model_meets_auc_and_calibration_thresholds_on_latest_cohort(
    spark, sample, tmp_path
):
    cohort = (
        retention.retention_risk_model(spark, sample, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    retained = cohort[cohort.returned]
    not_retained = cohort[~cohort.returned]
    concordance = np.sign(
        retained.p_return.to_numpy()[:, None] - not_retained.p_return.to_numpy()
    )
    assert len(cohort) >= 1000
    assert (concordance.mean() + 1) / 2 >= 0.62
    assert abs(cohort.p_return.mean() - cohort.returned.mean()) <= 0.07


def test_retention_model_has_no_target_leakage(spark, messy_source):
    scored = retention.retention_risk_model(spark, messy_source).toArrow()
    outcomes_sql = (
        f"SELECT pidm, returned FROM ({RETURNING_MEMBERS}) WHERE term_code = '202140'"
    )
    assert_results_equal(
        scored.drop_columns("p_return"), run_sql(with_ctes(outcomes_sql), messy_source)
    )
    assert all(0 < probability < 1 for probability in scored["p_return"].to_pylist())

    pre_cutoff_records = without_registrations_from(spark, messy_source, "202220")
    probabilities = dict(
        retention.retention_risk_model(spark, pre_cutoff_records)
        .drop("returned")
        .collect()
    )
    assert probabilities == pytest.approx(
        {row[0]: row[1] for row in sorted_rows(scored)}, abs=1e-6
    )


def test_matching_removes_selection_bias(spark, tmp_path):
    college = College()
    # Each tuple is (ACT score, took the course, group size, number retained).
    groups = [
        (30, True, 30, 27),
        (30, False, 10, 8),
        (15, True, 10, 5),
        (15, False, 30, 12),
    ]
    groups.append((None, True, 5, 0))
    for group_index, (act, took_course, size, n_retained) in enumerate(groups):
        for n in range(size):
            pidm = 100 * group_index + n
            college.record(pidm)
            college.register(pidm, "SSC 1001" if took_course else "BUS 1010")
            college.add("sortest", pidm=pidm, test_code="A05", score=act)
            if n < n_retained:
                college.register(pidm, term="202240")

    effects_df = retention.first_year_course_effect(spark, college.write(tmp_path))
    by_cohort = index_rows_by(effects_df, "cohort_term")
    assert by_cohort.keys() == {"202140", "all"}
    overall = by_cohort["all"]
    assert (overall["takers"], overall["non_takers"], overall["matched_takers"]) == (
        45,
        40,
        40,
    )
    assert overall["raw_difference"] == pytest.approx(32 / 45 - 20 / 40)
    assert overall["effect"] == pytest.approx(0.1)
    assert overall["standard_error"] == pytest.approx(0.1025, abs=0.001)


def test_segments_have_low_inertia_and_match_saved_centroids(spark, sample, tmp_path):
    segments = (
        student_segments(spark, sample, str(tmp_path / "centres")).toArrow().to_pandas()
    )
    features = run_sql(
        with_ctes("""
            SELECT student_id, max(institutional_cumulative_gpa)::DOUBLE AS a,
                   max(institutional_cumulative_credits_earned)::DOUBLE AS b,
                   coalesce(max(transfer_earned_credits), 0)::DOUBLE AS c
            FROM registered GROUP BY student_id HAVING a + b IS NOT NULL"""),
        sample,
    ).to_pandas()
    assert sorted(segments.student_id) == sorted(features.student_id)

    points = features.set_index("student_id").loc[segments.student_id].to_numpy()
    centroids = np.array(sorted_rows(spark.read.parquet(str(tmp_path / "centres"))))[
        :, 1:
    ]
    distances = np.linalg.norm(
        (points[:, None] - centroids) / points.std(axis=0), axis=2
    )
    assert set(segments.segment) == set(range(5))
    assert (segments.segment == distances.argmin(axis=1)).all()
    assert np.allclose(segments.distance, distances.min(axis=1))
    assert (segments.distance**2).sum() <= 0.35 * points.size


def test_students_with_identical_features_share_one_segment(spark, tmp_path):
    college = College()
    for student_id, credits in (("a", 30), ("b", 30), ("c", 30), ("no credits", None)):
        earned_credits = {"institutional_cumulative_credits_earned": credits}
        college.enroll(student_id, institutional_cumulative_gpa="3.1", **earned_credits)
    segments = sorted_rows(student_segments(spark, college.write(tmp_path)))
    assert segments == [(student_id, 0, pytest.approx(0)) for student_id in "abc"]


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    demand = planning.course_demand_forecast(spark, sample).toArrow().to_pandas()
    assert demand.actual.sum() >= 10_000
    naive_error = (demand.last_fall - demand.actual).abs().mean()
    assert (demand.forecast - demand.actual).abs().mean() < 0.9 * naive_error


def test_forecast_has_no_target_leakage(spark, messy_source, at_scale):
    demand = planning.course_demand_forecast(spark, messy_source).toArrow()
    observed = run_sql(planning_sql.OBSERVED_COURSE_DEMAND, messy_source)
    assert_results_equal(demand.drop_columns("forecast"), observed)
    assert all(0 <= forecast < 1000 for forecast in demand["forecast"].to_pylist())

    pre_cutoff_records = without_registrations_from(spark, messy_source, "202240")
    pre_cutoff_forecast_df = planning.course_demand_forecast(
        spark, pre_cutoff_records
    ).select("course", "forecast")
    assert_results_equal(pre_cutoff_forecast_df, demand.select(["course", "forecast"]))


@pytest.mark.parametrize("tables", ["sample", "messy_source"])
def test_recommends_top_untaken_courses_and_meets_popularity_baseline(
    request, spark, tables
):
    source = request.getfixturevalue(tables)
    prior_courses = defaultdict(set)
    next_term_courses = defaultdict(set)
    continuing_pidms = set()
    for pidm, term, course in sorted_rows(
        run_sql(with_ctes("FROM course_taken"), source)
    ):
        if term <= "202140":
            (prior_courses if term < "202140" else next_term_courses)[pidm].add(course)
        if term == "202120":
            continuing_pidms.add(pidm)
    course_counts = Counter(
        course for courses in prior_courses.values() for course in courses
    )
    popular_courses = sorted(
        course_counts, key=lambda course: (-course_counts[course], course)
    )
    recommendations = defaultdict(list)
    for pidm, *row in sorted_rows(course_recommendations(spark, source)):
        recommendations[pidm].append(row)

    assert recommendations.keys() <= continuing_pidms
    hits = baseline_hits = 0
    for pidm in continuing_pidms:
        untaken_courses = [
            course for course in popular_courses if course not in prior_courses[pidm]
        ]
        ranks, courses, scores = (
            [row[i] for row in recommendations[pidm]] for i in range(3)
        )
        assert ranks == [1, 2, 3, 4, 5][: len(untaken_courses)]
        assert len(set(courses).intersection(untaken_courses)) == len(courses)
        assert scores == sorted(scores, reverse=True)
        hits += not next_term_courses[pidm].isdisjoint(courses)
        baseline_hits += not next_term_courses[pidm].isdisjoint(untaken_courses[:5])
    assert hits >= baseline_hits or tables == "messy_source"

"""Tests comparing approximate, sampled and cell-suppressed results with exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.plans import census, census_sql, grades, peers, peers_sql, publication
from rollbook.plans.enrollment_sql import ETHNICITY
from rollbook.sources.records import Records
from rollbook.students.definitions_sql import with_ctes
from tests.college import College
from tests.support import assert_results_equal, index_rows_by, run_sql, sorted_rows


@pytest.fixture(params=["sample", "messy"])
def source(request, data_root, messy_source):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    request.getfixturevalue("at_scale")
    return messy_source


def test_approx_headcounts_are_within_tolerance_and_use_compact_sketches(
    spark, source, tmp_path
):
    sketch_path = str(tmp_path / "sketches")
    estimates = sorted_rows(
        census.approx_unduplicated_headcount(spark, source, sketch_path)
    )
    exact_rows = sorted_rows(run_sql(census_sql.EXACT_RANGE_HEADCOUNTS, source))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact_rows):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert (
        spark.read.parquet(sketch_path).agg(F.max(F.length("sketch"))).first()[0]
        < 20_000
    )


def test_gpa_quantiles_are_within_one_percent_rank_error(spark, source):
    gpa_groups = run_sql(
        with_ctes(
            """
            SELECT term_id, level_id, list_sort(list(institutional_cumulative_gpa)) AS gpas
            FROM registered WHERE institutional_cumulative_gpa IS NOT NULL GROUP BY 1, 2"""
        ),
        source,
    ).to_pylist()
    quantiles = index_rows_by(
        grades.approx_gpa_quantiles(spark, source), "term_id", "level_id", "pct"
    )
    assert len(quantiles) == 5 * len(gpa_groups)
    for term, level, gpas in (row.values() for row in gpa_groups):
        rows = [
            quantiles[term, level, percentile] for percentile in (10, 25, 50, 75, 90)
        ]
        assert [row["gpa"] for row in rows] == sorted(row["gpa"] for row in rows)
        for row in rows:
            assert row["n_rows"] == len(gpas) and row["gpa"] in gpas
            assert (
                bisect_left(gpas, row["gpa"]) <= (row["pct"] + 1) / 100 * len(gpas) + 1
            )
            assert (
                bisect_right(gpas, row["gpa"]) >= (row["pct"] - 1) / 100 * len(gpas) - 1
            )


@pytest.mark.parametrize("block_size, floor", [(2048, 0.95), (32, 0.9)])
def test_similar_histories_have_exact_scores_and_near_optimal_neighbors(
    spark, source, tmp_path, block_size, floor
):
    neighbors_df = peers.similar_course_histories(spark, source, block_size=block_size)
    neighbors_df.write.parquet(str(tmp_path / "found"))
    [(mismatch_count, missing_count, similarity_ratio)] = sorted_rows(
        run_sql(
            f"""
            WITH found AS (
                SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY similarity DESC, peer_pidm)
                          AS due_rank
                FROM '{tmp_path}/found/*.parquet'),
            pair AS MATERIALIZED ({peers_sql.ALL_HISTORY_SIMILARITIES}),
            best AS (SELECT unnest(max(similarity, 5)) AS similarity FROM pair GROUP BY pidm)
            SELECT count(*) FILTER (peer_rank <> due_rank
                                    OR found.similarity IS DISTINCT FROM pair.similarity),
                   (SELECT count(*) FROM best) - count(DISTINCT (pidm, peer_pidm)),
                   sum(found.similarity) / (SELECT sum(similarity) FROM best)
            FROM found LEFT JOIN pair USING (pidm, peer_pidm)""",
            source,
        )
    )
    assert (mismatch_count, missing_count) == (0, 0)
    assert floor <= similarity_ratio <= 1 + 1e-9


@pytest.mark.parametrize("usual, max_choices", [(2, 0), (4, 0), (2, 1000)])
def test_classmate_groups_are_independent_of_matching_strategy(
    spark, messy_source, monkeypatch, usual, max_choices
):
    monkeypatch.setattr(peers, "_MAX_CHOICES", max_choices)
    groups_df = peers.classmate_groups(spark, messy_source, usual_sections=usual)
    assert_results_equal(groups_df, run_sql(peers_sql.CLASSMATE_GROUPS, messy_source))


def test_sample_draws_unbiased_ten_percent_of_each_stratum(spark, source):
    population = run_sql(
        with_ctes("""
            SELECT student_id, min(level_id), min(gender_code)
            FROM registered LEFT JOIN student USING (student_id)
            WHERE term_id = '202040' GROUP BY student_id"""),
        source,
    )
    strata = defaultdict(list)
    for student_id, *stratum in sorted_rows(population):
        strata[tuple(stratum)].append(student_id)

    sample = index_rows_by(
        publication.stratified_survey_sample(spark, source), "student_id"
    )
    assert sum(row["weight"] for row in sample.values()) == pytest.approx(
        population.num_rows
    )
    for stratum, students in strata.items():
        sampled_indices = [
            i for i, student_id in enumerate(students) if student_id in sample
        ]
        assert len(sampled_indices) == (len(students) + 9) // 10
        stratum_metadata = {
            tuple(sample[students[i]].values())[1:] for i in sampled_indices
        }
        assert stratum_metadata == {
            (*stratum, len(students), len(students) / len(sampled_indices))
        }
        lower_half_fraction = sum(i < len(students) / 2 for i in sampled_indices) / len(
            sampled_indices
        )
        assert abs(lower_half_fraction - 0.5) <= 2.5 / math.sqrt(len(sampled_indices))


def test_sample_depends_on_seed_but_not_row_order(spark, data_root):
    source = str(data_root / "sf0.01")
    shuffled = Records(
        lambda table: spark.read.parquet(f"{source}/{table}.parquet").repartition(5)
    )

    def draw_sample(tables, seed):
        return sorted_rows(
            publication.stratified_survey_sample(spark, tables, "202140", 0.3, seed)
        )

    assert draw_sample(source, 1) == draw_sample(shuffled, 1) != draw_sample(source, 2)


def find_derivable_cells(cells: list[dict]) -> list[dict]:
    """Return a table's suppressed cells whose values can be derived from its marginal totals."""
    suppressed_cells = [cell for cell in cells if cell["headcount"] is None]

    def get_coefficient(total, cell):
        dimensions = ((2, "ethnicity"), (1, "gender_code"))
        is_in_total = all(
            total["rolled_up"] & bit or total[name] == cell[name]
            for bit, name in dimensions
        )
        return -1 if cell is total else int(cell["rolled_up"] == 0 and is_in_total)

    totals = [cell for cell in cells if cell["rolled_up"]]
    coefficients = np.array(
        [
            [get_coefficient(total, cell) for cell in suppressed_cells]
            for total in totals
        ],
        dtype=float,
    )
    derivable_mask = np.isclose(
        np.diag(np.linalg.pinv(coefficients, rcond=1e-9) @ coefficients), 1
    )
    return [
        cell
        for cell, is_derivable in zip(suppressed_cells, derivable_mask)
        if is_derivable
    ]


def test_published_headcounts_are_exact_and_suppressed_cells_are_not_derivable(
    spark, source
):
    exact_cube = run_sql(
        with_ctes(f"""
            SELECT term_id, level_id, grouping(ethnicity, gender_code), ethnicity, gender_code,
                   count(DISTINCT student_id)
            FROM (SELECT *, {ETHNICITY} AS ethnicity
                  FROM registered LEFT JOIN student USING (student_id))
            GROUP BY term_id, level_id, CUBE (ethnicity, gender_code)"""),
        source,
    )
    exact_counts = {row[:5]: row[5] for row in sorted_rows(exact_cube)}
    result_df = publication.publishable_headcounts(spark, source)
    published = index_rows_by(result_df, *result_df.columns[:5])
    assert published.keys() == exact_counts.keys()

    tables = defaultdict(list)
    for key, cell in published.items():
        tables[key[:2]].append(cell)
        assert cell["suppressed"] or exact_counts[key] >= 10
        assert cell["headcount"] == (None if cell["suppressed"] else exact_counts[key])
    assert [
        cell for cells in tables.values() for cell in find_derivable_cells(cells)
    ] == []
    counts_by_is_small = Counter(
        exact_counts[key] < 10 for key, cell in published.items() if cell["suppressed"]
    )
    assert counts_by_is_small[False] < counts_by_is_small[True] / 2


def test_small_cell_triggers_three_lowest_cost_complementary_suppressions(
    spark, tmp_path
):
    college = College()
    cell_sizes = {"is_asian": (3, 12), "is_black": (11, 14), "is_white": (40, 50)}
    for flag, sizes_by_gender in cell_sizes.items():
        for gender, size in zip("FM", sizes_by_gender):
            for i in range(size):
                student_id = f"{flag} {gender} {i}"
                college.add(
                    "student", student_id=student_id, gender_code=gender, **{flag: True}
                )
                college.enroll(student_id)
    cells_df = publication.publishable_headcounts(spark, college.write(tmp_path))
    suppressed_df = cells_df.filter("headcount IS NULL").select(
        "ethnicity", "gender_code"
    )
    assert sorted_rows(suppressed_df) == [
        (ethnicity, gender)
        for ethnicity in ("Asian", "Black/African American")
        for gender in "FM"
    ]

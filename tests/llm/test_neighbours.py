"""Test nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm.kdtree import KdTree
from rollbook.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    find_nearest_neighbours,
)
from rollbook.llm.queries import similar_embeddings
from tests.llm.prose import documents
from tests.support import create_dataframe, sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_close_to_brute_force(
    result, vectors: np.ndarray, query_ids, k: int = 5
) -> None:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted_rows(result), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    for start, query_id in zip(range(0, len(rows), k), query_ids):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        _, _, ids, scores = zip(*rows[start : start + k])
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-similarities, kind="stable")[:k]))
    assert hits / len(rows) >= 0.97


def test_search_has_high_recall_on_sample_embeddings(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result = similar_embeddings(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_close_to_brute_force(result, vectors, range(0, len(vectors), 50))


def test_search_has_high_recall_with_duplicates_and_skewed_cells(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 24))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.standard_normal((300, 24)) / 1000
    embeddings = create_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    settings = SearchSettings(slot_rows=20, query_rows=10, sample_rows=100)
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), settings
    )
    assert_close_to_brute_force(result, vectors, range(0, 900, 20))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    valid = [
        (0, [1.0, 0.0]),
        (7, [1e300, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (5, [-3.0, 4.0]),
    ]
    embeddings = documents(
        spark, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)], VECTORS_SCHEMA
    )
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted_rows(result) == [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -0.6)]


def test_empty_input_returns_no_neighbours(spark):
    query = create_dataframe(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(
            create_dataframe(spark, [], VECTORS_SCHEMA), query
        ).count()
        == 0
    )


def test_kdtree_yields_all_points_by_ascending_distance():
    points = np.random.default_rng(0).standard_normal((500, 4)).round(1)
    tree = KdTree(points, depth=5)
    query = np.full(4, 0.25)
    distances = ((points - query) ** 2).sum(axis=1)
    visited = []
    for indices, distance_bound in tree.nearest_first(points, query, batch=7):
        visited += list(indices)
        assert (
            np.delete(distances, visited).min(initial=np.inf) >= distance_bound - 1e-12
        )
    assert sorted(visited) == list(range(500))
    assert np.diff(distances[visited]).min() > -1e-12
    assert all(
        tree.gaps(point)[box] == 0 for point, box in zip(points, tree.box_of(points))
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)

"""Tests that encoding sets as compact keys preserves their sort order and their items."""

import random

import pytest
from pyspark.sql import functions as F

from rollbook.operators import similarity
from tests.support import create_dataframe, sorted_rows

SETS_SCHEMA = "id bigint, items array<string>, is_query boolean"


@pytest.mark.parametrize("catalog, bytes_per_item", [(100, 1), (5000, 2)])
def test_sort_keys_are_compact_and_preserve_hash_order(spark, catalog, bytes_per_item):
    rng = random.Random(5)
    item_sets = [
        {f"C{item}" for item in rng.sample(range(catalog), n % 60)} for n in range(180)
    ]
    sets_df = create_dataframe(
        spark,
        [(n, sorted(items), n < 30) for n, items in enumerate(item_sets)],
        SETS_SCHEMA,
    )

    keyed_rows = (
        similarity._build_sort_keys(sets_df, 2)
        .filter("ordering = 1")
        .orderBy("key", "id")
        .collect()
    )
    sorted_hashes = F.sort_array(
        F.transform("items", lambda item: F.hash(F.lit(2), item))
    )
    assert [row.id for row in keyed_rows] == [
        row.id for row in sets_df.orderBy(sorted_hashes, "id").collect()
    ]
    assert sum(len(row.key) for row in keyed_rows) <= bytes_per_item * sum(
        map(len, item_sets)
    )

    expected = []
    for n, query in enumerate(item_sets[:30]):
        candidates = [
            (m, other) for m, other in enumerate(item_sets) if m != n and query & other
        ]
        top_k = sorted(
            (-len(query & other) / len(query | other), m) for m, other in candidates
        )[:2]
        expected += [
            (n, m, -neg_jaccard, rank) for rank, (neg_jaccard, m) in enumerate(top_k, 1)
        ]
    assert sorted_rows(similarity.find_most_similar_sets(sets_df, k=2)) == sorted(
        expected
    )

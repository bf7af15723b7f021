"""Compare generic operators with brute-force implementations on inputs skewed by one hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.functions.lists import collect_runs, format_truncated_list
from rollbook.operators import baskets, graphs, intervals, joins, ordered
from rollbook.operators.similarity import find_most_similar_sets
from rollbook.operators.skew import Skew
from tests.support import (
    assert_results_equal,
    create_dataframe,
    session_settings,
    sorted_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups are split across tasks on small inputs."""
    with session_settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark, chance):
    keys = [0] * 8 + [None, None, 1, 2, 3, 4]
    rows = [
        (n, chance.choice(keys), chance.choice([None, *range(-20, 60)]))
        for n in range(3000)
    ]
    return create_dataframe(
        spark, [*rows, (3000, 9, None), (3001, 8, 5)], "id int, key int, value int"
    )


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, at_scale, skewed, how):
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (8, "d"), (None, "e")]
    lookup_df = create_dataframe(spark, lookup_rows, "key int, x string")
    assert_results_equal(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, ["key"], how),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, at_scale, skewed):
    lookup_df = create_dataframe(spark, [(0, "a")], "key int, x string")
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_fraction(joins.lookup_join(skewed, lookup_df, ["key"])) < 0.25
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (F.col("id") * 0).alias("key")
    )
    lookup_df = create_dataframe(spark, [(0, "a")], "key bigint, x string")
    assert (
        largest_partition_fraction(joins.lookup_join(duplicates_df, lookup_df, ["key"]))
        < 0.25
    )


def test_fan_out_join_matches_plain_left_join(spark, at_scale, skewed):
    left_df = create_dataframe(
        spark,
        [(0, "a"), (0, "b"), (8, "c"), (77, "d"), (None, "e")],
        "key int, x string",
    )
    joined_df = joins.fan_out_join(left_df, skewed, ["key"])
    assert_results_equal(joined_df, left_df.join(skewed, ["key"], "left"))
    assert largest_partition_fraction(joined_df) < 0.25


def test_fan_out_join_adds_no_rows_for_unmatched_salts(spark, at_scale):
    duplicates_df = spark.range(50, numPartitions=1).select(
        (F.col("id") * 0).alias("key"), F.lit("x")
    )
    joined_df = joins.fan_out_join(spark.range(2).toDF("key"), duplicates_df, ["key"])
    assert sorted_rows(joined_df) == [(0, "x")] * 50 + [(1, None)]


def test_fan_out_join_distributes_hot_keys_from_either_side(spark, at_scale):
    id_col = F.col("id")
    left_key = F.when(id_col % 2 == 0, None).when(id_col % 8 == 1, -1).otherwise(id_col)
    left_df = spark.range(40_000, numPartitions=16).select("id", left_key.alias("key"))
    right_key = F.when(id_col % 2 == 0, 3).otherwise(id_col)
    right_df = (
        spark.range(-1, 20_000, numPartitions=16)
        .select(right_key, id_col)
        .toDF("key", "x")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.fan_out_join(
            left_df, right_df, ["key"], left_df, spread_by=["id"]
        )
        assert_results_equal(joined_df, left_df.join(right_df, ["key"], "left"))
        partition_sizes = np.bincount(
            joined_df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        )
    assert partition_sizes.max() <= 3 * np.median(partition_sizes)


def test_fan_out_join_returns_all_pairs_when_key_is_hot_on_both_sides(
    spark, at_scale, skewed
):
    left_df = skewed.filter("id < 300")
    right_df = skewed.filter("id < 90").toDF("other", "key", "x")
    joined_df = joins.fan_out_join(left_df, right_df, ["key"], left_df)
    assert_results_equal(joined_df, left_df.join(right_df, ["key"], "left"))


def test_detects_over_1000_hot_keys_with_many_shuffle_partitions(spark, at_scale):
    df = spark.range(24_000).select((F.col("id") % 1200).alias("key"))
    conf = {"spark.sql.shuffle.partitions": "2000"} | dict.fromkeys(
        NO_COALESCE_CONF, "true"
    )
    with session_settings(spark, conf):
        assert len(Skew(df, ["key"]).hot_keys(["key"])) == 1200


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    df = create_dataframe(
        spark, [("few", 2), ("many", 400_001)], "name string, times bigint"
    )
    repeated_df = joins.repeat_rows(df, F.col("times"), spread=True)
    assert sorted_rows(repeated_df.groupBy("name").count()) == [
        ("few", 2),
        ("many", 400_001),
    ]
    assert largest_partition_fraction(repeated_df) < 0.3


def test_prefilter_prunes_rows_when_key_set_is_too_large_to_broadcast(spark, at_scale):
    filtered_df = joins.prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 100)
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 1020


@pytest.mark.parametrize("how", ["left", "inner"])
def test_as_of_join_keeps_all_tied_rows(spark, either_plan, how):
    versions = [
        (1, "a", "old"),
        (1, "c", "x"),
        (1, "c", "x"),
        (1, "c", None),
        (1, "e", "new"),
    ]
    history_df = create_dataframe(
        spark, versions, "key int, since string, value string"
    )
    probes_df = create_dataframe(spark, [(1, "d"), (2, "d")], "key int, at string")
    unmatched = [(2, "d", None, None)] if how == "left" else []
    assert sorted_rows(
        joins.as_of_join(probes_df, history_df, ["key"], "at", "since", how)
    ) == [
        (1, "d", "c", None),
        (1, "d", "c", "x"),
        (1, "d", "c", "x"),
        *unmatched,
    ]


def test_as_of_join_returns_entire_latest_row_at_or_before_probe(spark):
    history_df = create_dataframe(
        spark,
        [
            (1, "b", "old"),
            (1, "d", None),
            (1, "f", "future"),
            (1, None, "x"),
            (None, "a", "x"),
        ],
        "key int, since string, value string",
    )
    probes = [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (1, "c"),
        (1, "e"),
        (1, None),
        (2, "z"),
        (None, "z"),
    ]
    joined_df = joins.as_of_join(
        create_dataframe(spark, probes, "key int, at string"),
        history_df,
        ["key"],
        "at",
        "since",
    )
    assert sorted_rows(joined_df) == [
        (None, "z", None, None),
        (1, None, None, None),
        (1, "a", None, None),
        (1, "b", "b", "old"),
        (1, "c", "b", "old"),
        (1, "c", "b", "old"),
        (1, "e", "d", None),
        (2, "z", None, None),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_running_aggregates_match_window_functions(at_scale, skewed, keys):
    sliced_df = (
        ordered.OrderedGroups.of(skewed, keys, [F.desc("id")])
        .sum_before("sum", "value")
        .max_before("max", "value")
        .group_sum("total", "value")
        .rows
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(F.desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.withColumns(
        {
            "sum": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            "max": F.max("value").over(preceding_window),
            "total": F.sum("value").over(group_window),
        }
    )
    assert_results_equal(sliced_df, expected_df)
    assert (
        largest_partition_fraction(sliced_df)
        < 0.2
        < 0.5
        < largest_partition_fraction(expected_df)
    )


def test_only_hot_groups_are_sliced_and_materialized(at_scale, skewed, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordered, "materialize", lambda df, _: materialized_dfs.append(df) or df
    )
    ordered.add_row_number(skewed, ["value"], ["id"], "place")
    assert not materialized_dfs
    ordered.add_row_number(skewed.filter("key IN (0, 8, 9)"), ["key"], ["id"], "place")
    assert [sorted_rows(df.select("key").distinct()) for df in materialized_dfs] == [
        [(0,)]
    ]


def test_exact_quantiles_match_numpy(either_plan, skewed):
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    groups = defaultdict(list)
    for _, key, value in skewed.collect():
        groups[key].append(value)
    actual = ordered.exact_quantiles(skewed, ["key"], "value", probabilities).collect()
    assert len(actual) == len(groups)
    for key, n_rows, n_values, *quantiles in actual:
        values = [value for value in groups[key] if value is not None]
        assert (n_rows, n_values) == (len(groups[key]), len(values))
        expected = (
            np.quantile(values, list(probabilities.values())) if values else [None] * 5
        )
        assert quantiles == pytest.approx(list(expected))


def test_limit_items_by_bytes_prunes_rows_without_changing_truncated_list(
    either_plan, skewed
):
    items_df = skewed.select("id", "key", F.col("value").cast("string")).dropna(
        subset="value"
    )

    def build_truncated_lists(df):
        return df.groupBy("key").agg(
            format_truncated_list(collect_runs("value", F.lit(1)), 50).alias("list")
        )

    limited_df = ordered.limit_items_by_bytes(items_df, ["key"], "value", 50)
    assert_results_equal(
        build_truncated_lists(limited_df), build_truncated_lists(items_df)
    )
    assert limited_df.count() < 120


@pytest.fixture
def spans(chance):
    """Return intervals from zero length to decades, skewed to key 0 and hour-aligned so many abut."""
    interval_ends = {(2, datetime(1969, 12, 31)): datetime(9999, 12, 31)}
    for _ in range(300):
        start = datetime(2021, 3, 1) + timedelta(hours=chance.randrange(2000))
        duration = timedelta(hours=chance.choice([0, 1, 1, 2, 5, 9] * 20 + [400]))
        interval_ends[chance.choice([0, 0, 0, 1, 2]), start] = start + duration
    return [(key, start, end) for (key, start), end in interval_ends.items()]


INTERVALS_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz"


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=3)])
def test_assign_spell_start_matches_sequential_interval_merge(
    spark, either_plan, spans, gap
):
    expected, current_spells = [], {}
    for key, start, end in sorted(spans):
        spell_start, max_end = current_spells.get(key, (start, end))
        current_spells[key] = (
            start if start - gap > max_end else spell_start,
            max(max_end, end),
        )
        expected.append((key, start, end, current_spells[key][0]))
    actual_df = intervals.assign_spell_start(
        create_dataframe(spark, spans, INTERVALS_SCHEMA), ["key"], "start", "end", gap
    )
    assert sorted_rows(actual_df) == expected


def test_each_point_joins_only_earliest_containing_interval(spark, either_plan, spans):
    epsilon = timedelta(microseconds=1)
    points = {
        (k, t + d)
        for k, *bounds in spans
        for t in bounds
        for d in (-epsilon, 0 * epsilon, epsilon)
    }
    expected = {}
    for key, start, end in sorted(spans, reverse=True):
        expected |= {(k, t): start for k, t in points if k == key and start <= t <= end}

    trimmed_df = intervals.trim_overlaps(
        create_dataframe(spark, spans, INTERVALS_SCHEMA), ["key"], "start", "end"
    )
    points_df = create_dataframe(spark, list(points), "key int, at timestamp_ntz")
    joined_df = intervals.point_in_interval_join(
        points_df, trimmed_df, ["key"], "at", "owns_from", "end"
    )
    assert sorted_rows(joined_df.select("key", "at", "start")) == sorted(
        (*point, start) for point, start in expected.items()
    )


def test_connected_components_handles_long_chains_and_hubs_per_scope(
    spark, either_plan, chance
):
    ids = chance.sample(range(-(2**61), 2**61), 1500)
    chains = [
        ("a", ids[:600]),
        ("a", ids[1400:1402]),
        ("b", ids[500:700]),
        ("b", range(300)),
    ]
    components = [*chains, ("a", ids[600:1400])]
    edges = [("a", ids[600], node) for node in ids[601:1400]]
    edges += [(scope, *pair) for scope, nodes in chains for pair in pairwise(nodes)]
    edges.append(("only a loop", 1, 1))
    edges_df = create_dataframe(
        spark, edges + edges[:50], "scope string, src bigint, dst bigint"
    )
    assert sorted_rows(graphs.connected_components(edges_df, ["scope"])) == sorted(
        (scope, node, min(nodes), len(nodes))
        for scope, nodes in components
        for node in nodes
    )


def test_n_nodes_sharing_a_value_produce_n_minus_one_edges(spark, either_plan):
    df = create_dataframe(
        spark, [(node, "same") for node in range(500)], "node bigint, value string"
    )
    assert graphs.build_edges_by_shared_value(df, "node", ["value"]).count() == 499


@pytest.mark.parametrize("n_nodes", [3, 6])
def test_page_rank_matches_power_iteration(spark, n_nodes):
    weights = {(0, 1): 3, (0, 2): 1, (1, 0): 2, (2, 1): 5, (2, 3): 1, (5, 0): 4}
    weights = {edge: weight for edge, weight in weights.items() if max(edge) < n_nodes}
    matrix = np.zeros((n_nodes, n_nodes))
    for edge, weight in weights.items():
        matrix[edge] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(6):
        scores = 0.15 / n_nodes + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )

    nodes_df = create_dataframe(spark, [(node,) for node in range(n_nodes)], "node int")
    edges_df = create_dataframe(
        spark, [(*e, w) for e, w in weights.items()], "src int, dst int, weight int"
    )
    ranks_df = graphs.page_rank(nodes_df, edges_df, iterations=6, damping=0.85)
    assert dict(ranks_df.collect()) == pytest.approx(dict(enumerate(scores)))


def test_frequent_itemsets_match_brute_force_counts(spark, chance):
    transactions = [chance.sample("abcdefgh", chance.randint(1, 5)) for _ in range(150)]
    transactions.append([*"abcdefghijklmnopqrstuvwxyz", "a"])
    counts = Counter(
        subset
        for items in transactions
        for size in (1, 2, 3)
        for subset in combinations(sorted(set(items)), size)
    )
    rows = [
        (transaction_id, item)
        for transaction_id, items in enumerate(transactions)
        for item in items
    ]
    baskets_df = baskets.build_weighted_baskets(
        create_dataframe(spark, rows, "o int, item string"), ["o"], "item"
    )
    actual = baskets.frequent_sets(baskets_df, min_weight=9, max_size=3).collect()
    assert sorted((tuple(items), weight) for items, weight in actual) == sorted(
        (subset, weight) for subset, weight in counts.items() if weight >= 9
    )


def test_similarity_search_finds_all_matches_for_sets_with_only_rare_items(
    spark, at_scale
):
    sets = [
        (n, [f"pair {n % 200}", *(f"{n} {i}" for i in range(20))], n < 50)
        for n in range(400)
    ]
    sets.append((400, ["nobody else"], True))
    sets_df = create_dataframe(
        spark, sets, "id bigint, items array<string>, is_query boolean"
    )
    actual_df = find_most_similar_sets(sets_df, k=2, block_size=8)
    assert sorted_rows(actual_df) == [(n, n + 200, 1 / 41, 1) for n in range(50)]

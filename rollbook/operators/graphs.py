"""Distributed connected components and PageRank."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import is_small, get_shuffle_partitions
from rollbook.operators.skew import split_hot_keys
from rollbook.scratch import materialize

# With Spark's default batch size, a task merges up to two million edges at a time.
_MAX_BUFFERED_BATCHES = 200
_CHECKPOINT_INTERVAL = 5
_MAX_BROADCAST_NODES = 200_000


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, shared_cols: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Build edges (``src``, ``dst``) connecting all nodes with equal values in ``shared_cols``.

    Each node links to its group's minimum node, so n nodes yield n - 1 edges rather than all pairs.
    Hot groups are linked within salt buckets first, and then across the buckets' roots.
    """
    group_keys = [*scope, *shared_cols]

    def link_to_min_node(members: DataFrame, *salt: Column) -> DataFrame:
        return members.withColumn(
            "dst", F.min("src").over(Window.partitionBy(*group_keys, *salt))
        )

    hot_df, non_hot_df = split_hot_keys(
        df.select(*group_keys, F.col(node_col).alias("src")), group_keys
    )
    if hot_df is None:
        edges = link_to_min_node(non_hot_df)
    else:
        salted = link_to_min_node(
            hot_df, F.pmod(F.xxhash64("src"), F.lit(get_shuffle_partitions(df)))
        )
        bucket_roots = salted.where(F.col("src") == F.col("dst")).drop("dst")
        edges = salted.union(link_to_min_node(non_hot_df.union(bucket_roots)))
    return edges.where(F.col("src") != F.col("dst")).select(*scope, "src", "dst")


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component`` (minimum node id) and its ``size``.

    Edges (``src``, ``dst``) are undirected and connect bigint nodes within the same ``scope``.
    Each task finds the local components (``piece``) of its edges and labels each with a member
    node. Local components that share a node form a contracted graph, and the process repeats until
    no edges remain. A path shrinks by a constant factor per level on average, and much faster if
    its ids are close together.
    """
    scope = list(scope)
    levels: list[DataFrame] = []
    edges = edges.where(F.col("src") != F.col("dst")).select(*scope, "src", "dst")
    edges = materialize(edges.distinct(), "edges")
    while not (levels and edges.isEmpty()):
        # Once the edges fit in one task, coalesce them to finish the contraction there.
        by_range = edges.repartitionByRange(*scope, "dst", "src")
        partitioned = edges.coalesce(1) if is_small(edges) else by_range
        schema = partitioned.toDF(*scope, "node", "piece").schema
        local_labels = materialize(
            partitioned.mapInPandas(_make_local_component_finder(len(levels)), schema),
            "pieces",
        )
        levels.append(local_labels)
        contracted_edges = build_edges_by_shared_value(
            local_labels, "piece", ["node"], scope
        )
        edges = materialize(contracted_edges.distinct(), "edges")

    resolved_labels = None
    for local_labels in reversed(levels):
        labels = local_labels.groupBy(*scope, "node").agg(F.min("piece").alias("piece"))
        if resolved_labels is not None:
            roots = resolved_labels.toDF(*scope, "piece", "_end")
            labels = lookup_join(
                labels, roots, [*scope, "piece"], skewed_like=local_labels
            ).select(*scope, "node", F.coalesce("_end", "piece").alias("piece"))
        resolved_labels = materialize(labels, "pieces")
    components = resolved_labels.groupBy(*scope, "piece").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(resolved_labels, components, [*scope, "piece"], "inner").drop(
        "piece"
    )


def _make_local_component_finder(
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Return a bounded-memory ``mapInPandas`` function from edges to (``node``, ``piece``) rows.

    The closure references nothing else in this package, so executors don't need it installed.
    """
    max_batches = _MAX_BUFFERED_BATCHES

    def find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        parent = np.arange(n_nodes)
        while (unmerged := parent[src] != parent[dst]).any():
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        return parent

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, max_batches)):
            edges = pd.concat(buffered)
            scope = list(edges.columns[:-2])
            endpoints = edges.melt(scope, ["src", "dst"], value_name="node")[
                [*scope, "node"]
            ]
            # Label each component with its lowest-hash node to avoid worst-case id orderings.
            hashed = endpoints.assign(
                hash=pd.util.hash_array(endpoints["node"].to_numpy() ^ seed)
            )
            node_idx = (
                hashed.groupby([*scope, "hash", "node"], dropna=False)
                .ngroup()
                .to_numpy()
            )
            nodes = endpoints.iloc[np.unique(node_idx, return_index=True)[1]]
            root_idx = find_roots(len(nodes), *np.split(node_idx, 2))
            yield nodes.assign(piece=nodes["node"].to_numpy()[root_idx])

    return find_local_components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node`` from edges (``src``, ``dst``, ``weight``).

    Dangling nodes (those with no outgoing edges) distribute their score evenly to all nodes. Their
    total score is tracked in a virtual node with a null id, so each iteration is a single join and
    aggregation with no global sum.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    nodes = materialize(
        nodes.join(out_weights.toDF("node", "outgoing"), "node", "left"), "nodes"
    )
    n_nodes, n_non_dangling = nodes.agg(F.count("*"), F.count("outgoing")).first()
    uniform_prob = 1 / max(n_nodes, 1)
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)

    transitions = lookup_join(edges, out_weights, ["src"], "inner").select(
        "src", "dst", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    transitions = transitions.union(
        nodes.select(virtual_node, "node", F.lit(uniform_prob))
    )
    dangling_nodes = nodes.where(F.col("outgoing").isNull()).select(
        F.col("node").alias("dst")
    )
    to_virtual = (
        transitions.join(dangling_nodes, "dst", "left_semi")
        .groupBy("src")
        .agg(virtual_node.alias("dst"), F.sum("share").alias("share"))
    )
    # The virtual node links to every node, so it must keep its row even with no dangling nodes.
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        virtual_node, virtual_node, F.lit(0.0)
    )
    transitions = materialize(
        transitions.unionByName(to_virtual).union(self_loop), "shares"
    )

    initial_score = (
        F.when(F.col("node").isNull(), n_nodes - n_non_dangling).otherwise(1)
        * uniform_prob
    )
    restart_score = initial_score * (1 - damping)
    scores = (
        transitions.select(F.col("dst").alias("node"))
        .distinct()
        .withColumn("score", initial_score)
    )
    for iteration in range(1, iterations + 1):
        prev_scores = F.broadcast(scores) if n_nodes <= _MAX_BROADCAST_NODES else scores
        scores = (
            transitions.join(prev_scores, F.col("src").eqNullSafe(F.col("node")))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
            .select("node", (restart_score + F.col("passed") * damping).alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
    return scores.where(F.col("node").isNotNull())

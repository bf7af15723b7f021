"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Each round joins linked nodes to their neighbours' shards and proposes moving each node to the
shard with most of its neighbours. Proposals are aggregated into a bounded number of move batches,
which are approved as far as shard size limits allow (after Ugander and Backstrom, 2013). Isolated
nodes are assigned last to balance the shards.
"""

import heapq
import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollbook.llm.rows import join_materialized
from rollbook.llm.texts import text_bytes
from rollbook.operators.joins import flag_matches
from rollbook.operators.ordered import add_row_number
from rollbook.scratch import materialize, materialize_and_clean_up

# Per-document storage overhead in addition to the text.
ID_BYTES = 8

_TEXT_KEYS = ["text_hash", "text_crc32"]
_MOVE_BATCH_KEYS = ["shard", "target", "urgency", "draw"]
_MAX_PRIORITY = 3
_BATCHES_PER_PRIORITY = 1 << 14
_MAX_SHARDS = 512

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardSettings:
    """Shard count, imbalance tolerance and stopping criteria for label propagation."""

    shards: int = 24
    # Fraction by which a shard may deviate from the mean size to co-locate linked nodes.
    slack: float = 0.01
    max_rounds: int = 10
    # Stop when the last two rounds together reduce the edge cut by at most this fraction of links.
    min_gain: float = 0.005

    def __post_init__(self) -> None:
        # These limits bound the number of move batches and buckets collected to the driver.
        if not (1 <= self.shards <= _MAX_SHARDS and self.slack >= 0.001):
            raise ValueError(
                f"need 1 to {_MAX_SHARDS} shards and a slack of at least 0.001"
            )

    @property
    def lots(self) -> int:
        """Number of hash buckets for initial assignment, each a quarter of a shard's slack."""
        return round(4 * self.shards / self.slack)


def shard_documents(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Shard documents by byte size, co-locating identical texts where shard capacity allows.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (zero-based position in the
    shard) for each row. Null text is treated as empty. Rows with the same id, or the same text and
    a null id, stay in one shard unless that would skew the shards, in which case they are assigned
    as if their ids were distinct.
    """
    doc_sizes = _compute_doc_sizes(docs)
    doc_sizes = _split_nodes(doc_sizes, _find_oversized_nodes(doc_sizes, settings))
    sharded_df = materialize(
        join_materialized(doc_sizes, _assign_shards(doc_sizes, settings), ["node"]),
        "placed",
    )
    numbered_df = add_row_number(sharded_df, ["shard"], ["node", "text_hash"], "slot")
    slot = (F.col("slot") - 1).cast("bigint").alias("slot")
    return numbered_df.select("doc_id", "size", "text_crc32", "shard", slot)


def write_shards(
    docs: DataFrame, output_path: str, settings: ShardSettings = ShardSettings()
) -> None:
    """Write full rows as Parquet to a new ``<output_path>/shard=<n>`` partition for each shard.

    Reading a shard's files in filename order yields its rows in slot order. Any existing ``shard``
    column is replaced.
    """
    doc_sizes = _compute_doc_sizes(docs)
    oversized_nodes = _find_oversized_nodes(doc_sizes, settings)
    assignments = _assign_shards(_split_nodes(doc_sizes, oversized_nodes), settings)
    keyed_docs = docs.drop("shard").select(
        *_node_and_hash_columns(), F.struct("*").alias("row")
    )
    sharded_df = join_materialized(
        _split_nodes(keyed_docs, oversized_nodes), assignments, ["node"]
    )
    sort_keys = ["shard", "node", "text_hash"]
    sorted_df = sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(output_path)


def assign_balanced_shards(
    nodes: DataFrame, links: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign a ``shard`` to ``nodes`` (``node``, ``size``), cutting few ``links`` (``src``, ``dst``).

    No shard exceeds the mean size by more than the slack, unless individual nodes are too large.
    Links are undirected; duplicates, self-loops and links to unknown nodes are ignored. Sizes of
    duplicate nodes are summed, null sizes count as 0, and null nodes are dropped.
    """
    endpoints = links.filter(F.col("src") != F.col("dst")).select("src", "dst")
    edges = (
        endpoints.union(endpoints.select("dst", "src"))
        .distinct()
        .toDF("node", "neighbour")
    )
    edges = materialize(edges, "edges")
    size_sum = F.coalesce(F.sum("size"), F.lit(0))
    nodes = nodes.dropna(subset="node").groupBy("node").agg(size_sum.alias("size"))
    nodes = materialize(flag_matches(nodes, edges, ["node"], "linked"), "nodes")
    total_size = nodes.agg(size_sum).first()[0]
    n_links = edges.count() // 2
    mean_load = total_size / settings.shards

    loads = [0] * settings.shards
    assignments = materialize(
        _level(nodes.filter("linked"), loads, mean_load, settings), "shards"
    )
    # Relax the lower bound, since isolated nodes can fill underloaded shards afterwards.
    load_bounds = (
        mean_load * (1 - settings.slack) - (total_size - sum(loads)),
        mean_load * (1 + settings.slack),
    )
    gains: list[int] = []
    while n_links and len(gains) < settings.max_rounds:
        assignments, gain = _propagate_labels(
            assignments, edges, loads, load_bounds, turn=len(gains)
        )
        gains.append(gain)
        log.info("round %d gained %d of %d links", len(gains), gain, n_links)
        if len(gains) > 1 and sum(gains[-2:]) <= settings.min_gain * n_links:
            break
    return assignments.union(
        _level(nodes.filter(~F.col("linked")), loads, mean_load, settings)
    ).drop("size")


def _node_and_hash_columns() -> list[Column]:
    text_hash = F.xxhash64(text_bytes())
    node = F.coalesce(F.col("doc_id").cast("bigint"), text_hash)
    return [node.alias("node"), text_hash.alias("text_hash")]


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    text = text_bytes()
    doc_sizes = docs.select(
        "doc_id",
        *_node_and_hash_columns(),
        (F.length(text).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return materialize(doc_sizes, "sizes")


def _find_oversized_nodes(doc_sizes: DataFrame, settings: ShardSettings) -> DataFrame:
    """Find multi-row nodes above the mean bucket size. There are fewer of these than buckets."""
    bucket_bytes = (doc_sizes.agg(F.sum("size")).first()[0] or 0) / settings.lots
    is_oversized = (F.count("*") > 1) & (F.sum("size") > bucket_bytes)
    nodes = doc_sizes.groupBy("node").agg(is_oversized.alias("is_crowded"))
    return materialize(nodes.filter("is_crowded").select("node"), "crowded")


def _split_nodes(df: DataFrame, oversized_nodes: DataFrame) -> DataFrame:
    """Split oversized nodes into one node per row, keyed by node, text hash and duplicate number."""
    if oversized_nodes.isEmpty():
        return df
    oversized_rows = join_materialized(df, oversized_nodes, ["node"], "left_semi")
    # Materialize the generated ids so that they stay stable across task retries.
    oversized_rows = materialize(
        oversized_rows.withColumn("place", F.monotonically_increasing_id()), "repeats"
    )
    split_df = add_row_number(oversized_rows, ["node", "text_hash"], ["place"], "copy")
    split_df = split_df.withColumn(
        "node", F.xxhash64("node", "text_hash", "copy")
    ).drop("place", "copy")
    return join_materialized(df, oversized_nodes, ["node"], "left_anti").unionByName(
        split_df
    )


def _assign_shards(doc_sizes: DataFrame, settings: ShardSettings) -> DataFrame:
    def compute_assignments() -> DataFrame:
        # Link duplicates to their lowest node id, so n copies produce only n - 1 links.
        canonical_nodes = doc_sizes.groupBy(*_TEXT_KEYS).agg(
            F.min("node").alias("dst"), F.count("*").alias("copies")
        )
        canonical_nodes = materialize(
            canonical_nodes.filter(F.col("copies") > 1), "firsts"
        )
        source_nodes = doc_sizes.select(*_TEXT_KEYS, F.col("node").alias("src"))
        return assign_balanced_shards(
            doc_sizes,
            join_materialized(source_nodes, canonical_nodes, _TEXT_KEYS),
            settings,
        )

    return materialize_and_clean_up(
        doc_sizes.sparkSession, compute_assignments, "shards"
    )


def _level(
    nodes: DataFrame, loads: list[int], mean_load: float, settings: ShardSettings
) -> DataFrame:
    """Greedily assign nodes to shards to balance ``loads``, which is updated in place.

    Small nodes are hashed into a fixed number of buckets. Large nodes, whose size bounds their
    count, each get their own bucket. Buckets go to the least loaded shard, largest first.
    """
    is_large = F.col("size") > mean_load * settings.slack / 4
    node_hash = F.xxhash64("node")
    shared_bucket = F.pmod(node_hash, F.lit(settings.lots))
    nodes = nodes.withColumn(
        "lot", F.when(is_large, node_hash).otherwise(shared_bucket)
    )
    buckets = (
        nodes.groupBy("lot")
        .agg(F.sum("size").alias("size"))
        .select("size", "lot")
        .collect()
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    bucket_shards = []
    for size, bucket in sorted(buckets, reverse=True):
        shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        bucket_shards.append((bucket, shard))
    lookup_df = nodes.sparkSession.createDataFrame(
        bucket_shards, "lot bigint, shard int"
    )
    return nodes.join(F.broadcast(lookup_df), "lot").select("node", "size", "shard")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    load_bounds: tuple[float, float],
    turn: int,
) -> tuple[DataFrame, int]:
    """Run one round and return the new assignments and total gain. Updates ``loads`` in place."""
    n_buckets = max(_BATCHES_PER_PRIORITY // len(loads) ** 2, 1)
    proposals = materialize(
        _propose_moves(assignments, edges, turn, n_buckets), "requests"
    )
    sums = [F.sum(name).alias(name) for name in ("size", "gain")]
    batches = proposals.groupBy(*_MOVE_BATCH_KEYS).agg(*sums)
    approved = _approve_moves(batches.collect(), loads, *load_bounds)
    if not approved:
        return assignments, 0
    approved_df = assignments.sparkSession.createDataFrame(approved, batches.schema)
    moves = proposals.join(
        F.broadcast(approved_df), _MOVE_BATCH_KEYS, "left_semi"
    ).select("node", "target")
    updated_df = assignments.join(moves, "node", "left").withColumn(
        "shard", F.coalesce("target", "shard")
    )
    return materialize(updated_df.drop("target"), "shards"), sum(
        batch.gain for batch in approved
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, turn: int, n_buckets: int
) -> DataFrame:
    """Find nodes that would have more neighbours in a ``target`` shard; ``gain`` is the increase.

    Nodes move towards neighbours with lower ids in even rounds and higher ids in odd rounds, which
    prevents two neighbours from simply swapping shards.
    """
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    is_eligible = (F.col("neighbour") < F.col("node")) == (turn % 2 == 0)
    votes = (
        join_materialized(edges, neighbour_shards, ["neighbour"])
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.bool_or(is_eligible).alias("is_open"))
    )
    is_current_shard = F.col("target") == F.col("shard")
    candidate = F.struct(
        "votes", F.xxhash64("target", F.lit(turn)).alias("luck"), "target"
    )
    best = F.max(F.when(F.col("is_open") & ~is_current_shard, candidate))
    gain = best["votes"] - F.max(F.when(is_current_shard, F.col("votes")).otherwise(0))
    return (
        join_materialized(votes, assignments, ["node"])
        .groupBy("node", "size", "shard")
        .agg(best["target"].alias("target"), gain.alias("gain"))
        .filter(F.col("gain") > 0)
        .withColumn("urgency", F.least(F.floor(F.log2("gain")), F.lit(_MAX_PRIORITY)))
        .withColumn("draw", F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(n_buckets)))
    )


def _approve_moves(
    batches: list[Row], loads: list[int], min_load: float, max_load: float
) -> list[Row]:
    """Return move batches that together neither cause nor worsen a violation of the load bounds.

    All batches start approved so that swaps between full shards cancel out. Overloaded shards then
    reject incoming batches and underloaded shards reject outgoing ones, lowest gain per size first.
    """
    bounds = [(min(min_load, load), max(max_load, load)) for load in loads]
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for batch in sorted(batches, key=lambda batch: (batch.size / batch.gain, batch)):
        incoming[batch.target].append(batch)
        outgoing[batch.shard].append(batch)
        loads[batch.shard] -= batch.size
        loads[batch.target] += batch.size

    approved = set(batches)
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards[-1]
        low, high = bounds[shard]
        if low <= loads[shard] <= high:
            pending_shards.pop()
        elif (
            batch := (incoming if loads[shard] > high else outgoing)[shard].pop()
        ) in approved:
            approved.remove(batch)
            loads[batch.shard] += batch.size
            loads[batch.target] -= batch.size
            pending_shards += [batch.shard, batch.target]
    return sorted(approved)

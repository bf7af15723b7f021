"""Approximate nearest-neighbour search over sets by Jaccard similarity, in near-linear time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import top_n_per_group
from rollbook.operators.sizing import estimate_num_partitions
from rollbook.scratch import materialize

DEFAULT_BLOCK_SIZE = 2048

_KEYS_PER_TASK = 1_000_000
_SORT_KEY_SCHEMA = "ordering int, key binary, id bigint, is_query boolean"
_PAIRS_SCHEMA = "id bigint, peer bigint, similarity double"

# A sort key is a variable-length delta encoding of a set's ascending item ranks. Each delta has one
# byte per non-zero 4-bit group above its low seven bits, then a final byte (< 128) with those seven
# bits. Larger bytes encode larger increments, so keys sort in the same order as the rank lists.
_SHIFTS = range(7, 39, 4)
_STEPS = np.array(
    [*range(128), *(digit << shift for shift in _SHIFTS for digit in range(16))]
)


def find_most_similar_sets(
    sets_df: DataFrame,
    k: int,
    block_size: int = DEFAULT_BLOCK_SIZE,
    num_orderings: int | None = None,
) -> DataFrame:
    """Return up to ``k`` overlapping neighbours, with their ``rank``, for each ``is_query`` set.

    ``sets_df`` has a bigint ``id`` and an array of distinct ``items``. Similarities are exact, but
    neighbour selection is approximate. Sets are sorted by their hashed items, which tends to place
    similar sets close together (Bawa, Condie and Ganesan, 2005), and searched in fixed-size blocks,
    so a frequent item never creates an oversized bucket. Additional orderings with different hashes
    recover neighbours missed at block boundaries; by default, ``num_orderings`` grows by two each
    time the block count doubles. A query that still has fewer than ``k`` neighbours contains only
    rare items and falls back to an exact search.

    The item vocabulary must fit in each task's memory. Sets are shuffled as encoded sort keys,
    which take about one byte per item.
    """
    sets_df = materialize(sets_df, "sets")
    num_sets = sets_df.count()
    num_orderings = num_orderings or 1 + 2 * (num_sets // block_size).bit_length()
    num_partitions = estimate_num_partitions(
        sets_df, num_sets * num_orderings, _KEYS_PER_TASK
    )
    index_in_ordering = F.col("place") - F.col("ordering").cast("bigint") * num_sets
    candidates = (
        _with_global_index(
            _build_sort_keys(sets_df, num_orderings),
            ["ordering", "key", "id"],
            num_partitions,
        )
        .withColumn("block", F.floor(index_in_ordering / block_size))
        .select("ordering", "block", "id", "key", "is_query")
        .repartition(num_partitions, "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(_make_block_searcher(k), _PAIRS_SCHEMA)
    )
    neighbours = materialize(
        _top_k_peers(candidates.repartition(num_partitions, "id").distinct(), k),
        "peers",
    )

    complete_ids = neighbours.filter(F.col("rank") == k).select("id")
    fallback_queries = materialize(
        sets_df.filter("is_query").join(complete_ids, "id", "left_anti"), "sets"
    )
    if fallback_queries.isEmpty():
        return neighbours
    return neighbours.join(fallback_queries, "id", "left_anti").union(
        _top_k_peers(_find_overlapping_pairs(fallback_queries, sets_df), k)
    )


def _build_sort_keys(sets_df: DataFrame, num_orderings: int) -> DataFrame:
    """Return one row per set and zero-based ``ordering``, with its items encoded as ``key``."""
    seeds = F.sequence(F.lit(1), F.lit(num_orderings))
    hashed_items = (
        sets_df.select(F.explode("items").alias("item"))
        .distinct()
        .withColumn("hashes", F.transform(seeds, lambda seed: F.hash(seed, "item")))
        .toArrow()
        .sort_by("item")
    )
    hashes = (
        pc.list_flatten(hashed_items["hashes"]).to_numpy().reshape(-1, num_orderings).T
    )
    vocab = (
        hashed_items["item"].combine_chunks(),
        hashes.argsort(kind="stable").argsort(),
    )
    broadcast_vocab = sets_df.sparkSession.sparkContext.broadcast(vocab)

    def encode_keys(
        ranks: np.ndarray, set_indices: np.ndarray, set_offsets: np.ndarray
    ) -> pa.Array:
        deltas = np.where(
            np.diff(set_indices, prepend=-1), ranks, np.diff(ranks, prepend=0)
        )
        digits = [deltas.astype(np.uint8) & 127]
        for level, shift in enumerate(_SHIFTS):
            if not (high_bits := deltas >> shift).any():
                break
            digits.insert(0, (high_bits.astype(np.uint8) & 15) + (128 + 16 * level))
        encoded = np.stack(digits, axis=1).ravel()
        encoded = encoded[(encoded < 128) | (encoded & 15 > 0)]
        byte_offsets = np.append(0, np.flatnonzero(encoded < 128) + 1)[
            set_offsets
        ].astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)]
        return pa.Array.from_buffers(pa.binary(), len(set_offsets) - 1, buffers)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_items, rankings = broadcast_vocab.value
        for batch in batches:
            item_indices = pc.index_in(batch["items"].flatten(), vocab_items).to_numpy()
            set_indices = batch["items"].value_parent_indices().to_numpy()
            set_offsets = set_indices.searchsorted(np.arange(len(batch) + 1))
            rank_offsets = set_indices * len(vocab_items)
            for ordering, ranking in enumerate(rankings):
                keys = encode_keys(
                    np.sort(ranking[item_indices] + rank_offsets) - rank_offsets,
                    set_indices,
                    set_offsets,
                )
                ordering_ids = np.full(len(batch), ordering, np.int32)
                columns = [ordering_ids, keys, batch["id"], batch["is_query"]]
                yield pa.record_batch(columns, ["ordering", "key", "id", "is_query"])

    return sets_df.select("id", "items", "is_query").mapInArrow(
        encode_batches, _SORT_KEY_SCHEMA
    )


def _with_global_index(
    df: DataFrame, order_by: list[str], num_partitions: int
) -> DataFrame:
    """Add a zero-based global row index, ``place``, in ``order_by`` order using one shuffle."""
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    id_columns = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the rows to keep the partitioning stable.
    partitioned_df = materialize(sorted_df.withColumns(id_columns), "slices")
    # This global window only processes one row per partition.
    preceding_rows = F.sum("size").over(Window.orderBy("slice")) - F.col("size")
    offsets = (
        partitioned_df.groupBy("slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select("slice", (preceding_rows - F.col("first")).alias("shift"))
    )
    global_index = (F.col("serial") + F.col("shift")).alias("place")
    return partitioned_df.join(F.broadcast(offsets), "slice").select(
        *df.columns, global_index
    )


def _top_k_peers(pairs_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs_df, ["id"], [F.desc("similarity"), "peer"], k, "rank")


def _find_overlapping_pairs(queries_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    def explode_items(df: DataFrame, id_column: str) -> DataFrame:
        return df.select("id", F.size("items"), F.explode("items")).toDF(
            id_column, f"{id_column}_size", "item"
        )

    intersection_size = F.col("count")
    similarity = intersection_size / (
        F.col("id_size") + F.col("peer_size") - intersection_size
    )
    return (
        lookup_join(
            explode_items(sets_df, "peer"),
            explode_items(queries_df, "id"),
            ["item"],
            "inner",
        )
        .filter(F.col("id") != F.col("peer"))
        .groupBy("id", "peer", "id_size", "peer_size")
        .count()
        .select("id", "peer", similarity.alias("similarity"))
    )


def _make_block_searcher(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that finds each query's top ``k`` neighbours in a block with one matrix product.

    The UDF is self-contained, so executors do not need this package installed.
    """

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        keys = block["key"].to_pylist()
        key_lengths = np.fromiter(map(len, keys), np.int64)
        encoded = np.frombuffer(b"".join(keys), np.uint8)
        prefix_sums = np.append(0, _STEPS[encoded].cumsum())
        is_delta_end = encoded < 128
        set_indices = np.repeat(np.arange(len(ids)), key_lengths)[is_delta_end]
        ranks = (
            prefix_sums[1:][is_delta_end]
            - prefix_sums[key_lengths.cumsum() - key_lengths][set_indices]
        )
        item_codes = pa.array(ranks).dictionary_encode()
        membership = np.zeros((len(ids), len(item_codes.dictionary)), dtype=np.float32)
        membership[set_indices, item_codes.indices.to_numpy()] = 1

        query_indices = np.flatnonzero(block["is_query"].to_numpy())
        set_sizes = membership.sum(axis=1, dtype=np.float64)
        intersection_sizes = membership[query_indices] @ membership.T
        similarity = intersection_sizes / (
            set_sizes[query_indices, None] + set_sizes - intersection_sizes
        )
        row_indices = np.arange(len(query_indices))
        similarity[row_indices, query_indices] = 0

        results = []
        for _ in range(k):
            peer_indices = similarity.argmax(axis=1)
            best_scores = similarity[row_indices, peer_indices]
            matches = pa.table(
                {
                    "id": ids[query_indices],
                    "peer": ids[peer_indices],
                    "similarity": best_scores,
                }
            )
            results.append(matches.filter(best_scores > 0))
            similarity[row_indices, peer_indices] = 0
        return pa.concat_tables(results)

    return search_block

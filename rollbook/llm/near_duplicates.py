"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Identical texts are deduplicated into one *node*, and nodes whose signatures match in a band share
an LSH *bucket*. Only the connected components matter, so pairs known to be connected are skipped:

1. Compare each node with its *hub*, a central node that it shares many buckets with. This connects
   a large cluster of near duplicates with one comparison per member.
2. In buckets that still contain multiple groups, compare all cross-group pairs.

Comparisons run in *tiles* (pairs of blocks) of bounded size, so a skewed bucket is split across
many tasks and its pairs are never materialized as rows. Each tile is filtered on signatures first,
and texts are joined only to the remaining candidates.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.minhash import SIGNATURE_TYPE, MinHasher, SimilaritySettings
from rollbook.llm.rows import (
    join_materialized,
    map_groups,
    row_key,
    unique_column_name,
    exclude_rows,
)
from rollbook.llm.texts import map_texts, text_bytes
from rollbook.operators.graphs import connected_components
from rollbook.operators.ordered import top_n_per_group
from rollbook.scratch import materialize, materialize_and_clean_up

DEFAULT_BLOCK_NODES = 512

_TILE_KEYS = ["bucket", "left_block", "right_block"]
# Texts with more shingles than this count as multiple nodes when sizing blocks.
_SHINGLES_PER_NODE = 1000
_PAIR_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    the document with that id is kept. A text shorter than one shingle counts as a single shingle.
    Texts that are null or have no words have no shingles and never match. Matching uses only the
    text, so duplicate rows get identical results. ``component_id`` is null only if every id in the
    component is null. Each task compares two blocks of about ``block_nodes`` texts.
    """
    return _assign_duplicate_groups(docs, similarity, block_nodes).drop(
        "row_key", "group"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Return exactly one unmodified row per near-duplicate group, choosing the smallest id.

    Documents with no words are deduplicated only when both id and text match.
    """
    grouped = materialize(
        _assign_duplicate_groups(docs, similarity, block_nodes), "grouped"
    )
    counts = (
        grouped.filter("kept")
        .groupBy("group", "row_key")
        .agg(F.count("*").alias("copies"))
    )
    first_row = F.min(F.struct("row_key", "copies")).alias("first")
    ungrouped_key = F.when(F.col("group").isNull(), F.col("row_key"))
    keys_to_keep = (
        counts.groupBy("group", ungrouped_key).agg(first_row).select("first.*")
    )
    keys_to_keep = materialize(keys_to_keep, "winners")
    is_unique = F.col("copies") == 1
    rows_to_drop = join_materialized(
        grouped, keys_to_keep.filter(is_unique), ["row_key"], "left_anti"
    )
    deduped = exclude_rows(docs, rows_to_drop)

    # Rows with the same id and text share a row key, so rank them to keep just one.
    temp_col = unique_column_name(docs, "repeated")
    duplicate_keys = keys_to_keep.filter(~is_unique).select(
        F.col("row_key").alias(temp_col)
    )
    if duplicate_keys.isEmpty():
        return deduped
    duplicates = docs.join(duplicate_keys, row_key() == F.col(temp_col), "left_semi")
    tiebreaker = F.xxhash64(F.to_json(F.struct("*")))
    return deduped.union(
        top_n_per_group(duplicates, [row_key()], [tiebreaker], 1, temp_col).drop(
            temp_col
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings, block_nodes: int
) -> DataFrame:
    """Return each row's component assignment, ``row_key`` and ``group`` (null if unmatched)."""
    hasher = MinHasher(similarity)
    digest = F.unhex(F.sha2(text_bytes(), 256)).alias("digest")
    sketch = map_texts(hasher.sketch, "n_shingles bigint, signature binary").alias(
        "sketch"
    )
    sketches = docs.select(row_key(), digest, sketch).select(
        "row_key", "digest", "sketch.*"
    )
    sketches = materialize(sketches, "sketches")
    nodes = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature", "row_key.text_hash")
        .agg(F.min("row_key.doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    def compute_components() -> DataFrame:
        return connected_components(
            _build_similarity_edges(docs, sketches, nodes, hasher, block_nodes)
        )

    components = materialize_and_clean_up(
        docs.sparkSession, compute_components, "components"
    )
    groups = (
        join_materialized(nodes, components, ["node"], "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("digest", "doc_id", F.coalesce("component", "node").alias("group"))
    )
    groups = materialize(groups, "groups")
    min_ids = materialize(
        groups.groupBy("group").agg(F.min("doc_id").alias("smallest")), "names"
    )
    group_lookup = materialize(
        join_materialized(groups.drop("doc_id"), min_ids, ["group"]), "named"
    )
    component_id = F.coalesce("smallest", "row_key.doc_id")
    return join_materialized(sketches, group_lookup, ["digest"], "left").select(
        "row_key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("row_key.doc_id")).alias("kept"),
        "row_key",
        "group",
    )


def _build_similarity_edges(
    docs: DataFrame,
    sketches: DataFrame,
    nodes: DataFrame,
    hasher: MinHasher,
    block_nodes: int,
) -> DataFrame:
    """Return enough verified edges (``src``, ``dst``) to recover the connected components."""
    members = materialize(_find_shared_buckets(nodes, hasher), "buckets")
    hubs = materialize(_assign_hubs(members), "hubs")
    keyed_nodes = nodes.select(
        "node", F.struct("text_hash", "doc_id").alias("row_key"), "signature"
    )
    candidates = materialize(
        join_materialized(keyed_nodes, hubs.select("node"), ["node"]), "candidates"
    )
    candidate_keys = materialize(candidates.drop("signature"), "wanted")
    texts = docs.select(row_key(), text_bytes().alias("text"))
    texts = join_materialized(texts, candidate_keys, ["row_key"], skewed_like=sketches)
    texts = materialize(texts.select("node", "text").distinct(), "texts")

    def find_edges(buckets: DataFrame) -> DataFrame:
        tiles = _assign_tiles(buckets, block_nodes).join(
            candidates.drop("row_key"), "node"
        )
        filtered = map_groups(
            tiles, _TILE_KEYS, partial(_filter_tile_candidates, hasher), tiles.schema
        )
        schema = StructType.fromDDL("src bigint, dst bigint")
        edges = map_groups(
            filtered.join(texts, "node"),
            _TILE_KEYS,
            partial(_verify_tile_pairs, hasher),
            schema,
        )
        return materialize(edges, "links")

    hub_edges = find_edges(_build_hub_buckets(hubs))
    return hub_edges.union(find_edges(_with_known_groups(members, hubs, hub_edges)))


def _find_shared_buckets(nodes: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return the members of LSH buckets that contain more than one node.

    The columns are ``bucket``, ``band``, ``node``, ``weight`` and ``crowd`` (the bucket size).
    """
    band_bytes = hasher.band_hashes * SIGNATURE_TYPE.itemsize
    band_signature = F.substring(
        "signature", F.col("band") * band_bytes + 1, band_bytes
    )
    banded = nodes.withColumn(
        "band", F.explode(F.lit(list(range(hasher.bands))))
    ).select(
        F.xxhash64("band", band_signature).alias("bucket"),
        "band",
        "node",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE).alias("weight"),
    )
    bucket_sizes = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return join_materialized(banded, materialize(bucket_sizes, "crowds"), ["bucket"])


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign each node a ``hub``: the most frequent ``leader`` among its buckets.

    A bucket's leader is the member with the highest centrality (the total size of its buckets).
    Taking the mode keeps a cluster from being assigned the hub of a larger cluster that it only
    shares one band with.
    """
    centrality = F.sum("crowd").over(Window.partitionBy("node")).alias("centrality")
    ranked = members.select("bucket", F.struct(centrality, "node").alias("rank"))
    leaders = ranked.groupBy("bucket").agg(F.max("rank")["node"].alias("leader"))
    return (
        join_materialized(members, materialize(leaders, "leaders"), ["bucket"])
        .groupBy("node", "weight")
        .agg(F.mode("leader", deterministic=True).alias("hub"))
    )


def _build_hub_buckets(hubs: DataFrame) -> DataFrame:
    """Build one bucket per hub, with the hub on one ``side`` and its nodes on the other."""
    spoke_nodes = hubs.filter(F.col("node") != F.col("hub"))
    hub_nodes = join_materialized(
        hubs, spoke_nodes.select(F.col("hub").alias("node")).distinct(), ["node"]
    )
    hub_buckets = spoke_nodes.unionByName(
        hub_nodes.withColumn("hub", F.col("node"))
    ).select(
        F.col("hub").alias("bucket"),
        F.lit(0).alias("band"),
        "node",
        "weight",
        F.col("node").alias("group"),
        (F.col("node") != F.col("hub")).alias("side"),
    )
    return materialize(hub_buckets, "stars")


def _with_known_groups(
    members: DataFrame, hubs: DataFrame, hub_edges: DataFrame
) -> DataFrame:
    """Set ``group`` and ``side`` to the member's hub if verified similar, else to its own node."""
    edges = hub_edges.union(hub_edges.select("dst", "src")).toDF("node", "hub")
    verified_hubs = join_materialized(hubs, edges, ["node", "hub"], "left_semi").select(
        "node", "hub"
    )
    group = F.coalesce("hub", "node")
    grouped_members = join_materialized(
        members, verified_hubs, ["node"], "left"
    ).select(
        "bucket", "band", "node", "weight", group.alias("group"), group.alias("side")
    )
    return materialize(grouped_members, "known")


def _assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Assign members to tiles so each cross-side pair in a bucket is compared in exactly one tile.

    The side with the largest total weight gets the last blocks, which are never paired with each
    other.
    """
    side_weights = members.groupBy("bucket", "side").agg(
        F.sum("weight").alias("weight")
    )
    largest_side = F.max(F.struct("weight", "side"))
    block_counts = side_weights.groupBy("bucket").agg(
        largest_side["side"].alias("main_side"),
        F.ceil(largest_side["weight"] / block_nodes).alias("main_blocks"),
        F.ceil((F.sum("weight") - largest_side["weight"]) / block_nodes).alias(
            "other_blocks"
        ),
    )
    block_counts = materialize(block_counts.filter(F.col("other_blocks") > 0), "tiles")

    is_main = F.col("side") == F.col("main_side")
    node_hash = F.xxhash64("node")
    n_main = F.col("main_blocks")
    n_other = F.col("other_blocks")
    block = F.when(is_main, n_other + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_other)
    )
    n_partners = F.when(is_main, n_other).otherwise(n_other + n_main)
    return (
        join_materialized(members, block_counts, ["bucket"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            "bucket",
            F.least(block, "partner").alias("left_block"),
            F.greatest(block, "partner").alias("right_block"),
            block.alias("block"),
            "band",
            "node",
            "group",
        )
    )


def _iter_candidate_pairs(
    hasher: MinHasher, tile: list[dict]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of pairs that pass the Bayesian test, as indices into ``tile``."""
    if len(tile) < 2:
        return
    blocks, groups = np.array([(member["block"], member["group"]) for member in tile]).T
    left = np.flatnonzero(blocks == tile[0]["left_block"])
    right = np.flatnonzero(blocks == tile[0]["right_block"])
    compare_groups = (
        np.less if tile[0]["left_block"] == tile[0]["right_block"] else np.not_equal
    )
    a, b = np.nonzero(compare_groups(groups[left, None], groups[right]))
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), SIGNATURE_TYPE
    )
    signatures = signatures.reshape(len(tile), -1)
    for start in range(0, len(a), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        yield hasher.survivors(
            signatures, left[a[batch]], right[b[batch]], tile[0]["band"]
        )


def _filter_tile_candidates(hasher: MinHasher, tile: list[dict]) -> list[dict]:
    """Return the tile members that appear in at least one candidate pair."""
    candidate_mask = np.zeros(len(tile), bool)
    for left, right in _iter_candidate_pairs(hasher, tile):
        candidate_mask[left] = candidate_mask[right] = True
    return [
        member for member, is_candidate in zip(tile, candidate_mask) if is_candidate
    ]


def _verify_tile_pairs(hasher: MinHasher, tile: list[dict]) -> Iterator[dict]:
    """Yield edges verified by exact Jaccard similarity, skipping already connected pairs."""
    get_shingles = cache(lambda index: hasher.shingles(tile[index]["text"]))
    groups = np.array([member["group"] for member in tile])
    for left, right in _iter_candidate_pairs(hasher, tile):
        is_cross_group = groups[left] != groups[right]
        for a, b in zip(left[is_cross_group].tolist(), right[is_cross_group].tolist()):
            if groups[a] != groups[b] and hasher.are_similar(
                get_shingles(a), get_shingles(b)
            ):
                groups[groups == groups[a]] = groups[b]
                yield {"src": tile[a]["node"], "dst": tile[b]["node"]}

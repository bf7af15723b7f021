"""Approximate nearest-neighbour search by cosine similarity, using random projections.

Unit vectors are projected onto a few Gaussian directions and indexed in a kd-tree. The ratio of
projected to original squared distance is chi-square distributed. A search visits the projected
points in order of distance and scores each on its full vector, stopping once the chi-square test
shows that no unvisited vector is likely to beat the current k-th best (Sun et al., "SRS", 2014).

The top levels of the tree are fitted on a sample and partition all vectors into *cells*. Each task
builds the rest of the tree for one *slot*: a whole cell, or one hash partition of a large cell.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.kdtree import KdTree
from rollbook.llm.rows import broadcast_if_small, draw
from rollbook.operators.ordered import top_n_per_group
from rollbook.scratch import materialize

_LEAF_ROWS = 64
_MIN_CELLS = 16
_MIN_SAMPLED_PER_CELL = 16
_VERIFY_BATCH_SIZE = 256
_MAX_BROADCAST_SLOTS = 1_000_000
# Prevents stopping before vectors that tie with the k-th best up to rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count, recall target and per-task size limits for the search."""

    k: int = 5
    # Minimum probability of finding each true neighbour.
    confidence: float = 0.99
    projections: int = 12
    # Target number of vectors per slot, and of queries that one task runs against a slot.
    slot_rows: int = 50_000
    query_rows: int = 10_000
    # Sample size for fitting the cell boundaries. All vectors are still indexed.
    sample_rows: int = 50_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.k, self.slot_rows, self.query_rows) < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "k and the row counts must be positive, and 0 < confidence < 1"
            )
        if self.projections < 2 or self.projections % 2:
            raise ValueError("projections must be a positive even number")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact cosine similarity,
    ties go to the smaller id, and a query never matches its own id. Rows with a null id are
    dropped, as are vectors that are null, all zero or contain a null or non-finite value. Rows
    with the same id are deduplicated to the lexicographically largest vector. Shorter vectors are
    zero-padded.
    """
    # Only the first k + 1 copies of a vector can be returned, as one may have the query's own id.
    vectors = top_n_per_group(
        _clean_vectors(vectors), ["embedding"], ["vec_id"], settings.k + 1, "copy"
    )
    vectors = materialize(vectors.drop("copy"), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    n_dims = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    space = _ProjectedSearchSpace(n_dims, settings)
    cell_tree = _fit_cells(vectors, space)

    cell_id = _apply_embedding_udf(
        lambda batch: pa.array(cell_tree.box_of(space.project(batch))), "int"
    )
    index = vectors.withColumn("cell", cell_id)
    part_counts = index.groupBy("cell").agg(
        F.ceil(F.count("*") / settings.slot_rows).alias("parts")
    )
    # Safe to broadcast: there are fewer cells than sampled rows.
    part_counts = F.broadcast(materialize(part_counts, "cells"))
    part_id = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    index = index.join(part_counts, "cell", "left").withColumn("part", part_id)

    # Search each query's own slot first; its k-th best score limits which other cells to probe.
    initial_probes = queries.withColumn("cell", cell_id).join(
        part_counts, "cell", "left"
    )
    initial_probes = initial_probes.withColumns(
        {"part": part_id, "floor": F.lit(-np.inf)}
    )
    initial_matches = materialize(_search_slots(index, initial_probes, space), "near")
    score_thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == settings.k, F.min("score")).alias("floor")
    )

    def find_candidate_cells(embeddings: pa.Array, scores: pa.Array) -> pa.Array:
        search_regions = zip(space.project(embeddings), space.reach(scores.to_numpy()))
        query_cells = [
            np.flatnonzero(cell_tree.gaps(point) <= radius_sq)
            for point, radius_sq in search_regions
        ]
        return pa.array(
            [cells.astype(np.int32) for cells in query_cells], pa.list_(pa.int32())
        )

    remaining_probes = (
        queries.join(score_thresholds, "vec_id", "left")
        .withColumns({"floor": F.coalesce("floor", F.lit(-np.inf)), "home": cell_id})
        .withColumn(
            "cells",
            F.arrow_udf(find_candidate_cells, "array<int>")("embedding", "floor"),
        )
        .withColumn("cell", F.explode_outer("cells"))
        .join(part_counts, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter((F.col("cell") != F.col("home")) | (F.col("part") != part_id))
    )
    matches = initial_matches.union(_search_slots(index, remaining_probes, space))
    top_k = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], settings.k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability``. The degrees of freedom must be even."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        log_terms = (
            i * math.log(half_mid) - half_mid - math.lgamma(i + 1)
            for i in range(dof // 2)
        )
        cdf = 1 - sum(map(math.exp, log_terms))
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


class _ProjectedSearchSpace:
    """Projects embeddings and runs the nearest-neighbour search within a slot."""

    def __init__(self, n_dims: int, settings: SearchSettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.standard_normal((n_dims, settings.projections))
        self._quantile = chi_square_quantile(settings.confidence, settings.projections)

    def project(self, embeddings: pa.Array) -> np.ndarray:
        vectors, norms = self._matrix(embeddings)
        return vectors @ self._directions / norms[:, None]

    def reach(self, score: np.ndarray | float) -> np.ndarray | float:
        """Return the squared projected distance beyond which a cosine of ``score`` is unlikely."""
        return self._quantile * (2 - 2 * score + _ROUNDING_TOLERANCE)

    def search(self, slot: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` vectors in the slot that score at least its ``floor``."""
        slot, k = slot.sort_by("vec_id"), self.settings.k
        ids = slot["vec_id"].to_numpy()
        embeddings = slot["embedding"].combine_chunks()
        points, (vectors, norms) = self.project(embeddings), self._matrix(embeddings)
        tree = KdTree(points, _tree_depth(len(points) / _LEAF_ROWS))

        query_embeddings = queries["embedding"].combine_chunks()
        matches = []
        for query_id, min_score, query_vector, query_norm, query_point in zip(
            queries["vec_id"].to_pylist(),
            queries["floor"].to_pylist(),
            *self._matrix(query_embeddings),
            self.project(query_embeddings),
        ):
            best_ids, best_scores = ids[:0], np.empty(0)
            for indices, searched_radius_sq in tree.nearest_first(
                points, query_point, _VERIFY_BATCH_SIZE
            ):
                # Unlike a matrix product, this rounds equal vectors identically in any row position.
                scores = (vectors[indices] * query_vector).sum(axis=1) / (
                    norms[indices] * query_norm
                )
                if (
                    is_candidate := (scores >= min_score) & (ids[indices] != query_id)
                ).any():
                    best_ids = np.append(best_ids, ids[indices[is_candidate]])
                    best_scores = np.append(best_scores, scores[is_candidate])
                    order = np.lexsort((best_ids, -best_scores))[:k]
                    best_ids, best_scores = best_ids[order], best_scores[order]
                    min_score = best_scores[-1] if len(order) == k else min_score
                if searched_radius_sq > self.reach(min_score):
                    break
            matches += [(query_id, *pair) for pair in zip(best_ids, best_scores)]
        fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(fields)))

    def _matrix(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings as a zero-padded float64 matrix, along with its row norms.

        Each row is scaled by a power of two to avoid overflow.
        """
        vectors = np.zeros((len(embeddings), len(self._directions)))
        has_value = (
            np.arange(vectors.shape[1]) < embeddings.value_lengths().to_numpy()[:, None]
        )
        vectors[has_value] = embeddings.flatten().cast(pa.float64()).to_numpy()
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _apply_embedding_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    def apply_to_batch(embeddings: pa.Array) -> pa.Array:
        return func(embeddings)

    return F.arrow_udf(apply_to_batch, return_type)("embedding")


def _tree_depth(n_leaves: float) -> int:
    return math.ceil(math.log2(max(n_leaves, 1)))


def _fit_cells(vectors: DataFrame, space: _ProjectedSearchSpace) -> KdTree:
    settings = space.settings
    point = _apply_embedding_udf(
        lambda batch: pa.array(list(space.project(batch))), "array<double>"
    )
    sampled_ids = F.broadcast(
        draw(vectors.select("vec_id"), "vec_id", settings.sample_rows)
    )
    sample = (
        vectors.join(sampled_ids, "vec_id")
        .select("vec_id", point.alias("point"))
        .toArrow()
    )
    coordinates = (
        sample.sort_by("vec_id")["point"].combine_chunks().flatten().to_numpy()
    )
    points = coordinates.reshape(-1, settings.projections)
    target_cells = max(vectors.count() / settings.slot_rows, _MIN_CELLS)
    return KdTree(
        points, _tree_depth(min(target_cells, len(points) / _MIN_SAMPLED_PER_CELL))
    )


def _search_slots(
    index: DataFrame, probes: DataFrame, space: _ProjectedSearchSpace
) -> DataFrame:
    """Cogroup each slot with bounded-size blocks of the queries that probe it, and search it."""
    slot_keys = ["cell", "part"]
    probes = materialize(
        probes.select(*slot_keys, "vec_id", "embedding", "floor"), "visits"
    )
    n_blocks = F.ceil(F.count("*") / space.settings.query_rows).alias("blocks")
    block_counts = materialize(probes.groupBy(*slot_keys).agg(n_blocks), "demand")
    block_counts = broadcast_if_small(block_counts, _MAX_BROADCAST_SLOTS)
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    block_id = F.pmod(F.hash("vec_id"), F.col("blocks")).alias("block")
    replicated_index = index.join(block_counts, slot_keys).select(
        *slot_keys, all_blocks, "vec_id", "embedding"
    )
    salted_queries = probes.join(block_counts, slot_keys).select(
        *slot_keys, block_id, "vec_id", "embedding", "floor"
    )
    return (
        replicated_index.groupBy(*slot_keys, "block")
        .cogroup(salted_queries.groupBy(*slot_keys, "block"))
        .applyInArrow(
            lambda vectors, queries: space.search(vectors, queries),
            "query_id bigint, vec_id bigint, score double",
        )
    )

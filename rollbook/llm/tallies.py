"""Count text units, such as words or byte n-grams, and sum per-unit values for each text.

The unit table grows with the corpus, so only a bounded number of its most frequent rows are
broadcast. These resolve nearly all occurrences map-side. The remaining rare units are resolved
with a join, which has no hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.texts import chunk_texts, map_text_chunks, text_bytes
from rollbook.scratch import materialize

_MAX_PENDING_COUNTS = 1_500_000

# Maps a text to its units as 64-bit integers. Must return at least one unit per text.
UnitExtractor = Callable[[bytes], np.ndarray]


@dataclass(frozen=True)
class UnitValues:
    """A unit extractor and its lookup table.

    ``table`` holds every ``unit`` in the corpus, its frequency (``seen``) and double value columns.
    """

    units: UnitExtractor
    table: DataFrame
    # Name of the output column for the number of units in a text.
    count_name: str

    @property
    def value_names(self) -> list[str]:
        return self.table.drop("unit", "seen").columns


def count_units(docs: DataFrame, extract_units: UnitExtractor) -> DataFrame:
    """Count each ``unit`` overall (``seen``) and excluding ``held_out`` documents (``count``)."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for weight, mask in enumerate(
                [batch["held_out"], pc.invert(batch["held_out"])]
            ):
                for texts in chunk_texts(batch["text"].filter(mask)):
                    all_units = np.concatenate([extract_units(text) for text in texts])
                    units, counts = np.unique(all_units, return_counts=True)
                    yield np.stack([units, counts, counts * weight])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, columns = [np.empty((3, 0), np.int64)], ["unit", "seen", "count"]
        for counts in count_chunks(batches):
            pending.append(counts)
            if sum(partial.shape[1] for partial in pending) > _MAX_PENDING_COUNTS:
                pending = [_merge_counts(pending)]
                if pending[0].shape[1] > _MAX_PENDING_COUNTS // 2:
                    yield pa.record_batch(list(pending[0]), columns)
                    pending = [np.empty((3, 0), np.int64)]
        yield pa.record_batch(list(_merge_counts(pending)), columns)

    return (
        docs.select(text_bytes().alias("text"), "held_out")
        .mapInArrow(count_partition, "unit bigint, seen bigint, count bigint")
        # Counts are already pre-aggregated within each task.
        .repartition("unit")
        .groupBy("unit")
        .agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )


def sum_over_units(
    docs: DataFrame, specs: Sequence[UnitValues], max_broadcast_rows: int
) -> DataFrame:
    """Replace ``text`` with its unit count and summed unit values for each of ``specs``.

    At most ``max_broadcast_rows`` rows of each table are broadcast; this does not affect the sums.
    """
    lookups = [
        (spec.units, _broadcast_frequent_units(spec, max_broadcast_rows))
        for spec in specs
    ]

    def sum_chunk(texts: list[bytes]) -> list[tuple]:
        return list(
            zip(
                *(
                    _sum_frequent_units(texts, extract, *lookup.value)
                    for extract, lookup in lookups
                )
            )
        )

    partial_schema = (
        "array<struct<n: bigint, sums: array<double>, rare: array<bigint>>>"
    )
    rows = docs.select(
        F.struct(*docs.drop("text").columns), map_text_chunks(sum_chunk, partial_schema)
    )
    rows = rows.toDF("others", "partial").withColumn(
        "row", F.monotonically_increasing_id()
    )
    rows = materialize(rows, "sums")

    results = rows.select("row", "others", "partial.n", "partial.sums")
    totals = []
    for i, spec in enumerate(specs):
        rare_units = rows.select(
            "row", F.explode(F.col("partial.rare")[i]).alias("unit")
        )
        sum_exprs = [F.sum(name).alias(name) for name in spec.value_names]
        rare_sums = rare_units.join(spec.table, "unit").groupBy("row").agg(*sum_exprs)
        results = results.join(rare_sums, "row", "left")
        totals.append(F.col("n")[i].alias(spec.count_name))
        for j, name in enumerate(spec.value_names):
            totals.append(
                (F.col("sums")[i][j] + F.coalesce(name, F.lit(0.0))).alias(name)
            )
    return results.select("others.*", *totals)


def _merge_counts(counts: list[np.ndarray]) -> np.ndarray:
    """Sum counts by unit. In each array, the first row holds units and the rest hold counts."""
    combined = np.concatenate(counts, axis=1)
    combined = combined[:, np.argsort(combined[0], kind="stable")]
    is_first = np.append(True, combined[0, 1:] != combined[0, :-1])[: combined.shape[1]]
    sums = np.add.reduceat(combined[1:], np.flatnonzero(is_first), axis=1)
    return np.vstack([combined[0, is_first], sums])


def _broadcast_frequent_units(spec: UnitValues, max_rows: int) -> Broadcast:
    """Broadcast the units seen at least 2 ** n times, for the smallest n within ``max_rows``."""
    bucket = F.floor(F.log2("seen")).alias("level")
    min_bucket, n_rows = 64, 0
    for row in sorted(spec.table.groupBy(bucket).count().collect(), reverse=True):
        n_rows += row["count"]
        min_bucket = row["level"] if n_rows <= max_rows else min_bucket
    frequent = spec.table.where(bucket >= min_bucket).drop("seen").toArrow()
    values = np.array([frequent[name].to_numpy() for name in spec.value_names])
    # Lookup misses get index -1, which selects this trailing column of zeros.
    values = np.pad(values, [(0, 0), (0, 1)])
    sc = spec.table.sparkSession.sparkContext
    return sc.broadcast((pd.Index(frequent["unit"].to_numpy()), values))


def _sum_frequent_units(
    texts: list[bytes],
    extract_units: UnitExtractor,
    frequent_units: pd.Index,
    values: np.ndarray,
) -> Iterator[tuple]:
    """Return each text's unit count, value sums over its frequent units, and its rare units."""
    units_by_text = [extract_units(text) for text in texts]
    lengths = np.array([len(units) for units in units_by_text])
    all_units = np.concatenate(units_by_text)
    offsets = lengths.cumsum() - lengths
    indices = frequent_units.get_indexer(all_units)
    sums = np.column_stack(
        [np.add.reduceat(column[indices], offsets) for column in values]
    )
    misses = np.flatnonzero(indices < 0)
    return zip(
        lengths, sums, np.split(all_units[misses], np.searchsorted(misses, offsets[1:]))
    )

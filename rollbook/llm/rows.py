"""Join and grouping helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import is_small
from rollbook.scratch import materialize

_ROW_BATCH_SIZE = 500
# Broadcast a materialized table if its file size is below this fraction of the small-input limit.
_BROADCAST_SHARE = 0.25


def row_key() -> Column:
    """Build a key from the text hash and id to distinguish documents with null or duplicate ids."""
    return F.struct(F.xxhash64("text").alias("text_hash"), "doc_id").alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``row_key``, preserving all document columns."""
    key_col = unique_column_name(docs, "unwanted")
    keys = materialize(
        excluded_df.select(F.col("row_key").alias(key_col)).distinct(), "unwanted"
    )
    keys = F.broadcast(keys) if is_small(keys, _BROADCAST_SHARE) else keys
    return docs.join(keys, row_key() == F.col(key_col), "left_anti")


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized table, broadcasting it if its files are small or else salting hot keys."""
    if is_small(lookup_df, _BROADCAST_SHARE):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how, skewed_like)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes rows are narrow.

    Triggers a count. Larger inputs use a shuffle join, where adaptive execution handles hot keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def draw(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows (never more) by key hash. Smaller inputs are kept in full."""
    # Downsample first so that the final limit does not collect max_rows from every partition.
    downsample_factor = max(df.count() // max_rows, 1)
    sampled_df = df.where(F.pmod(F.hash(key), F.lit(downsample_factor)) == 0)
    return sampled_df.orderBy(F.xxhash64(key), key).limit(max_rows)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to the rows of each group. The caller must ensure group sizes are bounded.

    Many groups share one Arrow batch, so tiny groups cost far less than with ``applyInArrow``.
    """
    arrow_schema = to_arrow_schema(schema)
    get_key = itemgetter(*keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE)
            for row in batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
        )
        results = (
            row
            for _, group in groupby(input_rows, get_key)
            for row in func(list(group))
        )
        while output_rows := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )

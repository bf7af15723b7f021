"""Joins for hot keys, null keys, effective-dated history and long-format measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from rollbook.operators.skew import REPLICATED_COLUMN, TASK_COLUMN, HotKeys, Skew

# The key bitmap has 2 ** 20 cells of 64 bits, regardless of the number of keys.
_BITMAP_CELL_BITS = 20
# A key set larger than this would saturate the bitmap.
_MAX_BITMAP_KEY_BYTES = 512 << 20
_REPLICATION_CHUNK_SIZE = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | Skew | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup table that may be too large to broadcast.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. Otherwise hot
    keys are salted across tasks by partition and any ``spread_by`` columns, and only their lookup
    rows are replicated. Join keys must have the same types on both sides, and ``how`` must be
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to compute, pass
    a cheaper table with the same hot keys, or a shared sample, as ``skewed_like``.
    """
    skew = Skew.of(facts if skewed_like is None else skewed_like, keys)
    hot_keys = (
        skew.hot_keys(keys) if skew.can_matter and not fits_broadcast(lookup) else None
    )
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    row_filter = F.lit(True)
    if how in ("left_semi", "left_anti"):
        # Spark would push semi and anti joins below the repartition, so emulate with a left join.
        lookup = lookup.select(*keys).distinct().withColumn("_matched", F.lit(True))
        row_filter = F.col("_matched").isNull() == (how == "left_anti")
        how = "left"
    joined = hot_keys.scatter(facts, spread_by).join(
        hot_keys.replicate(lookup), [*keys, TASK_COLUMN], how
    )
    return joined.filter(row_filter).drop(TASK_COLUMN, REPLICATED_COLUMN, "_matched")


def fan_out_join(
    rows: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    skewed_like: DataFrame | Skew | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``rows`` to ``matches``, where a single row may have a very large fan-out.

    If keys (including null) can also repeat in ``rows``, pass a table with the same hot keys as
    ``skewed_like``. Each key is then salted on the side where it is hot.
    """
    matches = matches.dropna(subset=list(keys))
    hot_keys = (
        HotKeys(keys, {})
        if skewed_like is None
        else Skew.of(skewed_like, keys).hot_keys(keys)
    )
    hot_keys = hot_keys.joined_with(Skew(matches, keys).hot_keys(keys))
    if not hot_keys:
        return rows.join(matches, list(keys), "left")
    flagged = matches.withColumn("_matched", F.lit(True))
    joined = hot_keys.scatter(rows, spread_by).join(
        hot_keys.replicate(flagged), [*keys, TASK_COLUMN], "left"
    )
    # Only rows with matches are replicated, so a replica with no match is not an unmatched row.
    is_unused_replica = F.col("_matched").isNull() & F.col(
        REPLICATED_COLUMN
    ).eqNullSafe(True)
    return joined.filter(~is_unused_replica).drop(
        TASK_COLUMN, REPLICATED_COLUMN, "_matched"
    )


def repeat_rows(rows: DataFrame, times: Column, spread: bool) -> DataFrame:
    """Emit ``times`` copies of each row. With ``spread``, split large counts across tasks."""
    chunk_offsets = F.sequence(F.lit(0), times - 1, F.lit(_REPLICATION_CHUNK_SIZE))
    chunks = rows.withColumn("_first", F.explode(chunk_offsets))
    if spread:
        n_tasks = get_shuffle_partitions(rows)
        chunk_id = F.floor(F.col("_first") / _REPLICATION_CHUNK_SIZE)
        task_id = F.pmod(F.spark_partition_id() + chunk_id, F.lit(n_tasks)).cast("int")
        chunks = (
            chunks.withColumn(TASK_COLUMN, task_id)
            .repartitionById(n_tasks, TASK_COLUMN)
            .drop(TASK_COLUMN)
        )
    copies = F.sequence(
        F.lit(1), F.least(times - F.col("_first"), F.lit(_REPLICATION_CHUNK_SIZE))
    )
    return chunks.withColumn("_copy", F.explode(copies)).drop("_first", "_copy")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``keys_df`` on a best-effort basis, without shuffling ``rows``.

    Use before an aggregation whose result is joined to those keys anyway. If there are too many
    keys even for a bitmap, nothing is dropped: aggregating first shuffles less and avoids skew.
    """
    # Keys take far more space in memory than on disk, and this broadcast is only an optimisation.
    if fits_broadcast(keys_df, share=0.25):
        return rows.join(keys_df, keys_df.columns, "left_semi")
    return (
        bitmap_filter(rows, keys_df)
        if estimated_bytes(keys_df) <= _MAX_BITMAP_KEY_BYTES
        else rows
    )


def bitmap_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter rows by ``keys_df`` with a bounded-size broadcast bitmap, allowing false positives."""
    key_hash = F.xxhash64(*keys_df.columns)
    cell = F.shiftrightunsigned(key_hash, 64 - _BITMAP_CELL_BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(cell.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (cell == F.col("_cell")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def flag_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging keys found in ``others``, without duplicating rows."""
    matched_keys = others.select(*keys).distinct().withColumn(name, F.lit(True))
    return rows.join(matched_keys, list(keys), "left").fillna(False, [name])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    effective_col: str,
    how: str = "left",
    has_ties: bool = True,
) -> DataFrame:
    """Join each probe to all history rows with the latest ``effective_col`` <= its ``as_of_col``.

    Unmatched probes get nulls, or are dropped if ``how`` is ``inner``. Both sides are unioned and
    forward-filled per key, which avoids pairing each probe with every version. Only distinct
    effective values enter the window, and their rows are joined back afterwards. If ``has_ties``
    is false, the history columns go through the window instead, leaving a single shuffle.
    Aggregate a fact table to the join grain, such as person and term, before using it as probes.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"an as-of join is left or inner, not {how}")
    value_cols = [name for name in history.columns if name not in keys]
    history = history.dropna(subset=[*keys, effective_col])
    version = F.struct(*([effective_col] if has_ties else value_cols)).alias("_version")
    versions = history.select(*keys, F.col(effective_col).alias(as_of_col), version)
    is_probe = F.col("_version").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(as_of_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        probes.unionByName(
            versions.distinct() if has_ties else versions, allowMissingColumns=True
        )
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(fill_window))
        .filter(is_probe & (F.col("_in_force").isNotNull() | F.lit(how == "left")))
        .select(*probes.columns, "_in_force.*")
    )
    if has_ties:
        matched = fan_out_join(matched, history, [*keys, effective_col])
    return matched.select(*probes.columns, *value_cols)


def pivot_max_by_code(
    rows: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot a long table in one pass, with one column per code holding each key's maximum value."""
    max_exprs = [
        F.max(F.when(F.col(code_col) == code, F.col(value_col))).alias(name)
        for name, code in columns.items()
    ]
    return (
        rows.filter(F.col(code_col).isin(*columns.values()))
        .groupBy(*keys)
        .agg(*max_exprs)
    )

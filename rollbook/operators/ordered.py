"""Ranks, running totals and quantiles over groups of any size.

A window processes each group in a single task, which does not scale for hot keys. Their rows are
range-partitioned by sort order into *slices* of similar size. Windows then run within each slice,
and a small table of subtotals propagates results across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.choices import ColumnOrName, null_to_zero
from rollbook.functions.lists import SEPARATOR
from rollbook.operators.joins import null_safe_join
from rollbook.operators.sizing import is_small, get_shuffle_partitions
from rollbook.operators.skew import Skew, split_hot_keys
from rollbook.scratch import materialize

_SLICE = "_slice"
_CARRIED = "_carried"

Aggregate = Callable[[ColumnOrName], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for running aggregates over rows grouped by ``keys`` and sorted by ``order``.

    Rows that tie on ``order`` land in the same slice, so pre-aggregate duplicates into counts.
    """

    _parts: Sequence["_Part"]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        skewed_like: DataFrame | Skew | None = None,
    ) -> "OrderedGroups":
        """Group ``rows``, detecting hot keys and slicing their groups.

        If ``rows`` is expensive, pass a cheaper table with the same hot keys as ``skewed_like``.
        """
        if not keys:
            return cls([(_Part if is_small(rows) else _Part.sliced)(rows, keys, order)])
        hot_df, non_hot_df = split_hot_keys(rows, keys, skewed_like)
        unsliced = _Part(non_hot_df, keys, order)
        return cls(
            [unsliced]
            if hot_df is None
            else [unsliced, _Part.sliced(hot_df, keys, order)]
        )

    @classmethod
    def whole(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Group rows that are known to have no hot keys, without slicing."""
        return cls([_Part(rows, keys, order)])

    @classmethod
    def sliced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Group and slice rows whose keys are known to be hot."""
        return cls([_Part.sliced(rows, keys, order)])

    @property
    def rows(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (part.rows.drop(_SLICE) for part in self._parts)
        )

    def sum_before(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the sum of ``value`` over the group's preceding rows; 0 for the first row."""
        return OrderedGroups([part.sum_before(name, value) for part in self._parts])

    def max_before(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the maximum ``value`` over the group's preceding rows; null for the first row."""
        return OrderedGroups([part.max_before(name, value) for part in self._parts])

    def group_sum(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the sum of ``value`` over the whole group."""
        return OrderedGroups([part.group_sum(name, value) for part in self._parts])


@dataclass(frozen=True)
class _Part:
    """A subset of the groups, either all sliced or all unsliced."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    _cut_groups: DataFrame | None = None
    _placed: bool = False

    @classmethod
    def sliced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "_Part":
        # Range boundaries are sampled, so materialize the rows to keep slice ids stable.
        sliced = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        sliced = materialize(sliced, "slices")
        # Only a slice's last group can continue into the next, so track one group per slice.
        last_groups = sliced.groupBy(_SLICE).agg(F.max(F.struct(*keys)).alias("_group"))
        return cls(sliced, keys, order, F.broadcast(last_groups.select("_group")))

    def sum_before(self, name: str, value: ColumnOrName) -> "_Part":
        local_sum = null_to_zero(F.sum(value).over(self._earlier_rows()))
        if not self._is_sliced:
            return self._with(name, local_sum)
        return self._with(
            name,
            local_sum + null_to_zero(_CARRIED),
            self._from_earlier_slices(F.sum, value),
        )

    def max_before(self, name: str, value: ColumnOrName) -> "_Part":
        local_max = F.max(value).over(self._earlier_rows())
        if not self._is_sliced:
            return self._with(name, local_max)
        carried = self._from_earlier_slices(F.max, value)
        return self._with(name, F.greatest(local_max, _CARRIED), carried)

    def group_sum(self, name: str, value: ColumnOrName) -> "_Part":
        local_sum = F.sum(value).over(Window.partitionBy(*self._piece))
        if not self._is_sliced:
            return self._with(name, local_sum)
        total = F.sum("_subtotal").over(Window.partitionBy(*self.keys))
        return self._with(
            name, F.coalesce(_CARRIED, local_sum), self._carry(F.sum(value), total)
        )

    @property
    def _is_sliced(self) -> bool:
        return self._cut_groups is not None

    @property
    def _piece(self) -> list[str]:
        return [*self.keys, _SLICE] if self._is_sliced else list(self.keys)

    def _earlier_rows(self) -> WindowSpec:
        window = Window.partitionBy(*self._piece).orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _from_earlier_slices(
        self, agg_func: Aggregate, value: ColumnOrName
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return self._carry(agg_func(value), agg_func("_subtotal").over(preceding))

    def _carry(self, subtotal: Column, cross_slice_agg: Column) -> DataFrame:
        rows = self.rows
        if self.keys:
            rows = rows.join(
                self._cut_groups, F.struct(*self.keys) == F.col("_group"), "left_semi"
            )
        return (
            rows.groupBy(*self._piece)
            .agg(subtotal.alias("_subtotal"))
            .select(*self._piece, cross_slice_agg.alias(_CARRIED))
            .filter(F.col(_CARRIED).isNotNull())
        )

    def _with(
        self, name: str, value: Column, carried: DataFrame | None = None
    ) -> "_Part":
        rows = self.rows
        if carried is not None:
            rows = (
                rows
                if self._placed
                else rows.repartitionById(get_shuffle_partitions(rows), _SLICE)
            )
            # Broadcast at most two rows per slice: only its first and last groups cross a boundary.
            rows = null_safe_join(rows, F.broadcast(carried), self._piece, "left")
        return replace(
            self, rows=rows.withColumn(name, value).drop(_CARRIED), _placed=True
        )


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``."""
    numbered = OrderedGroups.of(rows, keys, order).sum_before(name, F.lit(1)).rows
    return numbered.withColumn(name, F.col(name) + 1)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in the column ``name``.

    Spark also applies a small limit before the shuffle, so large groups are pruned map-side.
    """
    rank = F.rank() if keep_ties else F.row_number()
    ranked = rows.withColumn(name, rank.over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col(name) <= limit)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_rows``, ``n_values`` (non-null) and linearly interpolated quantiles per group.

    Uses the counts of distinct values, so a group's rows are never collected into one task.
    """
    counts = rows.groupBy(*keys, value_col).agg(
        F.count("*").alias("_rows"), F.count(value_col).alias("_values")
    )
    cumulative_counts = (
        OrderedGroups.of(counts, keys, [value_col])
        .sum_before("_before", "_values")
        .group_sum("_total", "_values")
        .rows
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_before") <= position, F.col(value_col))).cast(
            "double"
        )

    def quantile(probability: float) -> Column:
        position = (F.col("_total") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_values").alias("n_values"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def limit_items_by_bytes(
    rows: DataFrame, keys: Sequence[str], item_col: str, max_bytes: int
) -> DataFrame:
    """Keep only the rows needed to build each group's sorted list, truncated to ``max_bytes``.

    These are the items that fit plus the first that does not. Hot groups are pruned within salt
    buckets first: an item past the limit in its bucket is also past the limit in the whole group.
    """

    def prune(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(item_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        offset = null_to_zero(
            F.sum(F.octet_length(item_col) + len(SEPARATOR)).over(preceding)
        )
        with_offset = candidates.withColumn("_offset", offset)
        return with_offset.filter(F.col("_offset") <= max_bytes + len(SEPARATOR)).drop(
            "_offset"
        )

    hot_df, remaining_df = split_hot_keys(rows, keys)
    if hot_df is not None:
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(rows)))
        remaining_df = remaining_df.union(prune(hot_df, *keys, salt))
    return prune(remaining_df, *keys)

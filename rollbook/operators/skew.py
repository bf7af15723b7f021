"""Hot key detection and salting to mitigate data skew."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sizing import input_bytes, is_small, get_shuffle_partitions

TASK_COLUMN = "_task"
# Flags the rows that ``scatter`` has replicated across partitions.
REPLICATED_COLUMN = "_copied"

_SALTS_COLUMN = "_salts"
# Large enough to sample hundreds of rows for any key that would fill a partition.
_SAMPLE_BYTES_PER_TASK = 32 << 10
_MIN_SAMPLE_FRACTION = 1e-5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` whose rows would fill more than half of an average partition.

    There are fewer than twice as many hot keys as partitions. ``salts`` maps each hot key's hash
    to the number of salt buckets it needs.
    """

    keys: Sequence[str]
    salts: Mapping[int, int]
    # Hashes of the keys for which the salted and replicated sides of a join are swapped.
    swapped: frozenset[int] = frozenset()

    def __len__(self) -> int:
        return len(self.salts)

    def joined_with(self, other: "HotKeys") -> "HotKeys":
        """Merge the hot keys of both join sides so that each is salted on its more skewed side."""
        # A key that is hot on both sides produces the product of its two row counts.
        combined_salts = {
            key_hash: n * self.salts.get(key_hash, 1)
            for key_hash, n in other.salts.items()
        }
        swapped_hashes = (
            key_hash
            for key_hash, n in other.salts.items()
            if n > self.salts.get(key_hash, 1)
        )
        return HotKeys(
            self.keys, {**self.salts, **combined_salts}, frozenset(swapped_hashes)
        )

    def scatter(self, rows: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Repartition by key, assigning each row of a hot key to one of that key's salt buckets.

        The salt is derived from the source partition ID, which spreads even exact duplicates and,
        unlike a random salt, is deterministic across task retries. ``salt_by`` lists narrow columns
        that also spread rows from the same source partition. No other column is read.
        """
        return self._send(rows, F.col(REPLICATED_COLUMN), salt_by)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, copying each row of a hot key to all of that key's salt buckets."""
        return self._send(rows, ~F.col(REPLICATED_COLUMN)).drop(REPLICATED_COLUMN)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and the remaining rows."""
        marked_df = self._mark(rows).drop(REPLICATED_COLUMN)
        is_hot = F.col(_SALTS_COLUMN).isNotNull()
        return marked_df.filter(is_hot).drop(_SALTS_COLUMN), marked_df.filter(
            ~is_hot
        ).drop(_SALTS_COLUMN)

    def _send(
        self, rows: DataFrame, should_replicate: Column, salt_by: Sequence[str] = ()
    ) -> DataFrame:
        num_partitions = get_shuffle_partitions(rows)
        num_salts = F.coalesce(_SALTS_COLUMN, F.lit(1))
        salt_seed = F.hash(F.lit(0), *salt_by).cast("bigint") + F.spark_partition_id()
        row_salt = F.array(F.pmod("_origin", num_salts).cast("int"))
        target_salts = F.when(
            should_replicate, F.sequence(F.lit(0), num_salts - 1)
        ).otherwise(row_salt)
        base_partition = F.hash(*self.keys).cast("bigint")
        return (
            self._mark(rows)
            .withColumn("_origin", salt_seed)
            .withColumn("_salt", F.explode(target_salts))
            .withColumn(
                TASK_COLUMN,
                F.pmod(base_partition + F.col("_salt"), F.lit(num_partitions)).cast(
                    "int"
                ),
            )
            .drop("_origin", "_salt", _SALTS_COLUMN)
            .repartitionById(num_partitions, TASK_COLUMN)
        )

    def _mark(self, rows: DataFrame) -> DataFrame:
        num_partitions = get_shuffle_partitions(rows)
        columns = {
            "_hot_key": pa.array(self.salts.keys(), pa.int64()),
            _SALTS_COLUMN: pa.array(
                (min(n, num_partitions) for n in self.salts.values()), pa.int32()
            ),
            REPLICATED_COLUMN: [key_hash in self.swapped for key_hash in self.salts],
        }
        lookup_df = F.broadcast(rows.sparkSession.createDataFrame(pa.table(columns)))
        return rows.join(
            lookup_df, _null_safe_hash(self.keys) == F.col("_hot_key"), "left"
        ).drop("_hot_key")


class Skew:
    """Detects hot keys in ``rows`` for each of the given ``key_sets``.

    A single sample is taken lazily and shared by all key sets. An inaccurate estimate affects
    performance but not correctness.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_sets = [list(keys) for keys in key_sets]

    @classmethod
    def of(cls, skew_source: "DataFrame | Skew", keys: Sequence[str]) -> "Skew":
        return skew_source if isinstance(skew_source, Skew) else cls(skew_source, keys)

    @cached_property
    def can_matter(self) -> bool:
        return not is_small(self._rows)

    def hot_keys(self, keys: Sequence[str]) -> HotKeys:
        """Return the hot keys for one of the configured key sets."""
        return HotKeys(keys, self._salts[self._key_sets.index(list(keys))])

    @cached_property
    def _salts(self) -> list[dict[int, int]]:
        salt_counts = [{} for _ in self._key_sets]
        if not self.can_matter:
            return salt_counts
        num_partitions = get_shuffle_partitions(self._rows)
        fraction = (
            num_partitions * _SAMPLE_BYTES_PER_TASK / max(input_bytes(self._rows), 1)
        )
        # Add a constant as an extra key set, so its count gives the total sample size.
        key_hashes = F.array(*map(_null_safe_hash, self._key_sets), F.lit(0)).alias(
            "values"
        )
        top_keys = (
            self._rows.select(key_hashes)
            .sample(min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0)
            .select(F.posexplode("values").alias("key_set", "value"))
            .groupBy("key_set", "value")
            .count()
            .filter(F.col("count") > 1)
            .orderBy(F.desc("count"), F.desc("key_set"))
            .take(1 + 2 * num_partitions * len(salt_counts))
        )
        for key_set_index, key_hash, count in top_keys[1:]:
            if (
                num_salts := math.ceil(
                    2 * num_partitions * count / top_keys[0]["count"]
                )
            ) > 1:
                salt_counts[key_set_index][key_hash] = num_salts
        log.info(
            "hot values of %s: %s",
            self._key_sets,
            [len(key_hashes) for key_hashes in salt_counts],
        )
        return salt_counts


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], skew_source: DataFrame | Skew | None = None
) -> tuple[DataFrame | None, DataFrame]:
    """Return the hot-key rows (``None`` if there are no hot keys) and the remaining rows."""
    hot_keys = Skew.of(rows if skew_source is None else skew_source, keys).hot_keys(
        keys
    )
    return hot_keys.split(rows) if hot_keys else (None, rows)


def _null_safe_hash(keys: Sequence[str]) -> Column:
    """Hash ``keys``, treating null as a regular value so that null keys can be detected as hot."""
    return F.xxhash64(*keys, *map(F.isnull, keys))

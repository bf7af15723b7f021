"""Crash-safe Parquet tables with atomic batch commits.

Overwriting Parquet in place can lose a partition if a job fails while committing. Instead, each
batch writes to a new directory and then publishes a small manifest listing the directories in
each partition. Readers use the latest manifest and never see a partially written batch.
Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import first_row_per_group
from rollbook.sources import files

# Partitions with more directories than this are eligible for compaction.
MAX_FOLDERS = 16
# Exceeding this partition count indicates bad data in the partition column.
MAX_PARTITIONS = 10_000

log = logging.getLogger(__name__)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum for detecting added or modified rows."""
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28,0)")))


class StoredTable:
    """A table that supports batch appends and partition overwrites.

    ``partition_by`` names a low-cardinality string column, such as the term. Providing ``schema``
    allows reads before the first batch. Writes are idempotent by batch name: writing a committed
    batch again is a no-op, which makes retries safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.batches: list[str] = []
        self.folders: dict[str, list[str]] = {}
        manifests = list(
            filter(str.isdigit, files.list_names(spark, f"{path}/manifests"))
        )
        if manifests:
            manifest = json.loads(
                files.read_text(spark, f"{path}/manifests/{manifests[-1]}")
            )
            self.batches = manifest["batches"]
            self.folders = manifest["folders"]
            self.schema = StructType.fromJson(manifest["schema"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, scanning only ``partitions`` if specified."""
        if self.schema is None:
            raise FileNotFoundError(f"no batch has been stored in {self.path}")
        selected = (
            self.folders if partitions is None else set(partitions) & set(self.folders)
        )
        paths = [
            f"{self.path}/{folder}"
            for value in selected
            for folder in self.folders[value]
        ]
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*nulls)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition values in ``rows``, mapping null to an empty string."""
        partition_rows = (
            rows.select(self.partition_by).distinct().take(MAX_PARTITIONS + 1)
        )
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.partition_by} has over {MAX_PARTITIONS} values to file by"
            )
        return [row[0] or "" for row in partition_rows]

    def append(self, batch: str, rows: DataFrame) -> None:
        self.replace(batch, rows, partitions=())

    def replace(self, batch: str, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Truncate ``partitions`` and append ``rows`` in one atomic commit."""
        if batch in self.batches:
            log.info("%s already has batch %s", self.path, batch)
            return
        folders = {**self.folders, **{value: [] for value in partitions}}
        for value, folder in self._write(rows).items():
            folders[value] = [*folders.get(value, []), folder]
        batches = [*self.batches, batch]
        manifest = {
            "batches": batches,
            "folders": folders,
            "schema": rows.schema.jsonValue(),
        }
        manifest_path = f"{self.path}/manifests/{len(batches):010d}"
        files.write_text_atomically(self.spark, manifest_path, json.dumps(manifest))
        self.batches, self.folders, self.schema = batches, folders, rows.schema
        log.info("stored batch %s in %s", batch, self.path)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite partitions with more than ``MAX_FOLDERS`` directories, applying ``transform``."""
        fragmented = [
            value for value, dirs in self.folders.items() if len(dirs) > MAX_FOLDERS
        ]
        if fragmented:
            self.replace(
                f"compaction-{len(self.batches)}",
                transform(self.read(fragmented)),
                fragmented,
            )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        if self.partition_by is None:
            rows.write.parquet(output_path)
            return {"": folder}
        # Partition by a copy so the original column stays in the data files. The prefix gives
        # null and empty values a directory name too.
        output_df = rows.withColumn(
            "part", F.concat_ws("", F.lit("p"), self.partition_by)
        )
        output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            output_path
        )
        return {
            unquote(name.removeprefix("part=p")): f"{folder}/{name}"
            for name in files.list_names(self.spark, output_path)
            if name.startswith("part=p")
        }


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Changes are appended, and reads deduplicate to the latest version per key. ``partition_by``
    must be one of the ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        changelog_schema = f"{schema}, _version bigint, _removed boolean"
        self.changes = StoredTable(spark, path, partition_by, changelog_schema)
        self.keys = list(keys)

    def read(
        self, partitions: Iterable[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined on the key columns in ``matching``."""
        changes_df = self.changes.read(partitions)
        if matching is not None:
            matched_df = lookup_join(
                changes_df, matching, matching.columns, "left_semi"
            )
            changes_df = matched_df.select(*changes_df.columns)
        return self._current(changes_df)

    def has(self, batch: str) -> bool:
        return batch in self.changes.batches

    def upsert(
        self, batch: str, rows: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``remove`` that are not also in ``rows``."""
        changes_df = self._stamp(rows)
        if remove is not None:
            tombstones_df = self._stamp(remove.select(*self.keys), removed=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.changes.append(batch, changes_df)
        self.changes.compact(lambda df: self._stamp(self._current(df)))

    def _stamp(self, rows: DataFrame, removed: bool = False) -> DataFrame:
        version = F.lit(2 * len(self.changes.batches) + (0 if removed else 1)).cast(
            "bigint"
        )
        return rows.withColumns({"_version": version, "_removed": F.lit(removed)})

    def _current(self, changes_df: DataFrame) -> DataFrame:
        latest_df = first_row_per_group(changes_df, self.keys, [F.desc("_version")])
        return latest_df.filter(~F.col("_removed")).drop("_version", "_removed")

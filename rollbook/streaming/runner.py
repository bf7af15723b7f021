"""Helpers for reading source tables as streams and writing micro-batches to stored tables."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.operators.sizing import input_bytes, get_shuffle_partitions
from rollbook.scratch import materialize, short_lived_tables
from rollbook.sources import files
from rollbook.sources.records import Records
from rollbook.sources.schemas import (
    conform_to_schema,
    declared_schema,
    with_source_names,
)
from rollbook.sources.stored import KeyedTable, fingerprint

BATCH_BYTES_SETTING = "spark.rollbook.batchBytesPerTask"
DEFAULT_BATCH_BYTES_PER_TASK = 64 << 20

# State is never evicted, so keep it on disk. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    records: Records, table_name: str, store: str, batches: int
) -> DataFrame:
    """Stream a source table, splitting its existing rows into about ``batches`` micro-batches.

    More batches are used if one would exceed ``spark.rollbook.batchBytesPerTask`` per shuffle
    partition. A directory-backed table is monitored for new files. A single file or catalog table
    cannot be monitored, so it is replayed from a copy to which each run appends any new rows.
    """
    source_df = records.table(table_name)
    spark = source_df.sparkSession
    path = f"{records.folder}/{table_name}.parquet"
    if records.folder is None or not files.is_folder(spark, path):
        path = _prepare_replay_folder(
            with_source_names(source_df, table_name), store, batches
        )
    schema = declared_schema(table_name)
    bytes_per_task = int(
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES_PER_TASK))
    )
    target_batch_bytes = (
        input_bytes(spark.read.schema(schema).parquet(path)) // batches + 1
    )
    batch_bytes = min(
        target_batch_bytes, bytes_per_task * get_shuffle_partitions(source_df)
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return conform_to_schema(reader.parquet(path), table_name)


def process_available_batches(
    stream: DataFrame,
    store: str,
    process_batch: Callable[[str, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with the name and rows of each available micro-batch, then stop.

    After a failure, the last batch is replayed under the same name.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(stream.sparkSession):
            process_batch(f"batch-{batch_id}", batch_df)

    conf = stream.sparkSession.conf
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
    )
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_SETTINGS[key])
    try:
        query = writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_available_batches(
    table: KeyedTable,
    stream: DataFrame,
    store: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Transform and upsert a streaming aggregation's updated groups, then return the table."""

    def upsert_batch(batch_name: str, batch_df: DataFrame) -> None:
        if table.has(batch_name):
            # Already written, but force evaluation: Spark saves state only for rows it computes.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_name, transform(batch_df))

    process_available_batches(stream, store, upsert_batch, "update")
    return table.read()


def _prepare_replay_folder(source_df: DataFrame, store: str, num_files: int) -> str:
    """Create or update an append-only copy of ``source_df`` in ``store`` and return its path."""
    spark = source_df.sparkSession
    if "replay" not in files.list_names(spark, store):
        folder_name = f"replay-{uuid.uuid4().hex}"
        _append_files(source_df, f"{store}/{folder_name}", num_files)
        files.write_text_atomically(spark, f"{store}/replay", folder_name)
        return f"{store}/{folder_name}"

    path = f"{store}/{files.read_text(spark, f'{store}/replay')}"
    replay_df = spark.read.schema(source_df.schema).parquet(path)
    checksum = fingerprint(source_df.columns)
    if source_df.agg(checksum).first() != replay_df.agg(checksum).first():
        added_df = materialize(source_df.exceptAll(replay_df), "added")
        if replay_df.count() + added_df.count() != source_df.count():
            raise ValueError(
                f"rows that {store} has taken in were changed or removed since"
            )
        _append_files(added_df, path, num_files)
    return path


def _append_files(df: DataFrame, path: str, num_files: int) -> None:
    rows_per_file = math.ceil(df.count() / num_files)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)

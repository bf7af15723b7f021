"""Sinks that publish results as plain directories readable by any Parquet reader."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.scratch import new_scratch_path
from rollbook.sources import files

# Name prefixes of the entries that Spark's writer creates in an output directory.
_WRITER_ENTRIES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)

log = logging.getLogger(__name__)


def write_report(
    df: DataFrame, output: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``output``, replacing any previous result, and read it back.

    If ``output`` is omitted, write to a new directory in the shared scratch space.
    """
    spark = df.sparkSession
    path = output or new_scratch_path(spark, "report")
    writer, prefixes = df.write, _WRITER_ENTRIES
    if partition_by:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        prefixes = (*prefixes, f"{partition_by}=")
    publish_folder(spark, path, writer.mode("append").parquet, prefixes)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_folder(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    prefixes: tuple[str, ...],
) -> None:
    """Publish the output of ``write_fn`` to ``path``, keeping any previous result as a backup.

    The previous result stays readable until the new one is complete, and is then renamed to
    ``<path>.replaced-<time>``. Raise ``FileExistsError`` if the directory contains an entry that
    does not start with one of ``prefixes``, so a mistyped path cannot replace unrelated data.
    """
    path = path.rstrip("/")
    existing_names = files.list_names(spark, path)
    if not all(name.startswith(prefixes) for name in existing_names):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    if existing_names:
        suffix = f"{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = f"{path}.incoming-{suffix}"
        backup_path = f"{path}.replaced-{suffix}"
        write_fn(staging_path)
        files.rename(spark, path, backup_path)
        files.rename(spark, staging_path, path)
        log.info("kept the earlier result as %s", backup_path)
    else:
        write_fn(path)
    log.info("wrote %s", path)

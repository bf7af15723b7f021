"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Paths of the temporary tables written in the innermost ``short_lived_tables`` block, if any.
_temp_folders: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/rollbook-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing
    between broadcast and shuffle joins downstream.
    """
    return _read_materialized(df, _write(df, prefix))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    with short_lived_tables(spark):
        df = build_df()
        path = _write(df, prefix)
    return _read_materialized(df, path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside this block."""
    temp_paths: list[str] = []
    token = _temp_folders.set(temp_paths)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for path in temp_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def _write(df: DataFrame, prefix: str) -> str:
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return path


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    if (temp_paths := _temp_folders.get()) is not None:
        temp_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

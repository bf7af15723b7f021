"""Test helpers for building small source datasets and comparing results."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.sizing import SMALL_INPUT_SETTING
from rollbook.sources.schemas import TABLES

# Force the query plans used for inputs too large to broadcast or process in a single task.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,3)": pa.decimal128(5, 3),
    "decimal(7,3)": pa.decimal128(7, 3),
    "decimal(11,2)": pa.decimal128(11, 2),
}


def source_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows keyed by the library's column names to an Arrow table in the source schema."""
    unknown = {name for row in rows for name in row} - {
        field.name for field in TABLES[table]
    }
    assert not unknown, f"{table} has no columns {unknown}"
    columns = {}
    for field in TABLES[table]:
        values = [
            None if row.get(field.name) is None else str(row[field.name])
            for row in rows
        ]
        columns[field.column] = pa.array(values, pa.string()).cast(
            _ARROW_TYPES[field.type]
        )
    return pa.table(columns)


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            source_table(table, tables.get(table, [])), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def create_dataframe(spark, rows, schema: str):
    """Create a DataFrame via Arrow so Spark has size statistics, which a Python list lacks."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, spark_schema)


def run_sql(query: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def get_reference_sql(job) -> str | None:
    """Return the job's reference SQL from its sibling `_sql` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def sorted_rows(result) -> list[tuple]:
    """Return DataFrame or Arrow table rows as tuples in a deterministic order, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def index_rows_by(df, *keys: str) -> dict:
    """Return DataFrame rows as dicts indexed by the key columns, asserting key uniqueness."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{keys} repeat"
    return rows_by_key


def assert_results_equal(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

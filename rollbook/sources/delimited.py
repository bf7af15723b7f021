"""Lossless CSV extracts that preserve whitespace, empty strings, exact decimals and timestamps.

An unquoted empty field is null and a quoted empty field is an empty string. Quotes are escaped
by doubling, and quoted fields may span lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.schemas import TABLES, require_columns, with_source_names

UNPARSED = "unparsed_text"
ROWS_PER_FILE = 250_000

_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(rows: DataFrame, table: str, folder: str) -> None:
    """Write ``rows`` as CSV to a new directory, using the source table's column names.

    Rows per file are capped because a file with multiline fields is not splittable.
    """
    renamed_df = with_source_names(rows, table)
    writer = renamed_df.write.options(**_FORMAT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(folder)


def read_extract(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Read a CSV extract with the table's declared types and internal column names.

    Columns may appear in any order and extra ones are ignored, but all files must share a header
    that includes every required column. Malformed rows keep their raw text in ``unparsed_text``.
    Large files are split across tasks unless the extract contains multiline fields.
    """
    fields = TABLES[table]
    # Spark reads a quoted empty string as null unless nullValue is set to something else.
    options = {**_FORMAT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    header = spark.read.options(**options).csv(folder).columns
    require_columns(table, fields, header)
    if _has_large_file(spark, folder) and _has_one_record_per_line(spark, folder):
        options["multiLine"] = False
    types = {field.column: field.type for field in fields}
    schema = ", ".join(
        f"`{name}` {types.get(name.lower(), 'string')}" for name in header
    )
    return (
        spark.read.options(
            **options, enforceSchema=False, columnNameOfCorruptRecord=UNPARSED
        )
        .schema(f"{schema}, {UNPARSED} string")
        .csv(folder)
        .select(*(F.col(field.column).alias(field.name) for field in fields), UNPARSED)
    )


def _has_large_file(spark: SparkSession, folder: str) -> bool:
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    file_sizes_df = spark.read.format("binaryFile").load(folder).select("length")
    return not file_sizes_df.filter(F.col("length") > max_partition_bytes).isEmpty()


def _has_one_record_per_line(spark: SparkSession, folder: str) -> bool:
    """Return whether every quote belongs to a quoted field that opens and closes on one line."""
    line = F.col("value")
    return (
        spark.read.text(folder)
        .filter(line.contains('"') & ~line.rlike(_WHOLE_RECORD))
        .isEmpty()
    )

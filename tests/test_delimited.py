"""Tests for the input splits and file size limits that bound per-task reads of an extract."""

import pytest
from pyspark.sql import functions as F

from rollbook.sources import delimited
from rollbook.sources.records import open_records
from tests.support import assert_results_equal, session_settings


@pytest.mark.parametrize(
    "last, is_split", [("z", True), ('a"\n"b', False), ("a\n\nb", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, college, tmp_path, last, is_split
):
    for pidm, campus in enumerate(
        [None, "", " A ", 'say "a,b"', '"', "\\", "é"] * 40 + [last]
    ):
        college.register(pidm, camp_code=campus, rsts_date="2021-08-01 09:30:00.000001")
    registrations_df = open_records(spark, college.write(tmp_path)).registrations
    delimited.write_extract(registrations_df, "sfrstcr", str(tmp_path / "extract"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        loaded_df = delimited.read_extract(spark, "sfrstcr", str(tmp_path / "extract"))
        assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
        assert_results_equal(
            loaded_df,
            registrations_df.withColumn(delimited.UNPARSED, F.lit(None).cast("string")),
        )


def test_write_extract_limits_rows_per_file(spark, college, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 4)
    for pidm in range(10):
        college.register(pidm)
    registrations_df = open_records(spark, college.write(tmp_path)).registrations
    delimited.write_extract(registrations_df, "sfrstcr", str(tmp_path / "extract"))
    csv_files = (tmp_path / "extract").glob("*.csv")
    assert sorted(len(file.read_text().splitlines()) - 1 for file in csv_files) == [
        2,
        4,
        4,
    ]

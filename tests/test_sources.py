"""Tests for source readers, report sinks and stored tables."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook import scratch
from rollbook.plans import enrollment, enrollment_sql, freshmen, freshmen_sql
from rollbook.plans.loads import load_registration_extract
from rollbook.sources import stored
from rollbook.sources.delimited import UNPARSED, read_extract, write_extract
from rollbook.sources.records import Records, UnstackedRecords, open_records
from rollbook.sources.schemas import (
    CODE_TABLES,
    PERSON_TABLES,
    TABLES,
    MissingColumnsError,
)
from rollbook.sources.sinks import write_report
from tests.college import College
from tests.support import (
    assert_results_equal,
    create_dataframe,
    run_sql,
    session_settings,
    sorted_rows,
)


def inject_failure(df):
    return df.filter(F.assert_true(F.lit(False), "stopped on purpose").isNull())


def test_rejects_missing_columns_and_ignores_extra_columns(spark, tmp_path):
    exams = {"SIS_SYSTEM_ID": ["007"], "extra": [1], "exam_code": ["ACT"]}
    pq.write_table(pa.table(exams), tmp_path / "prospect_exam.parquet")
    with pytest.raises(
        MissingColumnsError, match="prospect_exam lacks .* highest_exam_score"
    ):
        open_records(spark, str(tmp_path)).table("prospect_exam")

    exams["highest_exam_score"] = [30]
    pq.write_table(pa.table(exams), tmp_path / "prospect_exam.parquet")
    conformed_df = open_records(spark, str(tmp_path)).exams
    assert conformed_df.dtypes == [
        (field.name, field.type) for field in TABLES["prospect_exam"]
    ]
    assert sorted_rows(conformed_df) == [("007", "ACT", 30)]


def test_reads_tables_from_catalog(spark, messy_source):
    spark.read.parquet(f"{messy_source}/ssbsect.parquet").createOrReplaceGlobalTempView(
        "ssbsect"
    )
    catalog_df = Records.from_catalog(spark, "global_temp").sections
    assert_results_equal(catalog_df, open_records(spark, messy_source).sections)


def test_both_reports_run_on_unstacked_tables(spark, messy_source, tmp_path):
    unstacked_schemas = {"person_details": PERSON_TABLES, "code_values": CODE_TABLES}
    for table in TABLES:
        rows = pq.read_table(f"{messy_source}/{table}.parquet")
        if table not in unstacked_schemas:
            pq.write_table(rows, tmp_path / f"{table}.parquet")
        for name, fields in unstacked_schemas.get(table, {}).items():
            source_rows = rows.filter(pc.field("source_table") == name)
            columns = {field.column: source_rows[field.name] for field in fields}
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    records = UnstackedRecords.from_folder(spark, str(tmp_path))
    for job, reference_sql in (
        (freshmen.freshmen_report, freshmen_sql.FRESHMEN_REPORT),
        (enrollment.enrollment_report, enrollment_sql.ENROLLMENT_REPORT),
    ):
        assert_results_equal(job(spark, records), run_sql(reference_sql, messy_source))


def test_rerun_replaces_report_and_backs_up_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "report")
    write_report(spark.range(5), output_dir)
    write_report(spark.range(2), output_dir)
    assert sorted_rows(spark.read.parquet(output_dir)) == [(0,), (1,)]
    [backup_dir] = tmp_path.glob("report.replaced-*")
    assert spark.read.parquet(str(backup_dir)).count() == 5


def test_failed_rerun_preserves_previous_report(spark, tmp_path):
    output_dir = str(tmp_path / "report")
    write_report(spark.range(5), output_dir)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_report(inject_failure(spark.range(2)), output_dir)
    assert spark.read.parquet(output_dir).count() == 5


def test_rejects_output_dir_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_report(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, checkpoint_conf):
        materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_stored_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    def create_batch(*rows):
        return create_dataframe(spark, rows, "term string, value int")

    table = stored.StoredTable(spark, str(tmp_path), "term")
    table.append(
        "first/load", create_batch(("", 1), ("20=%/ é", 2), ("007", 3), ("7", 4))
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace("second", inject_failure(create_batch(("007", 9))), ["007"])

    reopened = stored.StoredTable(spark, str(tmp_path), "term")
    reopened.append("first/load", create_batch(("007", 99)))
    assert sorted_rows(reopened.read(["007", "20=%/ é", "absent"])) == [
        ("007", 3),
        ("20=%/ é", 2),
    ]
    reopened.replace("second", create_batch(("007", 5)), ["007", ""])
    assert sorted_rows(reopened.read()) == [("007", 5), ("20=%/ é", 2), ("7", 4)]


def test_concurrent_writer_cannot_overwrite_committed_batch(spark, tmp_path):
    first_writer, second_writer = (
        stored.StoredTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.append("one", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append("other", spark.range(5))
    assert stored.StoredTable(spark, str(tmp_path)).read().count() == 1


def test_keyed_table_compaction_preserves_latest_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    schema = "term string, key int, value int"
    table = stored.KeyedTable(spark, str(tmp_path), schema, ["term", "key"], "term")
    assert table.read().count() == 0

    table.upsert(
        "0",
        create_dataframe(
            spark, [("a", 1, 0), ("a", 2, 0), ("a", 3, 0), ("b", 1, 0)], schema
        ),
    )
    deletes_df = create_dataframe(spark, [("a", 1, 0), ("a", 2, 0)], schema)
    table.upsert("1", create_dataframe(spark, [("a", 1, 1)], schema), remove=deletes_df)
    for batch_id in (2, 3):
        table.upsert(
            str(batch_id), create_dataframe(spark, [("a", 3, batch_id)], schema)
        )

    assert sorted_rows(table.read()) == [("a", 1, 1), ("a", 3, 3), ("b", 1, 0)]
    assert len(table.changes.folders["a"]) == 2
    matched_df = table.read(matching=create_dataframe(spark, [(1,)], "key int"))
    assert sorted_rows(matched_df) == [("a", 1, 1), ("b", 1, 0)]


@pytest.mark.parametrize("table", ["sfrstcr", "person_details", "sprhold"])
def test_extract_round_trip_preserves_all_values(spark, messy_source, tmp_path, table):
    source_df = open_records(spark, messy_source).table(table)
    write_extract(source_df, table, str(tmp_path / "extract"))
    loaded_df = read_extract(spark, table, str(tmp_path / "extract"))
    assert_results_equal(
        loaded_df, source_df.withColumn(UNPARSED, F.lit(None).cast("string"))
    )


def write_lines(
    output_dir: Path, columns: list[str], *lines: str, ending: str = "\n"
) -> str:
    output_dir.mkdir()
    text = "".join(line + ending for line in (",".join(columns), *lines))
    (output_dir / "extract.csv").write_bytes(text.encode())
    return str(output_dir)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_load_quarantines_invalid_rows_with_first_failure_reason(
    spark, tmp_path, ending
):
    college = College()
    college.section("ART 1001")
    # Synthetic test data: every row except the first is intentionally invalid.
    extract_dir = write_lines(
        tmp_path / "extract",
        ["remark", *(field.column for field in TABLES["sfrstcr"])],
        "x,1,202140,ART 1001,3,RE,A01,UG,2021-08-01 09:30:00,",
        "x,2,202140,NONE,-1,Q9,A01,UG,,",
        "x,3,202140,NONE,,RE,A01,UG,,",
        "x,4,202140,NONE,0,RE,A01,UG,,",
        "x,5,202140,ART 1001,three,RE,A01,UG,,",
        "x,6,202140",
        "x,7,,ART 1001,3,RE,A01,UG,,",
        ending=ending,
    )
    output_dir = str(tmp_path / "load")
    counts_df = load_registration_extract(
        spark, college.write(tmp_path / "source"), extract_dir, output_dir
    )

    assert counts_df.agg(F.sum("n_rows")).first()[0] == 7
    assert sorted_rows(spark.read.parquet(f"{output_dir}/loaded").select("pidm")) == [
        (1,)
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert sorted_rows(
        quarantine_df.select("pidm", "outcome", F.col(UNPARSED).contains("x,"))
    ) == [
        (2, "unknown_status", None),
        (3, "bad_credit", None),
        (4, "unknown_section", None),
        (5, "malformed", True),
        (6, "malformed", True),
        (7, "unknown_section", None),
    ]


def test_rejects_extract_missing_required_column(spark, tmp_path):
    extract_dir = write_lines(
        tmp_path / "extract", ["sis_system_id", "exam_code"], "P1,ACT"
    )
    with pytest.raises(MissingColumnsError, match="highest_exam_score"):
        read_extract(spark, "prospect_exam", extract_dir)

"""Tests for the physical plans used on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.jobs import discover_jobs
from rollbook.operators.sizing import SMALL_INPUT_SETTING
from rollbook.plans.enrollment import build_enrollment_report
from rollbook.plans.freshmen import build_freshmen_report
from rollbook.plans.schedules import current_course_lists
from rollbook.settings import EnrollmentSettings, FreshmenSettings
from rollbook.sources import records
from tests.support import (
    assert_results_equal,
    session_settings,
    get_reference_sql,
    write_source,
)

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)
JOBS_WITHOUT_SQL = {
    name: job for name, job in discover_jobs().items() if not get_reference_sql(job)
}


@pytest.fixture
def tables(spark, data_root):
    return records.open_records(spark, str(data_root / "sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"{table}.parquet" in node]


@pytest.mark.parametrize("corrected", [False, True])
def test_freshmen_report_scans_registrations_once(tables, plan_of, at_scale, corrected):
    plan = plan_of(build_freshmen_report(tables, FreshmenSettings(corrected=corrected)))
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    [scan] = find_table_scans(plan, "sfrstcr")
    assert "LessThanOrEqual(sfrstcr_term_code,202140)" in scan
    assert "EqualTo(sfrstcr_levl_code,UG)" in scan
    assert "sfrstcr_activity_date" not in scan
    [scan] = find_table_scans(plan, "sortest")
    assert "In(sortest_tesc_code" in scan


@pytest.mark.parametrize("corrected", [False, True])
def test_freshmen_report_end_to_end_scan_counts(spark, tables, at_scale, corrected):
    expected_scan_counts = {
        "sfrstcr": 2,
        "person_details": 1,
        "rpratrm": 1,
        "sortest": 1,
    }
    rows_read = {
        name: spark.sparkContext.accumulator(0) for name in expected_scan_counts
    }

    def load_table(table):
        df = spark.read.parquet(f"{tables.folder}/{table}.parquet")
        counter = rows_read.get(table)
        count_rows_udf = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.filter(count_rows_udf()) if counter else df

    build_freshmen_report(
        records.Records(load_table), FreshmenSettings(corrected=corrected)
    ).toArrow()
    scan_counts = {
        name: acc.value / tables.table(name).count() for name, acc in rows_read.items()
    }
    assert scan_counts == expected_scan_counts


@pytest.mark.parametrize(
    "name", ["current_course_lists", "course_repeats", "prior_course_rows"]
)
def test_salted_join_preserves_column_pruning(spark, tables, plan_of, at_scale, name):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        plan = plan_of(discover_jobs()[name](spark, tables))
    [scan] = find_table_scans(plan, "sfrstcr")
    assert "_salt" in plan
    assert "sfrstcr_rsts_date" not in scan and "sfrstcr_activity_date" not in scan


@pytest.mark.parametrize("corrected", [False, True])
def test_enrollment_report_pushes_down_filters(tables, plan_of, at_scale, corrected):
    plan = plan_of(
        build_enrollment_report(tables, EnrollmentSettings(corrected=corrected))
    )
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    [scan] = find_table_scans(plan, "student_term_level")
    assert "GreaterThanOrEqual(term_id,201540), LessThanOrEqual(term_id,202040)" in scan
    assert "Not(EqualTo(primary_major_campus_id,XXX))" in scan


@pytest.mark.parametrize(
    "name",
    [
        "term_credit_load",
        "student_record_as_of",
        "placement_scores_wide",
        "race_from_codes",
    ],
)
def test_building_block_job_uses_one_shuffle(spark, tables, plan_of, at_scale, name):
    plan = plan_of(discover_jobs()[name](spark, tables))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(("rows_of_first", "shuffles"), [(1, 1), (100, 2)])
def test_course_lists_add_preaggregation_shuffle_only_for_hot_key(
    spark, college, tmp_path, plan_of, rows_of_first, shuffles
):
    for pidm in [1] * rows_of_first + list(range(2, 200)):
        college.register(pidm)
    with session_settings(spark, {SMALL_INPUT_SETTING: "0"}):
        course_lists_df = current_course_lists(spark, college.write(tmp_path))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(course_lists_df), re.MULTILINE))
        == shuffles
    )
    courses_by_pidm = {
        row.pidm: row.oth_registered for row in course_lists_df.collect()
    }
    assert courses_by_pidm.pop(1) == ", ".join(["BIOL1010"] * rows_of_first)
    assert courses_by_pidm == dict.fromkeys(range(2, 200), "BIOL1010")


def test_enrollment_report_prunes_term_partitions(spark, tables, plan_of, tmp_path):
    def load_table(table):
        df = spark.read.parquet(f"{tables.folder}/{table}.parquet")
        if table != "student_term_level":
            return df
        df.write.partitionBy("term_id").parquet(f"{tmp_path}/{table}.parquet")
        return spark.read.parquet(f"{tmp_path}/{table}.parquet")

    report_df = build_enrollment_report(
        records.Records(load_table), EnrollmentSettings()
    )
    [scan] = find_table_scans(plan_of(report_df), "student_term_level")
    assert re.search(r"PartitionFilters: .*201540.*202040", scan)
    assert_results_equal(
        report_df, build_enrollment_report(tables, EnrollmentSettings())
    )


def test_code_table_is_broadcast_only_within_size_threshold(
    tables, plan_of, at_scale, monkeypatch
):
    def explain_join() -> str:
        return plan_of(
            tables.history.join(tables.labels("stvlevl", "levl_code", "x"), "levl_code")
        )

    assert "BroadcastHashJoin" in explain_join()
    monkeypatch.setattr(records, "MAX_BROADCAST_CODE_BYTES", 100)
    assert "Broadcast" not in explain_join()


@pytest.mark.parametrize(
    "name", sorted(JOBS_WITHOUT_SQL.keys() - {"load_registration_extract"})
)
def test_job_without_reference_sql_handles_empty_input(spark, tmp_path, name):
    assert JOBS_WITHOUT_SQL[name](spark, write_source(tmp_path)).count() == 0

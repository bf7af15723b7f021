"""Hand-computed test cases for the enrollment report, its refresh and the student snapshot."""

from pathlib import Path

import pytest

from rollbook.plans import enrollment
from rollbook.plans.cohorts import student_term_snapshot
from rollbook.settings import EnrollmentSettings
from rollbook.sources.records import open_records
from rollbook.sources.stored import StoredTable
from tests.college import TERM, College
from tests.support import assert_results_equal, sorted_rows


def test_report_filters_by_registration_term_range_and_campus(spark, tmp_path):
    college = College()
    for term in ("201530", "201540", "202040", "202120"):
        college.enroll(term, term)
    for campus in ("XXX", "xxx", None):
        college.enroll(f"campus {campus}", primary_major_campus_id=campus)
    for flag in (False, None):
        college.enroll("unregistered", is_registered=flag)
    report_df = enrollment.enrollment_report(spark, college.write(tmp_path))
    assert sorted_rows(report_df.select("studentid")) == [
        ("201540",),
        ("202040",),
        ("campus xxx",),
    ]
    assert len(report_df.columns) == 31


def test_ethnicity_follows_precedence_order(spark, tmp_path):
    college = College()
    students = {
        "International student": {"is_international": True, "us_citizenship_code": "2"},
        "Non-resident alien": {
            "us_citizenship_code": "2",
            "is_hispanic_latino_ethnicity": True,
        },
        "Hispanic": {"is_hispanic_latino_ethnicity": True, "is_multi_racial": True},
        "Black/African American": {
            "is_black": True,
            "is_asian": True,
            "is_white": True,
        },
    }
    for label, flags in students.items():
        college.add("student", student_id=label, **flags)
    for label in (*students, "Unspecified"):
        college.enroll(label)
    report_df = enrollment.enrollment_report(spark, college.write(tmp_path))
    labels = sorted_rows(report_df.select("studentid", "ethnicity"))
    assert labels == [(label, label) for label in sorted([*students, "Unspecified"])]


def test_corrected_report_deduplicates_exams_and_fixes_college_id(spark, tmp_path):
    college = College()
    nursing_fields = {
        f"{major}_major_college_{suffix}": value
        for major in ("primary", "secondary")
        for suffix, value in (("id", "NU"), ("desc", "Nursing"))
    }
    college.enroll("1", **nursing_fields)
    college.add("student", student_id="1", sis_system_id="P1")
    for code, score in [
        ("ACT", 20),
        ("ACT", 24),
        ("SATR", 990),
        ("SATR", 990),
        ("SATR", 1100),
    ]:
        college.add(
            "prospect_exam",
            sis_system_id="P1",
            exam_code=code,
            highest_exam_score=score,
        )
    source = college.write(tmp_path)
    columns = [
        "college_id1",
        "college_id2",
        "primary_major_college_desc",
        "act_score",
        "sat_score",
    ]

    assert sorted_rows(enrollment.enrollment_report(spark, source).select(columns)) == [
        ("Nursing", "NU", "College of Health Sciences", act, sat)
        for act in (20, 24)
        for sat in (990, 990, 1100)
    ]
    assert sorted_rows(
        enrollment.enrollment_report_corrected(spark, source).select(columns)
    ) == [("NU", "NU", "College of Health Sciences", 24, 1100)]


def test_empty_term_range_is_rejected():
    with pytest.raises(ValueError, match="is empty"):
        EnrollmentSettings(first_term="202040", last_term="201540")


def test_refresh_is_idempotent_skips_closed_terms_and_matches_full_rebuild(
    spark, data_root, tmp_path
):
    source = str(data_root / "sf0.001")
    table_path = str(tmp_path)
    records = open_records(spark, source)
    enrollment.load_terms(
        records, StoredTable(spark, table_path, "term_id"), EnrollmentSettings()
    )
    closed_term_files = set(
        StoredTable(spark, table_path).read(["201540", "201940"]).inputFiles()
    )

    first_result = enrollment.enrollment_term_refresh(
        spark, source, table_path
    ).toArrow()
    second_result = enrollment.enrollment_term_refresh(spark, source, table_path)

    assert_results_equal(second_result, first_result)
    table = StoredTable(spark, table_path)
    assert (
        closed_term_files
        and set(table.read(["201540", "201940"]).inputFiles()) == closed_term_files
    )
    full_report_df = enrollment.build_enrollment_report(
        records, EnrollmentSettings(last_term=TERM)
    )
    assert_results_equal(table.read().drop("load_no"), full_report_df)


def test_refresh_clears_term_partition_when_source_rows_are_deleted(spark, tmp_path):
    college = College()
    college.enroll("stays", "201940")
    source_after = college.write(tmp_path / "after")
    college.enroll("withdraws", "202040")
    source_before = college.write(tmp_path / "before")

    table_path = str(tmp_path / "store")
    assert (
        enrollment.enrollment_term_refresh(spark, source_before, table_path).count()
        == 2
    )
    assert sorted_rows(
        enrollment.enrollment_term_refresh(spark, source_after, table_path)
    ) == [("201940", 1, 1, 0, 1)]


def test_snapshot_uses_only_effective_record_and_is_partitioned_by_term(
    spark, tmp_path
):
    college = College()
    histories = {
        1: {"202040": "AS", "202120": "IS", "202220": "AS"},
        2: {"202040": "AS", TERM: "AS"},
        3: {"202040": "AS", "202220": "IS"},
        4: {"202220": "AS"},
    }
    for pidm, statuses in histories.items():
        college.register(pidm)
        for term, status in statuses.items():
            college.record(pidm, term, stst_code=status)
    output_path = str(tmp_path / "snapshot")
    snapshot_df = student_term_snapshot(
        spark, college.write(tmp_path / "source"), output_path
    )
    assert sorted_rows(snapshot_df.select("pidm", "fterm_ind")) == [(2, "Y"), (3, "N")]
    assert Path(output_path, f"term_code={TERM}").is_dir()

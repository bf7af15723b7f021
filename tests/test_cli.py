"""Tests for the command-line interface."""

import pytest

from rollbook.cli import main
from rollbook.jobs import discover_jobs
from tests.college import College
from tests.support import sorted_rows


@pytest.fixture
def source(tmp_path):
    college = College()
    college.record(1, "202340")
    college.register(1, term="202340")
    college.hold(1, "2023-08-01", "2023-08-31")
    college.hold(2, "2023-09-01", "9999-12-31")
    college.enroll("1", "202340", primary_major_campus_id="XXX")
    return college.write(tmp_path / "source")


def run_cli(spark, tmp_path, command: str):
    main([*command.split(), "--output", str(tmp_path / "result")])
    return spark.read.parquet(str(tmp_path / "result"))


def test_freshmen_report_accepts_term_year_hold_time_and_corrected_options(
    spark, source, tmp_path
):
    options = "--term 202340 --last-year 2023 --holds-at 2023-08-21T08:00 --corrected"
    report_df = run_cli(spark, tmp_path, f"freshmen_report --source {source} {options}")
    assert sorted_rows(report_df.select("pidm", "registration_holds")) == [(1, "Y")]


def test_enrollment_report_accepts_term_range_and_campus_options(
    spark, source, tmp_path
):
    options = "--first-term 202340 --last-term 202340 --excluded-campus A01"
    assert (
        run_cli(
            spark, tmp_path, f"enrollment_report --source {source} {options}"
        ).count()
        == 1
    )


def test_active_holds_uses_current_time_unless_overridden(spark, source, tmp_path):
    assert run_cli(spark, tmp_path, f"active_holds --source {source}").first().pidm == 2
    assert (
        run_cli(spark, tmp_path, f"active_holds --source {source} --at 2023-08-21")
        .first()
        .pidm
        == 1
    )


def test_list_option_accepts_multiple_values(spark, source, tmp_path):
    milestones_df = run_cli(
        spark, tmp_path, f"credit_milestones --source {source} --milestones 1 3 4"
    )
    assert sorted_rows(milestones_df.select("milestone")) == [(1,), (3,)]


def test_term_outside_year_range_is_a_usage_error(source, capsys):
    with pytest.raises(SystemExit):
        main(["freshmen_report", "--source", source, "--term", "202340"])
    assert "outside the years" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())

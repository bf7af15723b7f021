"""Tests that custom policy settings apply consistently to reports and analyses."""

import pytest

from rollbook.plans.admissions import cohort_score_quartiles
from rollbook.plans.enrollment import enrollment_report_corrected
from rollbook.plans.freshmen import freshmen_report_corrected, rule_change_impact
from rollbook.plans.schedules import term_credit_load
from rollbook.policy import Policy
from rollbook.sources.records import open_records
from tests.college import TERM
from tests.support import sorted_rows


def test_policy_overrides_apply_to_reports_and_analyses(spark, college, tmp_path):
    college.freshman(1, credit_hr=15)
    college.record(2, styp_code="T")
    college.register(2, credit_hr=14, camp_code="XXX")
    college.register(2, camp_code="O01")
    college.enroll("2", primary_major_campus_id="XXX", primary_major_college_id="NS")
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(
        '{"student_types": ["T"], "full_time_credits": 15, "excluded_campus": "O01",'
        ' "college_code_mergers": {}}'
    )
    records = open_records(spark, college.write(tmp_path)).under(str(policy_path))

    report_df = freshmen_report_corrected(spark, records)
    assert sorted_rows(report_df.select("pidm", "ft_pt_ind")) == [(2, "PT")]
    credit_load_df = term_credit_load(spark, records)
    assert sorted_rows(credit_load_df) == [
        (1, TERM, 1, 15, "FT"),
        (2, TERM, 1, 14, "PT"),
    ]
    assert enrollment_report_corrected(spark, records).first().college_id1 == "NS"


def test_supports_custom_statuses_subjects_and_test_codes(spark, college, tmp_path):
    college.freshman(1)
    college.record(2, stst_code="OK")
    for course in ("WRIT 1010", "ENGL 2010", "STAT 1040", "STAT 2040", "MATH 1050"):
        college.section(course, ssts_code="O")
    college.section("STAT 0990", "202120", ssts_code="O")
    college.register(2, "STAT 0990", "202120")
    for course in ("WRIT 1010", "ENGL 2010", "STAT 1040", "BIOL 1010"):
        college.register(2, course)
    for course in ("STAT 2040", "MATH 1050"):
        college.register(2, course, rsts_code="WL")
    for code, score in {"A05": 35, "ACT.C": 20, "OLD": 24}.items():
        college.add("sortest", pidm=2, test_code=code, score=score)
    records = open_records(spark, college.write(tmp_path)).under(
        {
            "active_student_statuses": ["OK"],
            "active_section_statuses": ["O"],
            "english_subjects": ["WRIT"],
            "math_subjects": ["STAT"],
            "placement_tests": {**Policy().placement_tests, "act_score": "ACT.C"},
            "test_code_aliases": {"OLD": "ACT.C"},
        }
    )

    expected = {
        "pidm": 2,
        "act_score": 24,
        "engl_registered": "WRIT1010",
        "math_registered": "STAT1040",
        "oth_registered": "ENGL2010",
        "math_prior": "STAT0990",
        "waitlisted": "MATH1050",
    }
    report_df = freshmen_report_corrected(spark, records)
    assert report_df.select(*expected).toArrow().to_pylist() == [expected]
    quartiles_df = cohort_score_quartiles(spark, records).dropna(subset="median")
    assert sorted_rows(quartiles_df.select("test_code", "median")) == [("ACT.C", 24)]


def test_rule_change_impact_lists_only_changed_fields(college, run):
    college.code("stvcoll", "HL", description="Health")
    college.record(1, coll_code="NU")
    college.register(1, "COMM 1010", credit_hr=12)
    college.detail(1, "sorhsch", sbgi_code="459995", gpa="3.1")
    college.add("rpratrm", pidm=1, term_code=TERM, fund_code="FPELL2", offer_amt=1)
    college.freshman(2, camp_code="O01")
    college.freshman(3)
    assert run(rule_change_impact) == [
        (1, "ft_pt_ind", "FT", "PT"),
        (1, "fye_registered", None, "COMM1010"),
        (1, "hs_gpa", "GED", "3.1"),
        (1, "oth_registered", "COMM1010", None),
        (1, "pell_award", "N", "Y"),
        (1, "stvcoll_desc", None, "Health"),
        (2, "ft_pt_ind", "PT", None),
        (2, "member", "Y", None),
        (2, "oth_registered", "BIOL1010", None),
        (2, "pell_award", "N", None),
    ]
    assert run(rule_change_impact, proposed={}) == []


@pytest.mark.parametrize(
    "changes",
    [
        {"fulltime": 15},
        {"pell_funds": "FPELL"},
        {"placement_tests": {"act_score": "ACT"}},
        {"test_code_aliases": {"A05": "A02"}},
    ],
)
def test_rejects_unknown_or_malformed_settings(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Policy().changed(changes)

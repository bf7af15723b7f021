"""Hand-computed test cases for the entering cohort and headcount analyses."""

from datetime import date
from decimal import Decimal

import pytest

from rollbook.extracts.people import high_school_gpas
from rollbook.models.planning import enrollment_projection
from rollbook.plans import admissions, aid, census, degrees, freshmen, people, retention
from tests.college import TERM


def test_ap_score_must_be_single_trailing_digit_from_one_to_five(college, run):
    for pidm, score in [(1, 3), (1, 3), (1, 5), (2, 3), (3, 6), (3, 45)]:
        college.detail(pidm, "shrtmcm", comment=f"AP Exam - Art test score - {score}")
    assert run(people.ap_result_counts) == [("Art", 3, 3, 2, 1), ("Art", 5, 1, 1, 1)]


def test_high_school_gpas_preserve_raw_gpa_for_ged_records(college, run):
    college.detail(1, "sorhsch", sbgi_code="960000", gpa="3.5")
    assert run(high_school_gpas) == [(1, "3.5", Decimal("3.5"))]


def test_latest_high_school_breaks_ties_by_full_precision_gpa(college, run):
    for school, last_digit in [("1", "1"), ("2", "2")]:
        college.detail(1, "sorhsch", sbgi_code=school, gpa="3." + "0" * 24 + last_digit)
    assert run(admissions.latest_high_school)[0][1] == "2"


def test_quartiles_interpolate_highest_scores_of_cohort_members(college, run):
    for pidm in range(1, 5):
        college.freshman(pidm)
    attempts = [
        (1, "A02", 10),
        (2, "A02", 12),
        (2, "A02N", 20),
        (3, "A02", 21),
        (4, "A02", None),
    ]
    for pidm, test_code, score in [*attempts, (5, "A02", 36)]:
        college.add("sortest", pidm=pidm, test_code=test_code, score=score)
    assert run(admissions.cohort_score_quartiles) == [
        ("202140", "A02", 3, 0.75, 15, 20, 20.5)
    ]


def test_feeder_schools_include_ties_and_ignore_later_ged_records(college, run):
    for pidm, school in enumerate(["A", "A", "B", "C", None]):
        college.freshman(pidm)
        college.detail(pidm, "sorhsch", sbgi_code=school, graduation_date="2020-06-01")
        college.detail(
            pidm, "sorhsch", sbgi_code="459995", graduation_date="2021-06-01"
        )
    college.detail(2, "sorhsch", sbgi_code="A")
    assert [row[1:] for row in run(admissions.feeder_high_schools, top=2)] == [
        ("A", 2, 1, 0.4),
        ("B", 1, 2, 0.2),
        ("C", 1, 2, 0.2),
    ]


def test_prospect_yield_counts_each_prospect_once_by_highest_act_score(college, run):
    for prospect_id, score in [("a", 20), ("a", 25), ("b", 25), (None, 25)]:
        college.add(
            "prospect_exam",
            sis_system_id=prospect_id,
            exam_code="ACT",
            highest_exam_score=score,
        )
    for student_id in ("1", "2"):
        college.add("student", student_id=student_id, sis_system_id="a")
    assert run(admissions.prospect_yield) == [(25, 2, 1, 0.5)]


def test_last_sitting_includes_exams_on_registration_date(college, run):
    for term, registered_at in [
        ("202120", "2020-11-01"),
        (TERM, "2021-04-01"),
        ("202220", None),
    ]:
        college.add("sfbetrm", pidm=1, term_code=term, initial_reg_date=registered_at)
    for test_date, score in [
        ("2021-03-31", 30),
        ("2021-04-01", 20),
        ("2021-04-01", 20),
        (None, 9),
    ]:
        college.add("sortest", pidm=1, test_date=test_date, score=score)
    tied_row = (1, "202140", date(2021, 4, 1), date(2021, 4, 1), None, 20)
    assert run(admissions.last_sitting_before_registration) == [tied_row, tied_row]


def test_aid_is_summed_per_person_and_null_credits_count_as_part_time(college, run):
    for pidm, credits in [(1, 12), (2, 12), (3, None)]:
        college.register(pidm, credit_hr=credits)
    for pidm, amount in [
        (1, 300),
        (1, 300),
        (1, -600),
        (2, 500),
        (3, 10),
        (4, 20),
        (5, 0),
    ]:
        college.add("rpratrm", pidm=pidm, term_code=TERM, offer_amt=amount)
    assert run(aid.aid_by_enrollment_status) == [
        ("202140", None, "FT", 2, 1100, 600),
        ("202140", None, "NONE", 1, 20, 20),
        ("202140", None, "PT", 1, 10, 10),
    ]


def test_outreach_counts_prior_courses_and_holds_as_of_requested_term_start(
    college, run
):
    college.code("term", "202040", term_start_date="2020-08-24")
    for pidm in (1, 2):
        college.freshman(pidm, "202040", credit_hr=13 - pidm)
        college.register(pidm, "ENGL 1010", "202020")
    college.register(1, "MATH 1010", "202120")
    college.register(2, "MATH 1010", "202040", credit_hr=None)
    college.hold(1, "2020-01-01", "2020-08-24 08:00")
    college.hold(2, "2020-08-24 08:01", "2099-12-31")
    assert run(freshmen.freshmen_outreach_list, term="202040") == [
        (1, "hold", 2),
        (1, "no_math", 2),
        (2, "part_time", 1),
    ]


def test_equity_gaps_compare_each_group_with_overall_cohort(college, run):
    for pidm in range(1, 5):
        college.freshman(pidm, "202040", credit_hr=12)
    college.register(1)
    college.register(2, term="202120")
    for pidm, term in [(1, "202040"), (2, "202040"), (3, TERM)]:
        college.add(
            "rpratrm", pidm=pidm, term_code=term, fund_code="FPELL", offer_amt=1
        )
    first_gen_fields = {
        "table_name": "SPBPERS",
        "attribute_name": "FIRST_GEN_STUDENT",
        "seq": 1,
    }
    for pidm, value in [(1, "y"), (2, "Y"), (3, "Y")]:
        college.detail(
            pidm, "student_attribute", attribute_value=value, **first_gen_fields
        )
    assert [row[1:] for row in run(retention.retention_equity_gaps)] == [
        ("first_gen", "N", 2, 1, 0.5, 2.0),
        ("first_gen", "Y", 2, 0, 0.0, 0.0),
        ("full_time", "Y", 4, 1, 0.25, 1.0),
        ("pell", "N", 2, 0, 0.0, 0.0),
        ("pell", "Y", 2, 1, 0.5, 2.0),
    ]


def test_gateway_uptake_counts_college_level_courses_taken_before_next_fall(
    college, run
):
    math_courses = [
        ("1000", "202130"),
        ("0990", "202040"),
        ("1010", TERM),
        ("1010", "201940"),
    ]
    for pidm, (course_number, term) in enumerate(math_courses):
        college.freshman(pidm, "202040")
        college.register(pidm, f"MATH {course_number}", term)
    for pidm in (0, 0, 1, 2):
        college.register(pidm, "ENGL 1010", "202120")
    assert run(retention.gateway_course_uptake) == [("202040", 4, 3, 2, 1, 0.25)]


def test_degree_completion_counts_awards_from_entry_term_until_before_cutoff_fall(
    college, run
):
    for pidm, award_term in enumerate(["202030", "202040", "201620", None]):
        college.freshman(pidm, "201640")
        college.add(
            "shrdgmr", pidm=pidm, award_term=award_term, levl_code="UG", degs_code="AW"
        )
    for pidm in (0, 1):
        college.register(pidm, term="202040")
    college.register(9, term=TERM, rsts_code="DD")
    assert run(degrees.degree_completion) == [
        ("201640", 4, 4, 1, 1, 2, 0.25),
        ("201640", 5, 4, 2, 0, 2, 0.5),
    ]


def test_time_to_degree_curves_right_censor_recent_cohorts(college, run):
    for pidm, entry_term, later_term in [
        (1, "202040", TERM),
        (2, "202040", TERM),
        (3, "202040", "202240"),
    ]:
        college.freshman(pidm, entry_term)
        college.register(pidm, term=later_term)
    college.record(2, TERM)
    college.freshman(4, TERM)
    for pidm in (2, 4):
        college.register(pidm, term="202240")
    college.add("shrdgmr", pidm=1, award_term="202220", levl_code="UG", degs_code="AW")
    assert run(degrees.time_to_degree_curves) == [
        (None, 1, 4, 0, 1, 0.0, 0.25, 0.75),
        (None, 2, 2, 1, 0, 0.375, 0.25, 0.375),
    ]


def test_enrollment_trend_combines_merged_colleges_and_counts_student_in_each_college(
    college, run
):
    rows = [("a", "201840", "NS"), ("a", "201940", "SC"), ("b", "201940", "MA")]
    for student_id, term, code in [*rows, ("b", "201940", None), ("c", "2019/4", "SC")]:
        college.enroll(student_id, term, primary_major_college_id=code)
    assert run(census.college_enrollment_trend) == [
        ("201840", "SC", 1, 0, None, 1.0),
        ("201940", None, 1, 0, None, 0.5),
        ("201940", "SC", 2, 1, 2.0, 1.0),
    ]


def test_registration_pace_forward_fills_prior_year_totals(college, run):
    college.code("term", "202040", term_start_date="2020-08-24")
    last_year = [("202040", "2020-08-19"), ("202040", "2020-08-25")]
    this_year = [
        (TERM, "2021-08-13"),
        (TERM, "2021-08-22 23:59:59"),
        (TERM, "2021-08-22"),
    ]
    for pidm, (term, registered_at) in enumerate(
        [*last_year, *this_year, (TERM, None)]
    ):
        college.add(
            "sfbetrm", pidm=pidm, term_code=term, initial_reg_date=registered_at
        )
    assert run(census.registration_pace) == [
        ("202040", -5, 1, 1, None),
        ("202040", 1, 1, 2, None),
        ("202140", -10, 1, 1, 0),
        ("202140", -1, 2, 3, 1),
    ]


def test_credits_are_attributed_to_effective_college_without_dropping_unmatched_rows(
    college, run
):
    college.record(1, "202040", coll_code="HI", stst_code="IS")
    college.record(1, "202220", coll_code="BU")
    college.section("ART 1000", ssts_code="C")
    for pidm, course in [
        (1, "BIOL 1010"),
        (1, "BIOL 1010"),
        (1, "ART 1000"),
        (2, "BIOL 1010"),
    ]:
        college.register(pidm, course)
    assert [row[1:] for row in run(census.credits_by_college_and_subject)] == [
        (None, "BIOL", 1, 3),
        ("HS", None, 1, 3),
        ("HS", "BIOL", 1, 6),
    ]


def test_projection_applies_historical_transition_rates_and_adds_latest_entrants(
    college, run
):
    # Of four science students, two stay, one changes college and one leaves; one new student joins.
    transitions = {"a": ("NS", "SC"), "b": ("SC", "SC"), "c": ("SC", None)}
    for student_id, (from_college, to_college) in transitions.items():
        college.enroll(student_id, "201940", primary_major_college_id=from_college)
        college.enroll(student_id, "202040", primary_major_college_id=to_college)
    college.enroll("d", "201940", primary_major_college_id="SC")
    college.enroll("e", "202040", primary_major_college_id="SC")
    projected = {row[:2]: row[2] for row in run(enrollment_projection, years_ahead=2)}
    expected = {("?", 1): 0.75, ("?", 2): 0.625, ("SC", 1): 2.5, ("SC", 2): 2.25}
    assert projected == pytest.approx(expected)

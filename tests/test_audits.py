"""Hand-computed edge cases for the audits."""

from rollbook.plans import audits, cohorts, freshmen
from tests.college import TERM


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(college, run):
    for credits in (3, 3, 4):
        college.register(1, credit_hr=credits)
    college.register(2)
    for _ in range(2):
        college.add("prospect_exam", exam_code="ACT", highest_exam_score=20)
        college.detail(1, "spriden", id="former", change_ind="I")
    college.detail(2, "spriden", id="a")
    college.detail(2, "spriden", id="A")
    assert run(audits.source_key_audit) == [
        ("prospect_exam", None, "ACT", None, 2, 1),
        ("sfrstcr", "1", "202140", "BIOL 1010", 3, 2),
        ("spriden", "2", None, None, 2, 2),
    ]


def test_null_foreign_keys_are_not_orphans_and_multiple_matches_count_once(
    college, run
):
    for pidm, status in [(1, "RE"), (1, None), (2, "re"), (2, "re"), (3, "??")]:
        college.register(pidm, rsts_code=status)
    college.add("sfrstcr", pidm=1, term_code="202220", crn="BIOL 1010", rsts_code="RE")
    college.record(1, coll_code="NS")
    college.record(1, "202220", coll_code="SC")
    college.code("stvcoll", "SC")
    college.enroll("7", TERM)
    for student_id in ("8", "9"):
        college.add("student", student_id=student_id, sis_system_id="shared")
    college.add("prospect_exam", sis_system_id="shared")
    assert run(audits.source_reference_audit) == [
        ("calendar", 1, 0, 0, 0),
        ("college", 2, 0, 1, 1),
        ("hold_type", 0, 0, 0, 0),
        ("program", 2, 2, 0, 0),
        ("prospect", 1, 0, 0, 0),
        ("record", 6, 0, 3, 2),
        ("section", 6, 0, 1, 1),
        ("status", 6, 1, 3, 2),
        ("student", 1, 0, 1, 1),
    ]


def test_reconciliation_sums_credits_across_pidms_with_same_student_id(college, run):
    for pidm, student_id, credits in [
        (1, "a", 6),
        (2, "a", 6),
        (3, "b", "11.999"),
        (4, "c", 3),
    ]:
        college.detail(pidm, "spriden", id=student_id)
        college.register(pidm, credit_hr=credits)
    college.register(5)
    for student_id, time_code in [("a", "F"), ("b", "P"), ("b", "F"), ("d", None)]:
        college.enroll(student_id, TERM, student_time_code=time_code)
    college.enroll("c", TERM, level_id="GR")
    assert run(audits.warehouse_reconciliation) == [
        ("b", "202140", "P", "F", "load_differs"),
        ("c", "202140", "P", None, "registrar_only"),
        ("d", "202140", None, "P", "warehouse_only"),
    ]


def test_crosswalk_counts_persons_and_groups_unmapped_race_separately(college, run):
    persons = [
        ("a", "W"),
        ("a", "W"),
        ("a", "W"),
        ("b", "W"),
        ("b", "Q"),
        ("unknown", "W"),
    ]
    for pidm, (student_id, race) in enumerate(persons):
        college.detail(pidm, "spriden", id=student_id)
        college.detail(pidm, "gorprac", race_cde=race)
    college.add("student", student_id="a", is_white=True)
    college.add("student", student_id="b", is_white=True, us_citizenship_code="2")
    assert run(audits.race_rule_crosswalk) == [
        (None, "Non-resident alien", 1, 1.0),
        ("White", "Non-resident alien", 1, 0.25),
        ("White", "White", 3, 0.75),
    ]


def test_comment_join_fanout_inflates_part_time_credits_to_full_time(college, run):
    for pidm, credits, comment_count in [
        (1, 6, 2),
        (2, 12, 2),
        (3, None, 2),
        (4, 6, 1),
        (5, 3, 3),
    ]:
        college.record(pidm)
        college.register(pidm, credit_hr=credits)
        for comment in ["APPEAL"] * comment_count + ["ap"]:
            college.detail(pidm, "shrtmcm", comment=comment)
    assert run(freshmen.freshmen_credit_inflation) == [
        (1, "202140", 2, 6, 12, True),
        (2, "202140", 2, 12, 24, False),
        (3, "202140", 2, None, None, False),
        (5, "202140", 3, 3, 9, False),
    ]


def test_cohort_exclusion_uses_first_matching_reason(college, run):
    for pidm in range(1, 9):
        college.record(pidm, stst_code=None if pidm == 1 else "AS")
    college.record(9, styp_code="T")
    college.register(2, term="202120")
    college.register(3, camp_code=None)
    college.register(7, camp_code="XXX")
    statuses = [
        (1, "RE"),
        (4, "WL"),
        (4, "RE"),
        (5, "WL"),
        (5, "DD"),
        (7, "DD"),
        (8, "?"),
    ]
    for pidm, status in statuses:
        college.register(pidm, rsts_code=status)
    assert [row[1:] for row in run(cohorts.cohort_exclusion_reasons)] == [
        ("in_cohort", 1, 0.125),
        ("inactive", 1, 0.125),
        ("no_registration", 2, 0.25),
        ("not_enrolled", 2, 0.25),
        ("out_of_scope", 1, 0.125),
        ("waitlisted", 1, 0.125),
    ]


def test_earlier_terms_include_only_enrolled_terms_before_cohort_term(college, run):
    for pidm in (1, 2):
        college.record(pidm)
    for term in ("201940", "201940", "202120", TERM, "202220"):
        college.register(1, term=term)
    college.register(2)
    college.register(2, term="202120", rsts_code="DD")
    assert run(cohorts.freshmen_with_earlier_terms) == [(1, "202140", 2, "201940")]

"""Hand-computed test cases for the course and seat analyses."""

import pytest

from rollbook.models.advising import course_recommendations
from rollbook.plans import curriculum, seats
from tests.college import TERM


def take(college, term: str = TERM, **schedules: str) -> None:
    """Register each student, keyed as ``p<pidm>``, in one course per letter of their schedule."""
    for student_key, subjects in schedules.items():
        for subject in subjects:
            college.register(int(student_key[1:]), f"{subject} 1", term)


def test_waitlist_demand_excludes_students_already_enrolled_in_course(college, run):
    for section, capacity in {
        "ART 1 early": 1,
        "ART 1 late": 2,
        "GYM 1": None,
        "GYM 1 b": 0,
    }.items():
        college.section(section, max_enrl=capacity)
    registrations = [
        (1, "early", "RE"),
        (2, "early", "WL"),
        (2, "late", "RE"),
        (3, "early", "WL"),
    ]
    for pidm, section, status in [*registrations, (4, "late", "RE")]:
        college.register(pidm, f"ART 1 {section}", rsts_code=status, camp_code="XXX")
    college.register(4, "ART 1 late", rsts_code="DD", rsts_date="2021-08-01")
    assert run(seats.course_seat_demand) == [
        ("202140", "ART", "1", 2, 3, 2, 1, 1),
        ("202140", "GYM", "1", 2, None, 0, 0, 1),
    ]


def test_two_sections_in_same_term_count_as_one_attempt(college, run):
    for term in ("202020", "202040", TERM):
        take(college, term, p1="A")
    take(college, p2="AA")
    college.register(2, "A 1 evening")
    assert run(curriculum.course_repeats) == [("A1", 2, 1, 4, 3, 0.5)]


def test_course_pair_overlap_uses_jaccard_similarity(college, run):
    take(college, p1="ABB", p2="A", p3="A", p4="BC")
    take(college, "202120", p2="B")
    assert run(curriculum.course_pair_conflicts) == [
        ("202140", "A1", "B1", 1, 0.25),
        ("202140", "B1", "C1", 1, 0.5),
    ]


def test_course_bundles_require_min_support_of_five_schedules_across_terms(
    college, run
):
    take(college, p1="ABC", p2="ABC", p3="ABC", p4="ABC", p5="D")
    take(college, "202120", p1="AB", p2="C", p3="D")
    assert run(curriculum.course_bundles) == [("A1, B1", 2, 5, 0.625)]


def test_pagerank_links_next_attended_term_and_distributes_dangling_rank_evenly(
    college, run
):
    take(college, "201940", p1="A")
    take(college, p1="AB")
    # A passes its rank of 0.5 to B. B is a dangling node, so its 0.5 is split across both courses.
    assert run(curriculum.course_flow_rank, iterations=1) == [
        ("A1", 0, pytest.approx(0.075 + 0.85 * 0.25)),
        ("B1", 1, pytest.approx(0.075 + 0.85 * 0.75)),
    ]


def test_recommendations_for_requested_term_target_previous_term_students(college, run):
    take(college, "201920", p1="A")
    take(college, "201940", p1="B")
    take(college, "202020", p2="A")
    assert [row[:3] for row in run(course_recommendations, term="202040")] == [
        (2, 1, "B1")
    ]
    with pytest.raises(ValueError, match="does not lie before"):
        run(course_recommendations, term="202040", last_term="202120")

"""Hand-computed edge cases for the batch analyses and streaming tables."""

from datetime import date, datetime

from rollbook.plans import (
    admissions,
    audits,
    census,
    curriculum,
    grades,
    holds,
    identity,
    peers,
    people,
    retention,
    schedules,
    seats,
)
from rollbook.streaming import activity, alerts
from rollbook.streaming.seats import stream_section_seats
from tests.college import TERM


def august_datetime(
    day: int, hour: int = 0, minute: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2021, 8, day, hour, minute, 0, microsecond)


def test_hold_spells_merge_contiguous_holds_and_split_on_any_gap(college, run):
    college.hold(1, august_datetime(1), august_datetime(10))
    college.hold(1, august_datetime(2), august_datetime(3))
    college.hold(1, august_datetime(10), august_datetime(12))
    college.hold(1, august_datetime(12, microsecond=1), august_datetime(13))
    college.hold(1, august_datetime(20), august_datetime(1))
    assert run(holds.hold_spells) == [
        (1, august_datetime(1), august_datetime(12), 3, 1),
        (1, august_datetime(12, microsecond=1), august_datetime(13), 1, 1),
    ]


def test_daily_blocked_students_counts_distinct_students_at_8am(college, run):
    college.hold(1, august_datetime(1, 8), august_datetime(2, 8))
    college.hold(1, august_datetime(2), august_datetime(3, 7, 59), hold_type="GR")
    college.hold(2, august_datetime(1, 8, microsecond=1), "2099-12-31")
    daily_counts = run(
        holds.daily_blocked_students,
        first_day=date(2021, 7, 31),
        last_day=date(2021, 8, 3),
    )
    assert [row[1:] for row in daily_counts] == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 2),
        (1, 0, 1),
    ]


def test_census_separates_late_entries_from_records_known_on_census_day(college, run):
    on_time = {"rsts_date": august_datetime(1), "activity_date": august_datetime(1)}
    entered_late = {"rsts_date": august_datetime(30), "activity_date": "2021-09-07"}
    college.register(1, **on_time)
    college.register(
        1, rsts_code="DD", rsts_date="2021-09-07", activity_date="2021-09-07"
    )
    college.register(2, credit_hr=4, **on_time)
    college.register(2, rsts_code="DD", **entered_late)
    college.register(3, credit_hr=12, **entered_late)
    assert run(census.census_day_enrollment) == [(TERM, 2, 15, 1.0, 2, 7)]


def test_cube_subtotals_deduplicate_students_across_terms(college, run):
    college.enroll("1", "201840")
    college.enroll("1", "201940")
    cells = run(census.enrollment_census_cube)
    assert len(cells) == 2 * 8 + 8
    assert cells[0] == (0, "201840", "UG", None, "Unspecified", 1, 0)
    assert cells[-1] == (15, None, None, None, None, 1, 0)


def test_ties_share_class_rank_and_skip_next_rank(college, run):
    for student_id, gpa in [
        ("a", 4),
        ("b", 4),
        ("b", 2),
        ("c", 3),
        ("d", 2),
        ("e", None),
    ]:
        college.enroll(student_id, institutional_cumulative_gpa=gpa)
    assert [row[2:] for row in run(grades.gpa_class_rank)] == [
        ("a", 4, 4, 1, 1.0, True),
        ("b", 4, 4, 1, 1.0, True),
        ("c", 3, 4, 3, 0.5, False),
        ("d", 2, 4, 4, 0.25, False),
    ]


def test_enrollment_spells_ignore_summer_terms(college, run):
    for term in ("201840", "201920", "201940", "202030", "202120"):
        college.register(1, term=term)
    assert run(retention.enrollment_spells) == [
        (1, 1, "201840", "201940", 3, 2),
        (1, 2, "202120", "202120", 1, None),
    ]


def test_student_returning_after_gap_is_retained_but_not_continuously_enrolled(
    college, run
):
    for pidm, terms in {
        1: "201940 202040 202140",
        2: "201940 202140",
        3: "201940 202020",
    }.items():
        college.record(pidm, "201940")
        for term in terms.split():
            college.register(pidm, term=term)
    assert run(retention.cohort_retention) == [
        ("201940", 1, 3, 1, 1, 1 / 3),
        ("201940", 2, 3, 2, 1, 2 / 3),
    ]


def test_college_change_flows_ignore_college_mergers(college, run):
    for pidm, codes in {
        1: ["NS", "SC"],
        2: ["MA", "BU"],
        3: ["CT", "BU"],
        4: ["BU", "TE"],
    }.items():
        for term, code in zip(("201940", "202040", TERM), (codes[0], None, codes[1])):
            college.record(pidm, term, coll_code=code)
    assert run(retention.college_change_flows) == [
        (TERM, "BU", "SC", 1, -1),
        (TERM, "SC", "BU", 2, 1),
    ]


def test_open_seats_go_to_earliest_waitlisted_students(college, run):
    college.section("BIOL 1010", max_enrl=3)
    for pidm, waitlisted_at in {
        1: august_datetime(1),
        2: None,
        3: august_datetime(3),
        4: august_datetime(3),
        5: august_datetime(2),
    }.items():
        college.register(pidm, rsts_code="WL", rsts_date=waitlisted_at)
    college.register(1, rsts_date=august_datetime(4))
    waitlist = [
        (pidm, position, seat_available)
        for _, _, pidm, _, position, seat_available in run(seats.waitlist_positions)
    ]
    assert waitlist == [(2, 4, False), (3, 2, True), (4, 3, False), (5, 1, True)]
    assert run(seats.waitlist_outcomes) == [(TERM, "BIOL", 4, 1, 72.0)]


def test_large_roster_is_truncated_but_fully_counted(college, run, either_plan):
    for pidm in range(600):
        college.register(pidm)
        college.detail(pidm, "spriden", id=f"{pidm:08d}" if pidm else "")
    expected_roster = "".join(f"{pidm:08d}, " for pidm in range(1, 400)) + "..."
    assert run(seats.section_rosters) == [(TERM, "BIOL 1010", 600, 1, expected_roster)]


def test_section_change_is_not_a_withdrawal_but_inflates_reported_credits(college, run):
    for pidm in (1, 2):
        college.register(pidm, "ART 1010 a", credit_hr=6, rsts_date=august_datetime(1))
        college.register(
            pidm, "ART 1010 a", rsts_code="DD", rsts_date=august_datetime(2)
        )
    college.register(1, "ART 1010 b", credit_hr=6, rsts_date=august_datetime(2))
    assert run(curriculum.course_withdrawal_rates) == [(TERM, "ART1010", 2, 1, 0.5)]
    assert run(audits.stale_credit_audit) == [
        (1, TERM, 12, 6, True),
        (2, TERM, 6, 0, False),
    ]


def test_placeholder_student_links_only_classmates_with_three_shared_sections(
    college, run
):
    sections_by_pidm = {
        9: range(40),
        8: range(100, 140),
        1: [0, 1, 2],
        2: [3, 4, 5],
        3: [0, 1, 50],
    }
    for pidm, sections in sections_by_pidm.items():
        for section in sections:
            college.register(pidm, f"ART {section}")
    assert run(peers.classmate_groups) == [(TERM, pidm, 1, 3) for pidm in (1, 2, 9)]


def test_identity_clusters_link_shared_ids_transitively_and_ignore_blanks(college, run):
    ids_by_pidm = {5: ["a"], 4: ["a", "b"], 3: ["b", ""], 2: ["", None], 1: [None, "A"]}
    for pidm, student_ids in ids_by_pidm.items():
        for student_id in student_ids:
            college.detail(pidm, "spriden", id=student_id)
    expected_clusters = [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3)]
    assert run(identity.identity_clusters) == expected_clusters


def test_current_identity_breaks_ties_by_last_name_before_first_name(college, run):
    names = [(None, "A", "A"), ("1", "A", None), ("1", "A", "C"), ("1", "B", "B")]
    for student_id, first_name, last_name in names:
        college.detail(
            1, "spriden", id=student_id, first_name=first_name, last_name=last_name
        )
    assert run(people.current_identity) == [(1, "1", "B", "B")]


def test_delimited_race_code_maps_to_two_or_more_races(college, run):
    for pidm, code in [(1, "W|A"), (2, "W"), (2, ""), (2, None)]:
        college.detail(pidm, "gorprac", race_cde=code)
    assert run(people.race_from_codes) == [(1, "Two or more races"), (2, "White")]


def test_math_placement_includes_scores_through_term_start_date(college, run):
    college.register(1, "MATH 1050")
    college.register(1, "MATH 1010")
    for score, test_date in [
        (35, "2021-08-22"),
        (49, "2021-08-23"),
        (70, "2021-08-24"),
        (90, None),
    ]:
        college.add(
            "sortest", pidm=1, test_code="ALEKSN", score=score, test_date=test_date
        )
    assert run(admissions.math_placement_by_score) == [(40, "1010", 1, 1.0)]


def test_course_lists_exclude_false_match_on_first_year_course_code(college, run):
    college.section("BUS unnumbered", course_number=None)
    for course in ("BUS1 050", "BUS unnumbered", "BUS 2010"):
        college.register(1, course)
    assert run(schedules.current_course_lists) == [
        (1, TERM, None, None, None, "BUS2010, BUS")
    ]


def test_first_names_match_within_one_edit_and_matches_are_not_transitive(college, run):
    for pidm, name in enumerate(["Ana", " ANA", "Anna", "Annas", "Naa", "Ána"]):
        college.detail(pidm, "spriden", id=pidm, first_name=name, last_name="Example")
        college.add("student", student_id=pidm, birth_date="2003-02-28")
    expected_pairs = [(0, 1, 0), (0, 2, 1), (0, 5, 1), (1, 2, 1), (1, 5, 1), (2, 3, 1)]
    assert run(identity.duplicate_person_candidates) == expected_pairs


def test_common_name_yields_all_pairs_when_split_into_chunks(college, run, monkeypatch):
    monkeypatch.setattr(identity, "_PAIRS_PER_PART", 50)
    college.add("student", student_id="1", birth_date="1901-01-01")
    for pidm in range(30):
        college.detail(
            pidm, "spriden", id="1", first_name="AB"[pidm % 2], last_name="Example"
        )
    expected_pairs = [(a, b, (a + b) % 2) for a in range(30) for b in range(a + 1, 30)]
    assert run(identity.duplicate_person_candidates) == expected_pairs


def test_late_event_merges_sessions_across_year_boundary(college, run):
    college.register(1, rsts_date="2020-12-31 23:40")
    for time in ("00:40", "01:10:01", "00:10"):
        college.register(1, rsts_date=f"2021-01-01 {time}")
    assert run(activity.stream_registration_sessions, batches=4) == [
        (1, datetime(2020, 12, 31, 23, 40), datetime(2021, 1, 1, 0, 40), 3, 0),
        (1, datetime(2021, 1, 1, 1, 10, 1), datetime(2021, 1, 1, 1, 10, 1), 1, 0),
    ]


def test_late_arriving_add_does_not_overwrite_newer_drop(college, run):
    college.section("BIOL 1010", max_enrl=5)
    college.register(1, rsts_date=august_datetime(1))
    college.register(1, rsts_code="DD", rsts_date=august_datetime(3))
    college.register(1, rsts_date=august_datetime(2))
    assert run(stream_section_seats) == [(TERM, "BIOL 1010", 0, 0, 5)]


def test_drop_alert_clears_when_student_returns_to_full_time(college, run):
    for status, day in (("RE", 1), ("DD", 2)):
        for pidm in (1, 2):
            college.register(
                pidm, credit_hr=12, rsts_code=status, rsts_date=august_datetime(day)
            )
    college.register(1, "ART 1010", credit_hr=12, rsts_date=august_datetime(3))
    college.register(2, "ART 1010", credit_hr=11, rsts_date=august_datetime(3))
    assert run(alerts.stream_full_time_drops) == [(2, TERM, 12, 11, august_datetime(2))]


def test_waitlist_is_empty_when_waitlist_status_counts_as_enrolled(college, run):
    for code in college.tables["code_values"]:
        code["incl_sect_enrl"] = "Y"
    college.register(1, rsts_code="WL")
    assert run(stream_section_seats) == [(TERM, "BIOL 1010", 1, 0, None)]
    assert run(schedules.waitlisted_courses) == []


def test_overlapping_holds_of_same_type_raise_one_alert(college, run):
    college.hold(1, august_datetime(1), august_datetime(5))
    college.hold(1, august_datetime(3), august_datetime(9))
    for event_time in (
        august_datetime(5),
        august_datetime(5, microsecond=1),
        august_datetime(9, microsecond=1),
        august_datetime(5),
    ):
        college.register(1, rsts_date=event_time)
    assert [alert[3:] for alert in run(alerts.stream_hold_violations, batches=2)] == [
        (august_datetime(5), 1, august_datetime(1)),
        (august_datetime(5, microsecond=1), 1, august_datetime(3)),
    ]

"""Hand-computed test cases for the freshmen report. Each student ID names the rule it tests."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from rollbook.plans.freshmen import (
    REPORT_COLUMNS,
    freshmen_report,
    freshmen_report_corrected,
)
from rollbook.settings import FreshmenSettings
from tests.college import TERM, College

AP_BIOLOGY_COMMENT = "AP Credit Biology test score - 4"
AP_HISTORY_COMMENT = "AP Credit History test score - 3"


def build_college() -> College:
    college = College()
    pidms = count(1)

    def add_freshman(name, *courses, **registration):
        pidm = next(pidms)
        college.detail(pidm, "spriden", id=name)
        college.record(pidm)
        for course in courses or ["BIOL 1010"]:
            college.register(pidm, course, **registration)
        return pidm

    pidm = add_freshman("two comments", "ENGL 1010", "MATH 1050")
    college.detail(pidm, "shrtmcm", comment=AP_BIOLOGY_COMMENT)
    college.detail(pidm, "shrtmcm", comment=AP_HISTORY_COMMENT)

    pidm = add_freshman("appeal")
    college.detail(pidm, "shrtmcm", comment=AP_BIOLOGY_COMMENT)
    college.detail(pidm, "shrtmcm", comment="APPEAL")

    pidm = add_freshman("aid and blocks")
    for block in ("B2", "B1"):
        college.add(
            "rpratrm", pidm=pidm, term_code=TERM, fund_code="FPELL", offer_amt=1
        )
        college.detail(pidm, "sfrblpa", term_code=TERM, blck_code=block)

    pidm = add_freshman("no real grant")
    college.add("rpratrm", pidm=pidm, term_code=TERM, fund_code="FPELL", offer_amt=0)
    college.add(
        "rpratrm", pidm=pidm, term_code="202220", fund_code="FPELL", offer_amt=1
    )

    pidm = add_freshman("waiting")
    college.register(pidm, "MATH 1050", rsts_code="WL")
    college.register(pidm, "HIST 1700", rsts_code="WL")

    college.section("GEO 1010", ssts_code="C")
    add_freshman("cancelled section", "GEO 1010")
    add_freshman(
        "four lists",
        "HIST 1010",
        "BUS 1050",
        "BUS 2010",
        "SSC 1020",
        "ART 1001",
        "MATH 0990",
    )
    add_freshman("just short", credit_hr="11.5")
    add_freshman("just enough", credit_hr=12)
    add_freshman("unknown credits", credit_hr=None)

    pidm = add_freshman("earlier courses")
    for course in ("MATH 1010", "ART 2010", "SSC 1001", "HIST 1010", "BIOL 1010"):
        college.register(pidm, course, "202040")
    college.register(pidm, "MATH 1010", "202120")
    college.register(pidm, "ENGL 2010", "202220")

    pidm = add_freshman("placeholder")
    for course in ["HIST 1010", "ENGL 1010"] * 500:
        college.register(pidm, course, "202040")

    college.hold(add_freshman("open-ended hold"), "2021-01-01", None)
    college.hold(add_freshman("hold ends now"), "2021-01-01", "2021-08-23 08:00:00")
    college.hold(
        add_freshman("hold ended at midnight"), "2021-01-01", "2021-08-23 00:00:00"
    )

    for codes in ("W", "W H", "W W", "Z"):
        pidm = add_freshman(f"race {codes}")
        for code in codes.split():
            college.detail(pidm, "gorprac", race_cde=code)

    pidm = add_freshman("scores")
    for test_code, score in [
        ("A02", 9),
        ("A02N", 25),
        ("A02", None),
        ("A05", 22),
        ("a05", 36),
    ]:
        college.add("sortest", pidm=pidm, test_code=test_code, score=score)
    college.detail(
        pidm, "sorhsch", sbgi_code="1", gpa="3.445", graduation_date="2019-05-30"
    )
    college.detail(pidm, "sorhsch", sbgi_code="2", graduation_date="2021-05-30")
    college.detail(pidm, "sorhsch", sbgi_code="3", gpa="3.90")

    pidm = add_freshman("equivalency")
    college.add("sortest", pidm=pidm, test_code="A05", score=20)
    college.detail(pidm, "sorhsch", sbgi_code="459995", gpa="3.00")

    pidm = add_freshman("late evening")
    college.add(
        "sfbetrm", pidm=pidm, term_code=TERM, initial_reg_date="2021-04-05 23:59:59"
    )

    first_generation = {"table_name": "SPBPERS", "attribute_name": "FIRST_GEN_STUDENT"}
    for seq in (1, 2):
        pidm = add_freshman(f"attribute {seq}")
        college.detail(
            pidm, "student_attribute", **first_generation, seq=seq, attribute_value="Y"
        )

    add_freshman("excluded campus", camp_code="XXX")
    add_freshman("no campus", camp_code=None)
    add_freshman("only waiting", rsts_code="WL")
    add_freshman("enrolled later", term="202220")
    return college


def group_rows_by_name(report_df) -> dict[str, list[dict]]:
    rows = defaultdict(list)
    for row in report_df.toArrow().to_pylist():
        rows[row["student_id"]].append(row)
    return dict(rows)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return build_college().write(tmp_path_factory.mktemp("college"))


@pytest.fixture(scope="module")
def report(spark, source):
    return group_rows_by_name(freshmen_report(spark, source))


@pytest.fixture(scope="module")
def corrected(spark, source):
    return group_rows_by_name(freshmen_report_corrected(spark, source))


EXPECTED_IN_BOTH_EDITIONS = {
    "no real grant": {
        "pell_award": "N",
        "race_desc": "Unknown",
        "registration_holds": None,
    },
    "waiting": {
        "waitlisted": "HIST1700",
        "math_registered": None,
        "term_registered_credits": 3,
    },
    "cancelled section": {"term_registered_credits": 3, "oth_registered": None},
    "four lists": {
        "engl_registered": None,
        "math_registered": "MATH0990",
        "fye_registered": "ART1001, SSC1020, BUS1050",
        "oth_registered": "BUS2010, HIST1010",
    },
    "just short": {"ft_pt_ind": "PT"},
    "just enough": {"ft_pt_ind": "FT"},
    "unknown credits": {"ft_pt_ind": "PT", "term_registered_credits": None},
    "earlier courses": {
        "engl_prior": None,
        "math_prior": "MATH1010, MATH1010",
        "oth_prior": "SSC1001, BIOL1010, HIST1010, ART2010",
    },
    "placeholder": {
        "engl_prior": ", ".join(["ENGL1010"] * 500),
        "oth_prior": "HIST1010, " * 399 + "...",
    },
    "open-ended hold": {"registration_holds": None, "graduation_holds": None},
    "hold ended at midnight": {"registration_holds": None},
    "hold ends now": {
        "registration_holds": "Y",
        "graduation_holds": "N",
        "hold_description": "Balance",
    },
    "race W": {"race_desc": "White"},
    "race W H": {"race_desc": "Hispanic"},
    "race W W": {"race_desc": "Two or more races"},
    "race Z": {"race_desc": None},
    "scores": {
        "act_math": 25,
        "act_score": 22,
        "hs_gpa": "3.445",
        "index_score": Decimal("56.5"),
    },
    "equivalency": {"hs_gpa": "GED", "index_score": None},
    "late evening": {"initial_reg_date": date(2021, 4, 5)},
    "attribute 1": {"first_gen": "Y"},
    "attribute 2": {"first_gen": None},
}


def select_sorted(rows: list[dict], *columns: str) -> list[tuple]:
    return sorted(tuple(row[column] for column in columns) for row in rows)


@pytest.mark.parametrize("name", EXPECTED_IN_BOTH_EDITIONS)
def test_both_editions_match_expected_values(report, corrected, name):
    expected = EXPECTED_IN_BOTH_EDITIONS[name]
    assert select_sorted(report[name], *expected) == [tuple(expected.values())]
    assert select_sorted(corrected[name], *expected) == [tuple(expected.values())]


@pytest.mark.parametrize(
    "name", ["excluded campus", "no campus", "only waiting", "enrolled later"]
)
def test_excludes_students_without_qualifying_registration(report, name):
    assert name not in report


def test_comment_course_join_fans_out_unless_corrected(report, corrected):
    columns = ("term_registered_credits", "ft_pt_ind", "engl_registered", "ap_courses")
    assert select_sorted(report["two comments"], *columns) == [
        (12, "FT", "ENGL1010, ENGL1010", "Biology 4, Biology 4, History 3, History 3")
    ]
    assert select_sorted(corrected["two comments"], *columns) == [
        (6, "PT", "ENGL1010", "Biology 4, History 3")
    ]


def test_comment_without_ap_result_still_inflates_credits(report):
    assert select_sorted(report["appeal"], "term_registered_credits", "ap_courses") == [
        (6, "Biology 4")
    ]


def test_aid_offers_and_blocks_duplicate_rows_unless_corrected(report, corrected):
    columns = ("pell_award", "block_code")
    assert (
        select_sorted(report["aid and blocks"], *columns)
        == [("Y", "B1")] * 2 + [("Y", "B2")] * 2
    )
    assert select_sorted(corrected["aid and blocks"], *columns) == [("Y", "B1, B2")]


def test_columns_are_in_expected_order(report, corrected):
    assert len(REPORT_COLUMNS) == 34
    assert list(report["appeal"][0]) == REPORT_COLUMNS
    assert list(corrected["appeal"][0]) == ["pidm", *REPORT_COLUMNS]


@pytest.mark.parametrize("term", ["201140", "202240", ""])
def test_rejects_term_outside_year_range(term):
    with pytest.raises(ValueError, match="outside the years"):
        FreshmenSettings(term=term)

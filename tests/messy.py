"""Generate a small college dataset with as many edge cases as the table constraints allow.

All names, IDs and comments are synthetic, and much of the text is deliberately malformed.
Values are drawn from small pools to produce many ties, duplicates, nulls and boundary values. Keys
are skewed: one person and one section each account for about a third of the registrations.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

from rollbook import rules
from rollbook.sources.schemas import TABLES

_FALL_TERMS = ["201540", "201840", "201940", "202040", "202140", "202240"]
_OTHER_TERMS = ["201140", "201220", "201530", "202020", "202120", "202130", "202220"]
_MALFORMED_TERMS = [
    "",
    "2021",
    "20214",
    "202140 ",
    "202040\n",
    "2019/40",
    "abcd40",
    "0040",
    "20=%",
]
_CRNS = [
    "10000",
    "10001",
    "10002",
    "10003",
    "10004",
    "10005",
    "10006",
    "010006",
    "",
    'a,"b',
]
_CRNS += [str(20000 + n) for n in range(14)]
_SUBJECTS = [
    "ENGL",
    "ENGL",
    "MATH",
    "MATH",
    "Math",
    "SSC",
    "BUS",
    "BUS1",
    "ART",
    "BIOL",
    "ÉCO",
    "",
]
_COURSE_NUMBERS = ["0990", "1000", "1001", "1010", "1050", "050", "1215L", ""]
_COLLEGES = [*rules.COLLEGE_CODE_MERGERS, "SC", "BU", "ns", "?", ""]
_GPAS = [
    "3.445",
    " 3.20 ",
    "3.2",
    "3,45",
    "92.5",
    "100",
    "099.99",
    ".95",
    "4.",
    ".",
    "",
    "N/A",
]
_GPAS += ["1e1", "-3", "3.5\n", "\t3.5", "٣", "GED", "3.44499999999999999"]
_COMMENTS = [
    "AP Exam - Civics test score - 4",
    "AP Exam - Civics test score - 5",
    "AP Exam - Art  test score - 6",
    "AP 🎓🎓 x - Mü\nsic test score - 3",
    "AP Exam - Latin test score - 2\n",
    "AP Exam -  test score - 1",
    "AP Exam -  test score - test score -",
    "APPEAL",
    'APPEAL, "granted" ' + "é" * 300,
    "ap note",
    "",
]
_FIRST_NAMES = ["Ana", "ANA ", "Anna", "Ána", "An", "Naa", "A🎓a", "A", "B", " ", ""]
# Local times at and around the report's as-of time, a census cutoff and both DST transitions.
_TIMESTAMPS = [
    "2021-08-23 08:00",
    "2021-09-07",
    "2021-03-14 01:45",
    "2021-11-07 00:50",
    "2020-08-24",
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 30, 60, 91, 480, 1440, -1440, -43200)
]
_TIME_OFFSETS += [timedelta(microseconds=micros) for micros in (1, -1, 1_800_000_001)]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pidms = [-5, 0, 2**40, *range(1, 58)]
    terms = _FALL_TERMS * 3 + ["202140"] * 6 + _OTHER_TERMS + _MALFORMED_TERMS
    ids = [f"{n:04d}" for n in range(70)] + ["", "7 "]

    def pick_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def pick_skewed(values):
        return values[0] if rng.random() < 0.33 else rng.choice(values)

    def pick_timestamp():
        return pick_or_null(
            datetime.fromisoformat(rng.choice(_TIMESTAMPS)) + rng.choice(_TIME_OFFSETS)
        )

    def pick_date():
        return pick_or_null(
            "2021-08-23", "2021-08-24", "2020-08-24", "2019-05-30", "1901-01-01"
        )

    def pick_gpa():
        random_gpa = rng.randrange(400) / 100
        return pick_or_null(
            "4.000", "3.450", "3.449", "2.000", "0.000", "99.999", random_gpa
        )

    def generate_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def sample_pairs(left, right, fraction):
        pairs = product(left, sorted(set(right)))
        return [pair for pair in pairs if rng.random() < fraction]

    def make_registration():
        return {
            "pidm": pick_skewed(pidms),
            "term_code": rng.choice(terms),
            "crn": pick_skewed(_CRNS[: rng.choice([6, len(_CRNS)])]),
            "credit_hr": pick_or_null(3, 3, 4, 6, "0.500", 0, -3, "11.999"),
            "rsts_code": pick_or_null(
                "RE", "RE", "RE", "RE", "RW", "RW", "WL", "WL", "DD", "PN", "Q9", ""
            ),
            "camp_code": pick_or_null(
                *["A01"] * 6, "XXX", "xxx", "", " ", 'a\r\n"b",\\', "\\N", "null"
            ),
            "levl_code": pick_or_null(*["UG"] * 20, "GR", "ug", "UG "),
            "rsts_date": pick_timestamp(),
            "activity_date": pick_timestamp(),
        }

    def make_person_detail():
        # Populate every column to catch jobs that forget to filter on source_table.
        return {
            "pidm": rng.choice(pidms[:-4]),
            "source_table": rng.choice(
                "spriden spbpers gorprac sorhsch sorhsch shrlgpa shrtmcm shrtmcm sfrblpa "
                "student_attribute other".split()
            ),
            "spriden_id": pick_or_null(*ids, *range(100, 160)),
            "spriden_first_name": pick_or_null(*_FIRST_NAMES),
            "spriden_last_name": pick_or_null("Ölmez", "ÖLMEZ ", "ölmez", "Olmez", " "),
            "spriden_change_ind": pick_or_null(None, None, None, None, "N", "I", ""),
            "spbpers_citz_code": pick_or_null(*["1"] * 8, "2", "2 "),
            "spbpers_ethn_cde": pick_or_null(*["1"] * 8, "2"),
            "gorprac_race_cde": pick_or_null(
                "W", "W", "A", "Z", "NH", "h", "W|A", "", ""
            ),
            "sorhsch_sbgi_code": pick_or_null(
                *rules.GED_SCHOOLS, "", *range(450001, 450015)
            ),
            "sorhsch_gpa": pick_or_null(*_GPAS),
            "sorhsch_graduation_date": pick_or_null(
                "2021-05-30", "2021-05-30", "1969-05-30"
            ),
            "shrlgpa_gpa_type_ind": pick_or_null("I", "I", "T", "i"),
            "shrlgpa_hours_earned": pick_or_null(None, 3, -3, "12.125"),
            "shrtmcm_comment": pick_or_null(*_COMMENTS),
            "sfrblpa_term_code": pick_or_null("202140", "202140", "202040", ""),
            "sfrblpa_blck_code": pick_or_null("B1", "B2", "b1", ""),
            "table_name": pick_or_null("SPBPERS", "SPBPERS", "SPBPERS", "spbpers"),
            "attribute_name": pick_or_null(
                "FIRST_GEN_STUDENT", "FIRST_GEN_STUDENT", "VETERAN"
            ),
            "seq": pick_or_null(1, 1, 1, 2),
            "attribute_value": pick_or_null("Y", "N", "y", ""),
        }

    def make_enrollment():
        defaults = {
            f.name: pick_or_null("a", "b", "") for f in TABLES["student_term_level"]
        }
        return defaults | {
            "student_id": pick_skewed([*ids, "stranger"]),
            "term_id": rng.choice([*terms, "201640", "201740"]),
            "level_id": pick_or_null("UG", "UG", "UG", "GR", ""),
            "institutional_cumulative_gpa": pick_gpa(),
            "transfer_cumulative_gpa": pick_gpa(),
            "is_athlete": pick_or_null(True, False),
            "student_time_code": pick_or_null("F", "P", "f"),
            "transfer_earned_credits": pick_or_null(None, 0, 30),
            "institutional_cumulative_credits_earned": pick_or_null(*range(0, 120, 7)),
            "primary_major_college_id": pick_or_null(*_COLLEGES),
            "primary_major_college_desc": pick_or_null(
                *rules.COLLEGE_NAME_MERGERS, "nursing ", "Business"
            ),
            "primary_major_campus_id": pick_or_null(*["A01"] * 6, "XXX", "xxx", ""),
            "secondary_major_college_id": pick_or_null(*_COLLEGES),
            "secondary_major_college_desc": pick_or_null(
                *rules.COLLEGE_NAME_MERGERS, "Business"
            ),
            "is_registered": pick_or_null(True, True, True, True, False),
        }

    def make_student(student_id):
        flags = {
            f.name: pick_or_null(True, *[False] * 4)
            for f in TABLES["student"]
            if f.type == "boolean"
        }
        return flags | {
            "student_id": student_id,
            "sis_system_id": pick_or_null(*ids[:40], ""),
            "birth_date": pick_or_null("1901-01-01", "1901-01-01", "2003-02-28"),
            "gender_code": pick_or_null("F", "F", "M", "M", ""),
            "us_citizenship_code": pick_or_null(*["1"] * 6, "2", "2 "),
            "first_admit_state_code": pick_or_null("AA", ""),
            "latest_high_school_gpa": pick_gpa(),
        }

    def make_code_row(source_table, value, **overrides):
        flags = ("incl_sect_enrl", "reg_hold_ind", "grad_hold_ind", "curr_ind")
        random_flags = {flag: pick_or_null("Y", "Y", "N", "y") for flag in flags}
        description = {
            "description": pick_or_null(f"{source_table} {value}", "Same, text", "")
        }
        return {
            "source_table": source_table,
            "code": value,
            **random_flags,
            **description,
            **overrides,
        }

    def pick_start_date(term):
        if term == "202140":
            return date(2021, 8, 23)
        return pick_or_null(date(2021, 8, 23), date(2020, 8, 24), date(2021, 2, 27))

    test_codes = [
        *rules.PLACEMENT_TESTS.values(),
        *rules.TEST_CODE_ALIASES,
        "a05",
        "A03",
    ]
    hold_types = ["H1", "H2", "H3", "H4", "H5", "H6", ""]
    calendar_terms = sorted(set(terms))[:-1]
    statuses = {"RE": "Y", "RW": "Y", "WL": "N", "DD": "N", "PN": None, "": "y"}
    lookup_codes = {
        "stvhldd": hold_types[1:],
        "stvterm": _FALL_TERMS[1:] + _MALFORMED_TERMS,
        "stvlevl": ["UG"],
        "stvcoll": ["SC", "ED", "NS", "BU", ""],
        "stvresd": ["R", "RE"],
        "smrprle": ["P1", "P2", "P3"],
        "gorrace": ["W", "A", "h", "W|A", ""],
    }
    return {
        "sfrstcr": generate_with_duplicates(5000, make_registration),
        "ssbsect": [
            {
                "term_code": term,
                "crn": crn,
                "subject": pick_or_null(*_SUBJECTS),
                "course_number": pick_or_null(*_COURSE_NUMBERS),
                "ssts_code": pick_or_null(*["A"] * 9, "C", "a"),
                "max_enrl": pick_or_null(0, 1, 2, 5, 30, -1),
            }
            for crn, term in sample_pairs(_CRNS, terms, 0.92)
        ],
        "sgbstdn": [
            {
                "pidm": pidm,
                "effective_term": term,
                "stst_code": pick_or_null(*["AS"] * 8, "IS", "as"),
                "styp_code": pick_or_null("F", "F", "F", "F", "C", ""),
                "levl_code": pick_or_null("UG", "GR"),
                "coll_code": pick_or_null(*_COLLEGES),
                "program_code": pick_or_null("P1", "P2", "P3", "P4"),
                "resd_code": pick_or_null("R", "N"),
            }
            for pidm, term in sample_pairs(pidms[:-1], terms, 0.7)
        ],
        "sfbetrm": [
            {"pidm": pidm, "term_code": term, "initial_reg_date": pick_timestamp()}
            for pidm, term in sample_pairs(pidms, terms, 0.6)
        ],
        "sortest": generate_with_duplicates(
            700,
            lambda: {
                "pidm": pick_skewed(pidms),
                "test_code": pick_or_null(*test_codes),
                "score": pick_or_null(0, 9, 22, 25, 25, 36, 100, -41),
                "test_date": pick_date(),
            },
        ),
        "sprhold": generate_with_duplicates(
            900,
            lambda: {
                "pidm": pick_skewed(pidms),
                "hold_type": pick_or_null(*hold_types),
                "release_ind": pick_or_null("N", "N", "N", "N", "Y", "n"),
                "from_date": pick_or_null(
                    *[pick_timestamp()] * 30, "1965-01-01 08:00:00"
                ),
                "to_date": pick_or_null(
                    *[pick_timestamp()] * 60,
                    "2099-12-31 00:00:00",
                    "9999-12-31 23:59:59",
                ),
            },
        ),
        "rpratrm": generate_with_duplicates(
            500,
            lambda: {
                "pidm": rng.choice(pidms),
                "term_code": pick_or_null(*terms),
                "fund_code": pick_or_null(
                    "FPELL", "FPELL", "FPELL", "fpell", "LOAN", ""
                ),
                "offer_amt": pick_or_null(500, 500, "0.01", 0, -500, "999999999.99"),
            },
        ),
        "person_details": generate_with_duplicates(1100, make_person_detail),
        "student_term_level": generate_with_duplicates(900, make_enrollment),
        "student": [make_student(student_id) for student_id in ids[:3] + ids[6:]],
        "prospect_exam": generate_with_duplicates(
            220,
            lambda: {
                "sis_system_id": pick_or_null(*ids[:45], ""),
                "exam_code": pick_or_null("ACT", "ACT", "SATR", "act"),
                "highest_exam_score": pick_or_null(0, 1200, *range(15, 36)),
            },
        ),
        "code_values": [
            *(
                make_code_row("stvrsts", value, incl_sect_enrl=flag)
                for value, flag in statuses.items()
            ),
            *(
                make_code_row(name, value)
                for name, values in lookup_codes.items()
                for value in values
            ),
            *(
                make_code_row("term", term, term_start_date=pick_start_date(term))
                for term in calendar_terms
            ),
        ],
        "shrdgmr": generate_with_duplicates(
            80,
            lambda: {
                "pidm": pick_skewed(pidms),
                "program_code": pick_or_null("P1", "P2"),
                "award_term": pick_or_null(*terms),
                "levl_code": pick_or_null("UG", "UG", "UG", "GR", "ug"),
                "degs_code": pick_or_null("AW", "AW", "AW", "SO", "aw"),
            },
        ),
    }

"""Test data builder for small college datasets. All people and records are synthetic."""

from collections import defaultdict
from pathlib import Path

from tests.support import write_source

TERM = "202140"


class College:
    """Collects source rows, filling in defaults for values a test does not specify."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = defaultdict(list)
        for status, enrolled_flag in {"RE": "Y", "WL": "N", "DD": "N"}.items():
            self.code("stvrsts", status, incl_sect_enrl=enrolled_flag)
        self.code("stvhldd", "RG", description="Balance", reg_hold_ind="Y")
        self.code("stvhldd", "GR", description="Library", grad_hold_ind="Y")
        self.code("gorrace", "W", description="White")
        self.code("term", TERM, term_start_date="2021-08-23")

    def add(self, table: str, **row) -> None:
        self.tables[table].append(row)

    def code(self, source_table: str, code: str, **columns) -> None:
        self.add("code_values", source_table=source_table, code=code, **columns)

    def detail(self, pidm: int, source_table: str, **columns) -> None:
        prefix = "" if source_table == "student_attribute" else f"{source_table}_"
        prefixed_columns = {prefix + name: value for name, value in columns.items()}
        self.add(
            "person_details", pidm=pidm, source_table=source_table, **prefixed_columns
        )

    def record(self, pidm: int, term: str = TERM, **columns) -> None:
        defaults = {"stst_code": "AS", "styp_code": "F"}
        self.add("sgbstdn", pidm=pidm, effective_term=term, **defaults | columns)

    def section(self, course: str, term: str = TERM, **columns) -> None:
        """Add a section if missing, using ``course`` (``"<subject> <number>"``) as its crn."""
        if not any(
            (s["term_code"], s["crn"]) == (term, course) for s in self.tables["ssbsect"]
        ):
            subject, number = course.split()[:2]
            defaults = {"subject": subject, "course_number": number, "ssts_code": "A"}
            self.add("ssbsect", term_code=term, crn=course, **defaults | columns)

    def register(
        self, pidm: int, course: str = "BIOL 1010", term: str = TERM, **columns
    ) -> None:
        self.section(course, term)
        defaults = {
            "credit_hr": 3,
            "rsts_code": "RE",
            "camp_code": "A01",
            "levl_code": "UG",
        }
        self.add("sfrstcr", pidm=pidm, term_code=term, crn=course, **defaults | columns)

    def freshman(self, pidm: int, term: str = TERM, **registration) -> None:
        """Add a student to the term's freshman cohort, registered for one course."""
        self.record(pidm, term)
        self.register(pidm, term=term, **registration)

    def enroll(self, student_id: str, term_id: str = "201940", **columns) -> None:
        """Add a row to the warehouse enrollment table."""
        defaults = {
            "is_registered": True,
            "primary_major_campus_id": "A01",
            "level_id": "UG",
        }
        self.add(
            "student_term_level",
            student_id=student_id,
            term_id=term_id,
            **defaults | columns,
        )

    def hold(self, pidm: int, from_date, to_date, **columns) -> None:
        defaults = {"hold_type": "RG", "release_ind": "N"}
        self.add(
            "sprhold",
            pidm=pidm,
            from_date=from_date,
            to_date=to_date,
            **defaults | columns,
        )

    def write(self, output_dir: Path) -> str:
        return write_source(output_dir, **self.tables)

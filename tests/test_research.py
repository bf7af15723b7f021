"""Tests for the de-identified research extract. All students and the secret are synthetic."""

import hashlib
import hmac

from rollbook.plans.research import deidentified_enrollment_extract


def test_suppresses_quasi_identifiers_until_remaining_students_meet_min_group_size(
    college, run
):
    # Student ID -> ((state, birth year, gender), expected de-identified values).
    students = {
        "a": (("UT", 2000, "F"), ("UT", 2000, "Unspecified", "F", 0)),
        "b": (("UT", 2004, "F"), ("UT", 2000, "Unspecified", "F", 0)),
        "c": (("NV", 1995, "M"), (None, 1995, "Unspecified", "M", 1)),
        "d": ((None, 1999, "M"), (None, 1995, "Unspecified", "M", 1)),
        "e": (("AZ", 2001, "F"), (None, None, None, None, 4)),
        "f": (("UT", 1980, None), (None, None, "Unspecified", None, 2)),
    }
    for student_id, ((state, year, gender), _) in students.items():
        attributes = {"first_admit_state_code": state, "birth_date": f"{year}-12-31"}
        college.add("student", student_id=student_id, gender_code=gender, **attributes)
    expected = {
        student_id: attributes for student_id, (_, attributes) in students.items()
    }
    expected["not on file"] = expected["f"]
    enrolled_ids = [*expected, "e"]
    for student_id in enrolled_ids:
        college.enroll(student_id)

    hmac_key = hashlib.sha256(b"made up").digest()
    rows = run(deidentified_enrollment_extract, min_group=2, secret="made up")
    assert [(row[0], *row[8:]) for row in rows] == sorted(
        (
            hmac.digest(hmac_key, student_id.encode(), "sha256").hex(),
            *expected[student_id],
        )
        for student_id in enrolled_ids
    )

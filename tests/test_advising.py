"""Check that course recommendations are scored for a bounded number of students per task."""

import pytest

from rollbook.models import advising
from tests.support import sorted_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_partition_count_scales_with_students(
    spark, college, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(advising, "_STUDENTS_PER_TASK", 3)
    monkeypatch.setattr(advising, "_MAX_BROADCAST_MODEL_BYTES", broadcast_bytes)
    college.register(100, "A 1", "202020")
    college.register(100, "B 1", "202040")
    college.register(101, "C 1", "202040")
    for pidm in range(30):
        college.register(pidm, "A 1", "202120")
    actual_df = advising.course_recommendations(spark, college.write(tmp_path))
    assert actual_df.rdd.getNumPartitions() == 10
    expected_recs = [(1, "B1", 1 / 31 + 1e-9 / 2), (2, "C1", 1e-9 / 3)]
    assert sorted_rows(actual_df) == [
        (pidm, *rec) for pidm in range(30) for rec in expected_recs
    ]

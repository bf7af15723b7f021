"""Full-time drop detection uses one shuffle and splits only hot keys into slices."""

import re

from rollbook.operators.skew import Skew
from rollbook.sources.records import open_records
from rollbook.streaming.alerts import detect_full_time_drops
from rollbook.streaming.alerts_sql import STREAM_FULL_TIME_DROPS
from rollbook.students.registrations import PERSON_TERM_KEYS
from tests.support import assert_results_equal, run_sql


def test_all_steps_share_one_shuffle(spark, messy_source, capsys):
    records = open_records(spark, messy_source)
    detect_full_time_drops(records.registrations, records).explain()
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 1


def test_matches_reference_sql_with_hot_key(spark, college, tmp_path, at_scale):
    for minute in range(60):
        for pidm in (0, minute + 1):
            for second, status in enumerate(["RE", "DD"]):
                event_time = f"2021-08-01 09:{minute:02d}:{second:02d}"
                college.register(
                    pidm, credit_hr=12, rsts_code=status, rsts_date=event_time
                )
    source = college.write(tmp_path)
    records = open_records(spark, source)
    assert (
        len(Skew(records.registrations, PERSON_TERM_KEYS).hot_keys(PERSON_TERM_KEYS))
        == 1
    )
    actual_df = detect_full_time_drops(records.registrations, records)
    assert_results_equal(actual_df, run_sql(STREAM_FULL_TIME_DROPS, source))

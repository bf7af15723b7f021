"""Tests for the shuffle volume of point-in-interval joins."""

from datetime import datetime, timedelta

from rollbook.operators import intervals
from rollbook.operators.joins import lookup_join
from tests.support import create_dataframe, sorted_rows


def test_points_far_from_any_interval_are_not_shuffled(spark, at_scale, monkeypatch):
    shuffled_row_counts = []

    def lookup_join_spy(facts_df, *args):
        shuffled_row_counts.append(facts_df.count())
        return lookup_join(facts_df, *args)

    monkeypatch.setattr(intervals, "lookup_join", lookup_join_spy)
    days = [datetime(2021, 1, 1) + timedelta(n) for n in range(100)]
    points = [(key, day) for key in range(10) for day in days]
    points_df = create_dataframe(spark, points, "key bigint, at timestamp_ntz")
    intervals_df = create_dataframe(
        spark, [(3, *days[:2])], "key bigint, start timestamp_ntz, end timestamp_ntz"
    )
    joined_df = intervals.point_in_interval_join(
        points_df, intervals_df, ["key"], "at", "start", "end"
    )
    assert sorted_rows(joined_df.select("key", "at")) == [(3, days[0]), (3, days[1])]
    assert 0 < sum(shuffled_row_counts) < len(points) / 10

"""Edge-case tests for column expressions."""

from datetime import datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions import academics, lists, terms, times
from rollbook.policy import Policy
from tests.support import create_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def check(spark, expression, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def expected_truncated_list(items: list[str], max_bytes: int) -> str | None:
    items = sorted(item for item in items if item)
    candidates = [items] + [
        [*items[:n_items], "..."] for n_items in reversed(range(len(items)))
    ]
    texts = (", ".join(candidate) for candidate in candidates)
    return next(text for text in texts if len(text.encode()) <= max_bytes) or None


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(st.lists(st.text("a, é🎓", max_size=4), min_size=1), min_size=20),
    max_bytes=st.integers(3, 40),
)
@example(groups=[["aa", "bbb", "cccc", "d"], ["x"] * 6, ["x"] * 7, [""]], max_bytes=16)
@example(
    groups=[["aa", "bbb", "cccc", "d"], ["aa", "bbbb", "c", "d"], ["x" * 13]],
    max_bytes=12,
)
def test_truncated_list_keeps_as_many_whole_items_as_fit(spark, groups, max_bytes):
    rows = [(key, item) for key, items in enumerate(groups) for item in items]
    counts_df = (
        create_dataframe(spark, rows, "key int, item string")
        .groupBy("key", "item")
        .count()
    )
    truncated_df = counts_df.groupBy("key").agg(
        lists.format_truncated_list(lists.collect_runs("item", "count"), max_bytes)
    )
    expected = {
        key: expected_truncated_list(items, max_bytes)
        for key, items in enumerate(groups)
    }
    assert dict(truncated_df.collect()) == expected


def test_rejects_byte_limit_too_small_for_ellipsis(spark):
    with pytest.raises(ValueError):
        lists.format_truncated_list("runs", 2)


def test_parse_gpa_accepts_only_unsigned_decimals_below_100(spark):
    valid = {" 3.20 ": "3.2", ".95": "0.95", "4.": "4", "0099.9": "99.9", "0": "0"}
    invalid = [
        "100",
        ".",
        "",
        "3,45",
        "1e1",
        "-3",
        "+3",
        "3.5\n",
        "\t3",
        "٣",
        "1.2.3",
        "GED",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(spark, academics.parse_gpa("x"), expected)


def test_index_score_uses_exact_half_up_rounding(spark):
    cases = {"3.445": Decimal("56.5"), "3.444" + "9" * 60: Decimal("56.4"), "N/A": None}
    check(spark, academics.index_score(F.lit(22), "x"), cases)


def test_gpa_sorting_and_rounding_use_full_precision(spark):
    long_gpa = "3.445" + "0" * 21
    descending_gpas = [
        "92.5",
        "010",
        " 4. ",
        long_gpa + "2",
        long_gpa + "19",
        "3.4450",
        "3.44",
        ".95",
        "0",
    ]
    df = create_dataframe(
        spark, [(text,) for text in sorted(descending_gpas)], "x string"
    )
    assert [
        row.x for row in df.orderBy(academics.gpa_desc_sort_key("x")).collect()
    ] == descending_gpas
    rounding_cases = {long_gpa: Decimal("-6.6"), long_gpa + "1": Decimal("-6.5")}
    check(spark, academics.index_score(F.lit(-41), "x"), rounding_cases)


def test_college_merge_is_idempotent(spark):
    for merge, mapping in (
        (academics.merged_college_code, rules.COLLEGE_CODE_MERGERS),
        (academics.merged_college_name, rules.COLLEGE_NAME_MERGERS),
    ):
        merged_twice = merge(merge("x", Policy()), Policy())
        check(spark, merged_twice, {**mapping, "nursing ": "nursing ", None: None})


def test_parse_ap_result_strips_prefix_by_characters_not_bytes(spark):
    cases = {"AP 🎓🎓🎓🎓 - Art test score - 4": "Art 4", "APPEAL": "", None: None}
    check(spark, academics.parse_ap_result("x"), cases)


def test_in_years_matches_year_prefix_comparison(spark):
    codes = [
        "201140",
        "2012",
        "201",
        "201940",
        "2019zz",
        "201:",
        "201A40",
        "202",
        "202020",
        "",
    ]
    check(
        spark,
        terms.in_years("x", 2012, 2019),
        {c: "2012" <= c[:4] <= "2019" for c in codes},
    )


def test_term_arithmetic_returns_null_for_malformed_codes(spark):
    malformed = dict.fromkeys(
        ["", "2021", " 202140", "202140\n", "abcd40", "-20240", None]
    )
    check(
        spark,
        terms.add_years("x", 1),
        {"202140": "202240", "009920": "010020", **malformed},
    )
    indexes = {"201940": 4039, "202020": 4040, "202030": None, **malformed}
    check(spark, terms.main_term_index("x"), indexes)


def test_wall_clock_time_ignores_daylight_saving(spark):
    since_midnight = times.seconds_between(
        times.at_hour(times.truncate_to_day("x"), 0), "x"
    )
    cases = {datetime(2021, 3, 14, 3): 3 * 3600, datetime(2021, 11, 7, 3): 3 * 3600}
    check(spark, since_midnight, cases, "timestamp_ntz")


def test_timestamp_defaults_to_now_in_session_time_zone(spark):
    [now] = evaluate(spark, times.timestamp_or_now(), ["any"])
    local_now = datetime.now(ZoneInfo(spark.conf.get("spark.sql.session.timeZone")))
    assert abs(now - local_now.replace(tzinfo=None)) < timedelta(minutes=5)

"""Tests that stateful jobs produce the same rows after a restart as in an uninterrupted run."""

import shutil
from contextlib import contextmanager
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.plans import loads
from rollbook.plans.freshmen import freshmen_cohort_backfill
from rollbook.sources.records import Records, open_records
from rollbook.sources.stored import StoredTable
from rollbook.streaming import activity, alerts, runner, scores, seats
from tests.college import College
from tests.support import (
    assert_results_equal,
    create_dataframe,
    run_sql,
    session_settings,
    sorted_rows,
    source_table,
    get_reference_sql,
)

# (streaming job, source table, number of the second-batch write after which a crash is riskiest).
STREAMS = [
    (activity.stream_registration_activity, "sfrstcr", 2),
    (activity.stream_registration_sessions, "sfrstcr", 2),
    (seats.stream_section_seats, "sfrstcr", 3),
    (alerts.stream_full_time_drops, "sfrstcr", 3),
    (alerts.stream_hold_violations, "sfrstcr", 2),
    (scores.stream_best_scores, "sortest", 2),
]


@contextmanager
def stopped_after_write(number: int):
    """Inject a failure right after the n-th StoredTable write and assert that the job raises it."""
    original_replace = StoredTable.replace
    write_counter = count(1)

    def replace_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        if next(write_counter) == number:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "replace", replace_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def get_merged_periods(spark, store: str) -> list[str]:
    return [
        batch_id.partition(":")[0] for batch_id in StoredTable(spark, store).batches
    ]


@pytest.mark.parametrize(
    "job, table, write", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_resumes_and_ingests_new_files(
    spark, messy_source, tmp_path, job, table, write
):
    source = str(tmp_path / "source")
    store = str(tmp_path / "store")
    shutil.copytree(
        messy_source, source, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    input_dir = tmp_path / "source" / f"{table}.parquet"
    input_dir.mkdir()
    rows = pq.read_table(f"{messy_source}/{table}.parquet")
    chunk_size = rows.num_rows // 3
    pq.write_table(rows[:chunk_size], input_dir / "first.parquet")
    pq.write_table(rows[chunk_size : 2 * chunk_size], input_dir / "second.parquet")

    with stopped_after_write(write):
        job(spark, source, store, batches=2)
    # The last file contains out-of-order rows from all dates and duplicates of earlier rows.
    pq.write_table(rows[2 * chunk_size - 100 :], input_dir / "third.parquet")
    assert_results_equal(
        job(spark, source, store), run_sql(get_reference_sql(job), source)
    )


@pytest.mark.parametrize("is_file", [True, False])
def test_stream_ingests_appends_from_non_streamable_source(spark, tmp_path, is_file):
    college = College()
    store = str(tmp_path / "store")

    def run_stream() -> list[tuple]:
        source_dir = college.write(tmp_path / "source")
        pathless_records = Records(
            lambda table: spark.read.parquet(f"{source_dir}/{table}.parquet")
        )
        sessions_df = activity.stream_registration_sessions(
            spark, source_dir if is_file else pathless_records, store, batches=1
        )
        return sorted_rows(sessions_df.select("pidm", "n_actions"))

    college.register(1, rsts_date="2021-04-01 09:00")
    assert run_stream() == [(1, 1)]
    college.register(1, rsts_date="2021-04-01 09:00")
    college.register(2, rsts_date="2021-04-01 09:00")
    assert run_stream() == run_stream() == [(1, 2), (2, 1)]
    college.tables["sfrstcr"].pop()
    with pytest.raises(ValueError, match="changed or removed"):
        run_stream()


def test_batch_size_limit_overrides_requested_batch_count(spark, tmp_path):
    input_dir = tmp_path / "sortest.parquet"
    row_counts = []
    input_dir.mkdir()
    for pidm in range(3):
        pq.write_table(
            source_table("sortest", [{"pidm": pidm}]), input_dir / f"{pidm}.parquet"
        )
    records = open_records(spark, str(tmp_path))
    store = str(tmp_path / "store")
    with session_settings(spark, {runner.BATCH_BYTES_SETTING: "1"}):
        stream = runner.stream_table(records, "sortest", store, batches=1)
    runner.process_available_batches(
        stream, store, lambda _, df: row_counts.append(df.count())
    )
    assert row_counts == [1, 1, 1]


def test_backfill_resumes_without_reprocessing_completed_terms(
    spark, messy_source, tmp_path
):
    store = str(tmp_path)
    with stopped_after_write(1):
        freshmen_cohort_backfill(spark, messy_source, store, terms_per_batch=4)
    completed_partitions = StoredTable(spark, store).folders

    resumed_df = freshmen_cohort_backfill(spark, messy_source, store)
    assert_results_equal(
        resumed_df, run_sql(get_reference_sql(freshmen_cohort_backfill), messy_source)
    )
    assert len(completed_partitions) == 4
    assert completed_partitions.items() < StoredTable(spark, store).folders.items()


def test_upsert_resumes_from_first_uncommitted_batch(spark, messy_source, tmp_path):
    store = str(tmp_path)
    with stopped_after_write(2):
        loads.registration_upsert(spark, messy_source, store)
    assert get_merged_periods(spark, store) == ["2020"]

    resumed_df = loads.registration_upsert(spark, messy_source, store)
    assert_results_equal(
        resumed_df, run_sql(get_reference_sql(loads.registration_upsert), messy_source)
    )
    assert get_merged_periods(spark, store) == ["2020", "2021", "undated"]


def test_upsert_reprocesses_only_periods_with_new_rows(spark, tmp_path):
    college = College()
    store = str(tmp_path / "store")
    for pidm, activity_date in enumerate(["2020-05-01", "2021-05-01", None]):
        college.register(pidm, activity_date=activity_date)
    loads.registration_upsert(spark, college.write(tmp_path / "before"), store)

    college.register(1, rsts_code="DD", activity_date="2021-09-01")
    college.register(3)
    current_df = loads.registration_upsert(
        spark, college.write(tmp_path / "after"), store
    )
    statuses = sorted_rows(current_df.select("pidm", "rsts_code"))
    assert statuses == [(0, "RE"), (1, "DD"), (2, "RE"), (3, "RE")]
    assert get_merged_periods(spark, store) == [
        "2020",
        "2021",
        "undated",
        "2021",
        "undated",
    ]


def test_registration_merge_is_independent_of_batching_and_order(
    spark, messy_source, tmp_path
):
    changes_df = open_records(spark, messy_source).registrations
    bucket_col = F.pmod(F.hash(*changes_df.columns), F.lit(2))
    table = loads.current_registrations(spark, str(tmp_path))
    for batch_id, bucket in (("late", 1), ("early", 0), ("late again", 1)):
        loads.merge_registrations(
            table, batch_id, changes_df.filter(bucket_col == bucket)
        )
    assert_results_equal(
        table.read(),
        run_sql(get_reference_sql(loads.registration_upsert), messy_source),
    )


def test_backdated_record_closes_and_renumbers_stored_versions(spark, tmp_path):
    def create_records(*rows):
        null_columns = (
            "styp_code",
            "levl_code",
            "coll_code",
            "program_code",
            "resd_code",
        )
        df = create_dataframe(
            spark, rows, "pidm bigint, effective_term string, stst_code string"
        )
        return df.withColumns(
            {name: F.lit(None).cast("string") for name in null_columns}
        )

    table = loads.student_versions(spark, str(tmp_path))
    initial_df = create_records(
        (1, "201940", "AS"), (1, "202140", "AS"), (2, "202040", "AS")
    )
    loads.merge_student_records(table, "first", initial_df)
    for batch_id in ("second", "second again"):
        loads.merge_student_records(
            table, batch_id, create_records((1, "202020", "IS"), (1, "202140", None))
        )
        assert [row[:6] for row in sorted_rows(table.read())] == [
            (1, "201940", "202020", False, 1, "AS"),
            (1, "202020", "202140", False, 2, "IS"),
            (1, "202140", None, True, 3, None),
            (2, "202040", None, True, 1, "AS"),
        ]

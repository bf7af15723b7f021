"""Streaming job that maintains a table of best test scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.choices import first_by
from rollbook.scratch import new_scratch_path
from rollbook.sources.records import Source, open_records
from rollbook.sources.stored import KeyedTable
from rollbook.streaming.runner import upsert_available_batches, stream_table
from rollbook.students.scores import get_placement_attempts

_KEYS = ["pidm", "test_code"]
_BEST_SCORES_SCHEMA = (
    "pidm bigint, test_code string, best_score int, best_date date, n_test_days bigint"
)


def stream_best_scores(
    spark: SparkSession, source: Source, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain each person's best score per placement test and the date it was first achieved.

    The streaming state per person and test holds one attempt and the set of distinct test dates.
    """
    store = store or new_scratch_path(spark, "scores")
    records = open_records(spark, source)
    attempts = stream_table(records, "sortest", store, batches)
    score = F.col("score").cast("bigint")
    earliest_best_date = first_by(
        F.col("test_date"), [-score, "test_date"], score.isNotNull()
    )
    best_scores = (
        get_placement_attempts(attempts, records.policy)
        .groupBy(*_KEYS)
        .agg(
            F.max("score").alias("best_score"),
            earliest_best_date.alias("best_date"),
            F.size(F.collect_set("test_date")).cast("bigint").alias("n_test_days"),
        )
    )
    return upsert_available_batches(
        KeyedTable(spark, f"{store}/best", _BEST_SCORES_SCHEMA, _KEYS),
        best_scores,
        store,
    )

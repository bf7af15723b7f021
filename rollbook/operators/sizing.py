"""Size checks that operators use to choose between a standard plan and a skew-aware plan.

The checks use file sizes and table statistics. They only choose between equivalent plans, so they
never affect results.
"""

import math

from pyspark.sql import DataFrame

from rollbook.scratch import materialize

SMALL_INPUT_SETTING = "spark.rollbook.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 16 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the stored size of all inputs to ``df``. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether the input is below ``share`` times the small-input threshold.

    A single task can process such an input, so skew can be ignored.
    """
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return input_bytes(df) < int(threshold) * share


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the output size of ``df``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, share: float = 1.0) -> bool:
    """Whether ``rows`` is within a share of ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold * share


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df`` with a size estimate that is reliable enough for broadcast decisions.

    Spark's estimate ignores filters, so a DataFrame that appears too large is materialized to get
    its actual size. This is cheap compared with shuffling a fact table for the join.
    """
    return df if fits_broadcast(df) else materialize(df, "selection")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the shuffle partition count, increased if partitions would exceed ``partition_size``."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / partition_size))

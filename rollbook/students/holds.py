"""Holds that block registration or graduation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.choices import is_true, yes_no
from rollbook.functions.lists import distinct_list
from rollbook.sources.records import Records


def get_holds_with_type(records: Records) -> DataFrame:
    """Return holds of a known type, with the type's ``description`` and blocking flags."""
    hold_types = records.code_list("stvhldd").select(
        F.col("code").alias("hold_type"),
        "description",
        is_true(F.col("reg_hold_ind") == "Y").alias("blocks_registration"),
        is_true(F.col("grad_hold_ind") == "Y").alias("blocks_graduation"),
    )
    return records.holds.join(hold_types, "hold_type")


def get_blocking_holds(records: Records) -> DataFrame:
    """Return unreleased holds with a valid date range that block registration or graduation."""
    return get_holds_with_type(records).filter(
        (F.col("release_ind") == "N")
        & (F.col("from_date") <= F.col("to_date"))
        & (F.col("blocks_registration") | F.col("blocks_graduation"))
    )


def registration_holds(records: Records) -> DataFrame:
    """Return the blocking holds that prevent registration."""
    return get_blocking_holds(records).filter("blocks_registration")


def is_active_at(timestamp: Column) -> Column:
    """Return whether a hold covers ``timestamp``. Bounds are inclusive; null bounds never match."""
    return (F.col("from_date") <= timestamp) & (F.col("to_date") >= timestamp)


def summarize_holds(holds: DataFrame, keys: Sequence[str] = ("pidm",)) -> DataFrame:
    """Aggregate holds per key into blocking flags and distinct descriptions."""
    descriptions = F.collect_set(
        F.when(F.col("description") != "", F.col("description"))
    )
    return holds.groupBy(*keys).agg(
        yes_no(F.bool_or("blocks_registration")).alias("registration_holds"),
        yes_no(F.bool_or("blocks_graduation")).alias("graduation_holds"),
        F.size(descriptions).cast("bigint").alias("n_descriptions"),
        distinct_list("description").alias("hold_description"),
    )

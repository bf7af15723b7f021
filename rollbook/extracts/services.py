"""Extracts for the student service offices: holds, aid offers and schedule blocks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.choices import yes_no
from rollbook.functions.lists import distinct_list
from rollbook.functions.times import timestamp_or_now
from rollbook.operators.joins import as_of_join, fan_out_join
from rollbook.settings import TARGET_TERM, TARGET_TERM_OPENING
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import MONEY_TOTAL_TYPE
from rollbook.sources.sinks import write_report
from rollbook.students import aid, holds, people
from rollbook.students.registrations import PERSON_TERM_KEYS, enrolled_terms


def described_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Return holds of a known type, with the type's description and restrictions."""
    return holds.get_holds_with_type(open_records(spark, source))


def hold_history_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each person has ever had a blocking hold, including released holds."""
    return holds.summarize_holds(described_holds(spark, source))


def active_holds(
    spark: SparkSession, source: Source, at: datetime | None = TARGET_TERM_OPENING
) -> DataFrame:
    """Return holds whose date range includes local time ``at``, or now if it is ``None``.

    Hold type and release status are ignored.
    """
    return open_records(spark, source).holds.filter(
        holds.is_active_at(timestamp_or_now(at))
    )


def hold_timing(
    spark: SparkSession, source: Source, at: datetime | None = TARGET_TERM_OPENING
) -> DataFrame:
    """Flag whether each hold has started and ended by local time ``at`` (now if ``None``)."""
    as_of = timestamp_or_now(at)
    return open_records(spark, source).holds.withColumns(
        {
            "as_of": as_of,
            "has_begun": F.col("from_date") <= as_of,
            "has_ended": F.col("to_date") < as_of,
        }
    )


def funded_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return aid offers with a positive amount."""
    return open_records(spark, source).aid_offers.filter(aid.is_positive_offer())


def pell_offer_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the Pell offers to a Parquet directory and return the written rows."""
    records = open_records(spark, source)
    return write_report(
        records.aid_offers.filter(aid.is_pell_offer(records.policy)), output
    )


def aid_packages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total aid offered and the distinct fund codes per person and term."""
    grouped_offers = funded_offers(spark, source).groupBy(*PERSON_TERM_KEYS)
    total = F.sum("offer_amt").cast(MONEY_TOTAL_TYPE)
    return grouped_offers.agg(
        total.alias("offered"), distinct_list("fund_code").alias("funds")
    )


def aid_package_records(spark: SparkSession, source: Source) -> DataFrame:
    """Join each aid package to the student record effective as of its term, keeping all ties."""
    records = open_records(spark, source)
    packages_df = aid_packages(spark, records)
    return as_of_join(
        packages_df, records.history, ["pidm"], "term_code", "effective_term"
    )


def pell_award_flags(
    spark: SparkSession, source: Source, term: str = TARGET_TERM
) -> DataFrame:
    """Flag whether each student enrolled in a term was offered a Pell grant for that term."""
    records = open_records(spark, source)
    students_df = enrolled_terms(records).filter(F.col("term_code") == term)
    flagged_df = aid.with_pell_flag(students_df, records.aid_offers, records.policy)
    return flagged_df.select(
        *PERSON_TERM_KEYS, yes_no(F.col("has_pell")).alias("pell_award")
    )


def block_assignments(
    spark: SparkSession, source: Source, term: str = TARGET_TERM
) -> DataFrame:
    """Return one row per student and schedule block in a term, with a null block if unassigned."""
    records = open_records(spark, source)
    in_term = F.col("term_code") == term
    blocks_df = people.get_schedule_blocks(records.details).filter(in_term)
    return fan_out_join(
        enrolled_terms(records).filter(in_term), blocks_df, PERSON_TERM_KEYS
    )

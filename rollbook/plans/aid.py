"""Financial aid by person and term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.academics import credit_load_label
from rollbook.functions.choices import yes_no
from rollbook.functions.lists import distinct_list
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import MONEY_TOTAL_TYPE
from rollbook.students.aid import is_pell_offer, is_positive_offer
from rollbook.students.people import get_schedule_blocks
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    credit_loads,
    enrolled_rows,
)


def term_pell_and_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Return a Pell flag and schedule block list for each person and term with aid or a block."""
    records = open_records(spark, source)
    offers = records.aid_offers.select(
        *PERSON_TERM_KEYS, is_pell_offer(records.policy).alias("is_pell")
    )
    blocks = get_schedule_blocks(records.details).withColumn("is_block", F.lit(True))
    return (
        offers.unionByName(blocks, allowMissingColumns=True)
        .filter(F.col("term_code").isNotNull())
        .groupBy(*PERSON_TERM_KEYS)
        .agg(
            F.count_if("is_pell").alias("pell_rows"),
            yes_no(F.bool_or("is_pell")).alias("pell_award"),
            F.count_if("is_block").alias("block_rows"),
            distinct_list("block_code").alias("block_code"),
        )
    )


def aid_by_enrollment_status(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate aid offers by term, fund and credit load, including offers to people not enrolled."""
    records = open_records(spark, source)
    offer_totals = (
        records.aid_offers.filter(is_positive_offer() & F.col("term_code").isNotNull())
        .groupBy(*PERSON_TERM_KEYS, "fund_code")
        .agg(F.sum("offer_amt").alias("total"))
    )
    enrolled_status = credit_load_label("credits", records.policy)
    load_status = F.when(F.col("enrolled_rows").isNull(), "NONE").otherwise(
        enrolled_status
    )
    return (
        offer_totals.join(
            credit_loads(enrolled_rows(records)), PERSON_TERM_KEYS, "left"
        )
        .groupBy(
            F.col("term_code").alias("period"),
            "fund_code",
            load_status.alias("load_status"),
        )
        .agg(
            F.count("*").alias("recipients"),
            F.sum("total").cast(MONEY_TOTAL_TYPE).alias("offered"),
            F.max("total").cast(MONEY_TOTAL_TYPE).alias("largest_total"),
        )
    )

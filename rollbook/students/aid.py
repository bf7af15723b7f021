"""Financial aid offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import flag_matches
from rollbook.policy import Policy
from rollbook.students.registrations import PERSON_TERM_KEYS


def is_positive_offer() -> Column:
    """Return whether the offer amount is positive. Evaluated per row; corrections aren't netted."""
    return F.col("offer_amt") > 0


def is_pell_offer(policy: Policy) -> Column:
    """Return whether the offer is a positive amount from a Pell grant fund."""
    return F.col("fund_code").isin(*policy.pell_funds) & is_positive_offer()


def with_pell_flag(
    person_terms: DataFrame, offers: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``has_pell``: whether the person was offered a Pell grant for the term."""
    return flag_matches(
        person_terms, offers.filter(is_pell_offer(policy)), PERSON_TERM_KEYS, "has_pell"
    )

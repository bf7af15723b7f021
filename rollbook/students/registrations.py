"""Course registrations: enrollment status classification and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.choices import first_match, is_true
from rollbook.operators.ordered import first_row_per_group
from rollbook.policy import Policy
from rollbook.sources.records import Records
from rollbook.sources.schemas import CREDIT_TOTAL_TYPE

PERSON_TERM_KEYS = ["pidm", "term_code"]
SECTION_KEYS = ["term_code", "crn"]
REGISTRATION_KEYS = ["pidm", "term_code", "crn"]

# Deduplication keeps each registration's first row by these columns, descending with nulls last.
DEDUP_ORDER_COLUMNS = [
    "rsts_date",
    "activity_date",
    "rsts_code",
    "credit_hr",
    "camp_code",
    "levl_code",
]

ENROLLED, WAITING, NOT_ENROLLED = "Y", "WL", "N"


def in_scope(policy: Policy) -> Column:
    """Match rows at the reported level on a reported campus. A null campus is out of scope."""
    is_reported_campus = F.col("camp_code") != policy.excluded_campus
    return (F.col("levl_code") == policy.course_level) & is_reported_campus


def is_waitlisted() -> Column:
    """Return whether a row has the waitlisted status; never null."""
    return is_true(F.col("rsts_code") == rules.WAITLISTED)


def with_seat_flag(rows: DataFrame, records: Records, how: str = "left") -> DataFrame:
    """Add ``is_seated``: whether the status counts as enrolled. ``inner`` drops unknown codes."""
    status_lookup = records.code_list("stvrsts").select(
        F.col("code").alias("rsts_code"), "incl_sect_enrl"
    )
    is_seated = is_true(F.col("incl_sect_enrl") == "Y")
    return rows.join(status_lookup, "rsts_code", how).select(
        *rows.columns, is_seated.alias("is_seated")
    )


def classify_enrollment_status(rows: DataFrame, records: Records) -> DataFrame:
    """Return in-scope rows with a known status, adding ``enrl_status`` (``Y``, ``WL`` or ``N``)."""
    status = first_match(
        [(F.col("is_seated"), ENROLLED), (is_waitlisted(), WAITING)], NOT_ENROLLED
    )
    matched_rows = with_seat_flag(
        rows.filter(in_scope(records.policy)), records, "inner"
    )
    return matched_rows.select(*rows.columns, status.alias("enrl_status"))


def filter_enrolled(rows: DataFrame, records: Records) -> DataFrame:
    """Return the in-scope rows whose status counts as enrolled."""
    return with_seat_flag(
        rows.filter(in_scope(records.policy)), records, "inner"
    ).filter("is_seated")


def enrolled_rows(records: Records) -> DataFrame:
    """Return all enrolled rows, including duplicates and rows superseded by a later drop."""
    return filter_enrolled(records.registrations, records)


def enrolled_terms(records: Records) -> DataFrame:
    """Return the distinct person and term pairs that have an enrolled row."""
    return enrolled_rows(records).select(*PERSON_TERM_KEYS).distinct()


def total_credits(credits: Column | str = "credit_hr") -> Column:
    """Aggregate: the exact sum of credits, or null if there are no non-null values."""
    return F.sum(credits).cast(CREDIT_TOTAL_TYPE)


def credit_loads(rows: DataFrame) -> DataFrame:
    """Return the ``enrolled_rows`` count and total ``credits`` per person and term."""
    return rows.groupBy(*PERSON_TERM_KEYS).agg(
        F.count("*").alias("enrolled_rows"), total_credits().alias("credits")
    )


def deciding_rows(
    rows: DataFrame, keys: Sequence[str] = tuple(REGISTRATION_KEYS)
) -> DataFrame:
    """Deduplicate to the latest row per registration, regardless of input order."""
    return first_row_per_group(
        rows, keys, [F.desc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]
    )


def get_enrollment_outcomes(records: Records) -> DataFrame:
    """Summarize each registration that ever had an enrolled row, in a single pass.

    ``stays`` is true if the latest row is enrolled, in which case ``held`` is that row's credits.
    ``reported`` is the sum of credits over all of the registration's enrolled rows.
    """
    is_enrolled = is_true(in_scope(records.policy)) & F.col("is_seated")
    latest_row = F.max(F.struct(*DEDUP_ORDER_COLUMNS, is_enrolled.alias("stays")))
    return (
        with_seat_flag(records.registrations, records)
        .groupBy(*REGISTRATION_KEYS)
        .agg(
            F.bool_or(is_enrolled).alias("was_enrolled"),
            latest_row["stays"].alias("stays"),
            F.when(latest_row["stays"], latest_row["credit_hr"]).alias("held"),
            F.sum(F.when(is_enrolled, F.col("credit_hr"))).alias("reported"),
        )
        .filter("was_enrolled")
    )

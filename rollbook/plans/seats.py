"""Section seats, waitlists and rosters. Data may be skewed: one online section can hold most students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.choices import is_true, null_to_zero
from rollbook.functions.lists import collect_runs, format_truncated_list, empty_to_null
from rollbook.functions.times import seconds_between
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import (
    exact_quantiles,
    limit_items_by_bytes,
    add_row_number,
)
from rollbook.scratch import materialize
from rollbook.sources.records import Records, Source, open_records
from rollbook.students import courses, people
from rollbook.students.registrations import (
    REGISTRATION_KEYS,
    SECTION_KEYS,
    deciding_rows,
    enrolled_rows,
    is_waitlisted,
    with_seat_flag,
)

_COURSE_KEYS = ["term_code", "subject", "course_number"]


def course_seat_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare course capacity with seated and waitlisted counts, to decide where to add sections."""
    records = open_records(spark, source)
    sections = courses.get_sections_with_known_course(records)
    registrations = _get_seated_or_waitlisted(records)

    occupancy = registrations.groupBy(*SECTION_KEYS).agg(
        F.count_if("is_seated").alias("taken")
    )
    supply = (
        sections.join(occupancy, SECTION_KEYS, "left")
        .groupBy(*_COURSE_KEYS)
        .agg(
            F.count("*").alias("sections"),
            F.when(F.count("max_enrl") == F.count("*"), F.sum("max_enrl")).alias(
                "seats"
            ),
            F.count_if(null_to_zero("taken") >= F.col("max_enrl")).alias(
                "full_sections"
            ),
        )
    )
    demand = (
        courses.with_course_details(registrations, sections)
        .groupBy(*_COURSE_KEYS, "pidm")
        .agg(
            F.bool_or("is_seated").alias("sits"),
            F.bool_or(is_waitlisted()).alias("waits"),
        )
        .groupBy(*_COURSE_KEYS)
        .agg(
            F.count_if("sits").alias("seated"),
            F.count_if(F.col("waits") & ~F.col("sits")).alias("waiting"),
        )
    )
    return (
        supply.join(demand, _COURSE_KEYS, "left")
        .fillna(0, ["seated", "waiting"])
        .select(
            *_COURSE_KEYS, "sections", "seats", "seated", "waiting", "full_sections"
        )
    )


def waitlist_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each section's current waitlist and flag the students who fit in its remaining capacity."""
    records = open_records(spark, source)
    registrations = _get_seated_or_waitlisted(records)
    waitlisted = registrations.filter(is_waitlisted()).select(
        *SECTION_KEYS, "pidm", F.col("rsts_date").alias("waiting_since")
    )
    queue_order = [F.asc_nulls_last("waiting_since"), "pidm"]
    queues = add_row_number(waitlisted, SECTION_KEYS, queue_order, "queue_position")

    occupancy = registrations.groupBy(*SECTION_KEYS).agg(
        F.count_if("is_seated").alias("taken")
    )
    availability = (
        courses.get_active_sections(records)
        .join(occupancy, SECTION_KEYS)
        .select(
            *SECTION_KEYS,
            F.col("max_enrl").isNull().alias("unlimited"),
            (F.col("max_enrl") - F.col("taken")).alias("free_seats"),
        )
    )
    within_capacity = F.col("unlimited") | (
        F.col("queue_position") <= F.col("free_seats")
    )
    return lookup_join(
        queues, availability, SECTION_KEYS, skewed_like=waitlisted
    ).select(*queues.columns, is_true(within_capacity).alias("can_be_seated"))


def waitlist_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often and how fast waitlisted students get a seat, by term and subject."""
    records = open_records(spark, source)
    dated_rows = records.registrations.filter(F.col("rsts_date").isNotNull())
    waitlisted = dated_rows.filter(F.col("rsts_code") == rules.WAITLISTED)
    wait_starts = waitlisted.groupBy(*REGISTRATION_KEYS).agg(
        F.min("rsts_date").alias("since")
    )
    # Keep the waitlist rows too, so that students who never get a seat are still counted.
    status_events = with_seat_flag(dated_rows, records).filter(
        F.col("is_seated") | is_waitlisted()
    )
    ends_wait = F.col("is_seated") & (F.col("rsts_date") > F.col("since"))
    durations = (
        lookup_join(status_events, wait_starts, REGISTRATION_KEYS, "inner")
        .groupBy(*REGISTRATION_KEYS)
        .agg(
            F.min(F.when(ends_wait, seconds_between("since", "rsts_date"))).alias(
                "seconds"
            )
        )
    )
    by_subject = courses.with_course_details(
        durations, records.sections, "left", skewed_like=waitlisted
    )
    return exact_quantiles(
        by_subject, ["term_code", "subject"], "seconds", {"median": 0.5}
    ).select(
        "term_code",
        "subject",
        F.col("n_rows").alias("waits"),
        F.col("n_values").alias("seated"),
        (F.col("median") / 3600).alias("median_hours"),
    )


def section_rosters(
    spark: SparkSession, source: Source, max_bytes: int = rules.MAX_LIST_BYTES
) -> DataFrame:
    """Format each section's student IDs as one display string, truncated to ``max_bytes``."""
    records = open_records(spark, source)
    enrolled = enrolled_rows(records).select(*REGISTRATION_KEYS)
    ids = people.get_current_ids(records.details).withColumn(
        "student_id", empty_to_null("student_id")
    )
    members = lookup_join(enrolled.distinct(), ids, ["pidm"], skewed_like=enrolled)
    members = materialize(members, "members")
    counts = members.groupBy(*SECTION_KEYS).agg(
        F.count("*").alias("n_students"),
        F.count_if(F.col("student_id").isNull()).alias("n_unlisted"),
    )
    rosters = (
        limit_items_by_bytes(
            members.dropna(subset="student_id"), SECTION_KEYS, "student_id", max_bytes
        )
        .groupBy(*SECTION_KEYS)
        .agg(
            format_truncated_list(
                collect_runs("student_id", F.lit(1)), max_bytes
            ).alias("roster")
        )
    )
    return counts.join(rosters, SECTION_KEYS, "left")


def _get_seated_or_waitlisted(records: Records) -> DataFrame:
    """Return the currently seated or waitlisted registrations across all levels and campuses."""
    current = with_seat_flag(deciding_rows(records.registrations), records)
    seated_or_waitlisted = current.filter(F.col("is_seated") | is_waitlisted()).select(
        *REGISTRATION_KEYS, "rsts_code", "rsts_date", "is_seated"
    )
    return materialize(seated_or_waitlisted, "places")

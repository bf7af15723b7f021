"""Data quality: duplicate keys, referential integrity and registrar-to-warehouse reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.academics import is_full_time
from rollbook.functions.choices import first_match, null_to_zero
from rollbook.operators.joins import lookup_join
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import CREDIT_TOTAL_TYPE
from rollbook.students import people
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    REGISTRATION_KEYS,
    SECTION_KEYS,
    credit_loads,
    enrolled_rows,
    get_enrollment_outcomes,
)
from rollbook.students.warehouse import ethnicity, get_registered_rows

_KEY_COLUMNS = ("key_1", "key_2", "key_3")


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys that would cause join fan-out or inflate totals in reports.

    ``n_variants`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    records = open_records(spark, source)
    details = records.details
    unique_key_checks = {
        "sfrstcr": (records.registrations, REGISTRATION_KEYS),
        "student_term_level": (
            records.enrollments,
            ["student_id", "term_id", "level_id"],
        ),
        "prospect_exam": (records.exams, ["sis_system_id", "exam_code"]),
        "rpratrm": (records.aid_offers, [*PERSON_TERM_KEYS, "fund_code"]),
        "sgbstdn": (records.history, ["pidm", "effective_term"]),
        "sfbetrm": (records.term_headers, PERSON_TERM_KEYS),
        "ssbsect": (records.sections, SECTION_KEYS),
        "student": (records.students, ["student_id"]),
        "sfrblpa": (
            details.filter(people.is_from_source("sfrblpa")),
            ["pidm", "sfrblpa_term_code"],
        ),
        "spbpers": (details.filter(people.is_from_source("spbpers")), ["pidm"]),
        "spriden": (details.filter(people.is_current_name()), ["pidm"]),
    }
    findings = [
        _find_duplicate_keys(name, df, keys)
        for name, (df, keys) in unique_key_checks.items()
    ]
    return reduce(DataFrame.union, findings)


def source_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with an unmatched code or foreign key, which reports drop or leave blank."""
    records = open_records(spark, source)
    registrations = records.registrations
    history = records.history

    def get_codes(name: str) -> DataFrame:
        return records.code_list(name).select("code")

    foreign_key_checks = {
        "status": (registrations.select("rsts_code"), get_codes("stvrsts")),
        "section": (
            registrations.select(*SECTION_KEYS),
            records.sections.select(*SECTION_KEYS),
        ),
        "record": (registrations.select("pidm"), history.select("pidm").distinct()),
        "college": (history.select("coll_code"), get_codes("stvcoll")),
        "program": (history.select("program_code"), get_codes("smrprle")),
        "hold_type": (records.holds.select("hold_type"), get_codes("stvhldd")),
        "student": (
            records.enrollments.select("student_id"),
            records.students.select("student_id"),
        ),
        "calendar": (records.enrollments.select("term_id"), get_codes("term")),
        "prospect": (
            records.exams.select("sis_system_id"),
            records.students.select("sis_system_id").distinct(),
        ),
    }
    findings = [
        _count_orphans(name, child_df, parent_df)
        for name, (child_df, parent_df) in foreign_key_checks.items()
    ]
    return reduce(DataFrame.union, findings)


def warehouse_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find undergraduates whose enrollment or load differs between the registrar and warehouse."""
    records = open_records(spark, source)
    join_keys = ["student_id", "term_code"]
    has_full_load = is_full_time(F.sum("credits"), records.policy)
    registrar_df = (
        credit_loads(enrolled_rows(records))
        .join(people.get_current_ids(records.details), "pidm")
        .groupBy(*join_keys)
        .agg(F.when(has_full_load, "F").otherwise("P").alias("registrar_load"))
    )
    any_full_time = F.bool_or(F.col("student_time_code") == "F")
    warehouse_df = (
        get_registered_rows(records)
        .filter(F.col("level_id") == records.policy.course_level)
        .groupBy("student_id", F.col("term_id").alias("term_code"))
        .agg(F.when(any_full_time, "F").otherwise("P").alias("warehouse_load"))
    )
    finding = first_match(
        [
            (F.col("warehouse_load").isNull(), "registrar_only"),
            (F.col("registrar_load").isNull(), "warehouse_only"),
            (F.col("registrar_load") != F.col("warehouse_load"), "load_differs"),
        ]
    )
    comparison_df = registrar_df.join(warehouse_df, join_keys, "full").withColumn(
        "finding", finding
    )
    return comparison_df.filter(F.col("finding").isNotNull())


def stale_credit_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find terms in which a student's reported credits differ from the credits they still hold.

    Reports sum every enrolled row, including duplicates and rows superseded by a later drop.
    ``held_credits`` counts only the row that determines each registration's final status.
    """
    records = open_records(spark, source)
    reported_credits = F.sum("reported")
    held_credits = F.sum("held")
    is_wrongly_full_time = is_full_time(
        reported_credits, records.policy
    ) & ~is_full_time(held_credits, records.policy)
    return (
        get_enrollment_outcomes(records)
        .groupBy(*PERSON_TERM_KEYS)
        .agg(
            null_to_zero(reported_credits)
            .cast(CREDIT_TOTAL_TYPE)
            .alias("reported_credits"),
            null_to_zero(held_credits).cast(CREDIT_TOTAL_TYPE).alias("held_credits"),
            is_wrongly_full_time.alias("wrongly_full_time"),
        )
        .filter(F.col("reported_credits") != F.col("held_credits"))
    )


def race_rule_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate the two reports' race labels, to explain why their totals differ."""
    records = open_records(spark, source)
    current_id = F.when(people.is_current_name(), F.col("spriden_id")).alias(
        "student_id"
    )
    details = records.details.filter(
        people.is_from_source("spriden", "spbpers", "gorprac")
    )
    persons = (
        details.groupBy("pidm")
        .agg(
            F.min(current_id).alias("student_id"), people.aggregate_race().alias("race")
        )
        .transform(people.with_race_desc, records)
    )
    students = records.students.select("student_id", ethnicity().alias("ethnicity"))
    race_total = F.sum("n_persons").over(Window.partitionBy("race_desc"))
    return (
        lookup_join(
            persons, students, ["student_id"], "inner", details.select(current_id)
        )
        .groupBy("race_desc", "ethnicity")
        .agg(F.count("*").alias("n_persons"))
        .withColumn("share", F.col("n_persons") / race_total)
    )


def _find_duplicate_keys(source_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    padded_keys = [F.col(column) for column in keys] + [F.lit(None)] * (
        len(_KEY_COLUMNS) - len(keys)
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(source_name).alias("source_name"),
            *(
                value.cast("string").alias(column)
                for column, value in zip(_KEY_COLUMNS, padded_keys)
            ),
            "n_rows",
            "n_variants",
        )
    )


def _count_orphans(
    check_name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return one row of total, null and orphan counts for a foreign key.

    Rows are aggregated before the join, so each distinct key is looked up only once.
    """
    join_keys = child_df.columns
    lookup_df = parent_df.toDF(*join_keys).withColumn("found", F.lit(True))
    has_null_key = reduce(
        lambda a, b: a | b, (F.col(column).isNull() for column in join_keys)
    )
    is_orphan = ~has_null_key & F.col("found").isNull()
    return (
        child_df.groupBy(*join_keys)
        .count()
        .join(lookup_df, join_keys, "left")
        .agg(
            F.lit(check_name).alias("link"),
            null_to_zero(F.sum("count")).alias("n_rows"),
            null_to_zero(F.sum(F.when(has_null_key, F.col("count")))).alias(
                "null_rows"
            ),
            null_to_zero(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )

"""De-identified row-level extracts for researchers."""

import hashlib
import secrets
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.plans.enrollment import build_enrollment_report
from rollbook.scratch import materialize
from rollbook.settings import EnrollmentSettings
from rollbook.sources.records import Source, open_records
from rollbook.sources.sinks import write_report

# Attributes that could re-identify a student, in the order in which they are masked.
QUASI_IDENTIFIERS = [
    "first_admit_state_code",
    "birth_period",
    "ethnicity",
    "gender_code",
]

_PASSTHROUGH_COLUMNS = """
    term_id level_id student_type college_id1 student_time_code act_score
    institutional_cumulative_gpa
""".split()
_EPHEMERAL_SECRET = secrets.token_hex(32)


def deidentified_enrollment_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: EnrollmentSettings = EnrollmentSettings(),
    min_group: int = 10,
    secret: str | None = None,
) -> DataFrame:
    """Write the corrected enrollment rows with IDs pseudonymized and rare demographics masked.

    Quasi-identifiers are masked one at a time until at least ``min_group`` students at the same
    masking level share the remaining values. Extracts with the same ``secret`` can be joined on
    ``research_id``. If it is omitted, a random per-process secret is used. The key appears in
    Spark's logs, so keep those private.
    """
    rows = build_enrollment_report(
        open_records(spark, source), replace(settings, corrected=True)
    )
    rows = rows.withColumn(
        "birth_period", (F.floor(F.year("birth_date") / 5) * 5).cast("int")
    )
    research_id = pseudonymize(F.col("studentid"), secret or _EPHEMERAL_SECRET).alias(
        "research_id"
    )
    rows = rows.select(
        research_id, *_PASSTHROUGH_COLUMNS, F.struct(*QUASI_IDENTIFIERS).alias("traits")
    )
    rows = materialize(rows, "pseudonymous")

    mask_level = F.col("masked_traits")
    traits = F.col("traits")
    masked_cols = [
        F.when(mask_level <= n, traits[name]).alias(name)
        for n, name in enumerate(QUASI_IDENTIFIERS)
    ]
    with_levels = lookup_join(
        rows,
        materialize(_compute_masking_levels(rows, min_group), "masking"),
        ["traits"],
    )
    return write_report(
        with_levels.select(
            "research_id", *_PASSTHROUGH_COLUMNS, *masked_cols, mask_level
        ),
        output,
    )


def pseudonymize(identifier: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of ``identifier``, keyed with the SHA-256 of ``secret``."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, identifier.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def _compute_masking_levels(rows: DataFrame, min_group: int) -> DataFrame:
    """Compute ``masked_traits``, the number of quasi-identifiers to mask, per ``traits`` value."""
    # The windows stay small: they run over combinations of low-cardinality codes, not student rows.
    combinations = rows.groupBy("traits").agg(
        F.count_distinct("research_id").alias("students")
    )
    combinations = combinations.withColumn("masked_traits", F.lit(0))
    mask_level = F.col("masked_traits")
    for n_masked in range(len(QUASI_IDENTIFIERS)):
        window = Window.partitionBy(
            mask_level,
            *(F.col("traits")[name] for name in QUASI_IDENTIFIERS[n_masked:])
        )
        is_rare = (mask_level == n_masked) & (
            F.sum("students").over(window) < min_group
        )
        combinations = combinations.withColumn(
            "masked_traits", mask_level + is_rare.cast("int")
        )
    return combinations.drop("students")

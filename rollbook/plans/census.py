"""Headcounts and credit totals for official reporting and planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import merged_college_code
from rollbook.functions.choices import null_to_zero
from rollbook.functions.terms import is_well_formed, add_years
from rollbook.functions.times import at_hour, truncate_to_day
from rollbook.settings import EnrollmentSettings
from rollbook.sources.records import Source, open_records
from rollbook.sources.sinks import write_report
from rollbook.students import courses
from rollbook.students.cohorts import with_effective_record
from rollbook.students.registrations import (
    DEDUP_ORDER_COLUMNS,
    PERSON_TERM_KEYS,
    REGISTRATION_KEYS,
    enrolled_rows,
    filter_enrolled,
    total_credits,
)
from rollbook.students.warehouse import (
    get_census_population,
    ethnicity,
    get_registered_rows,
)

# A sketch of 2**14 registers takes about 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def enrollment_census_cube(
    spark: SparkSession,
    source: Source,
    settings: EnrollmentSettings = EnrollmentSettings(),
) -> DataFrame:
    """Compute unduplicated headcounts by term, level, gender and ethnicity, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns (8, 4, 2 and 1 respectively) that
    distinguishes subtotals from null values. Each student has one gender and ethnicity, so only the
    four grouping sets of term and level need deduplication; the other twelve are sums of those.
    """
    records = open_records(spark, source)
    term_level_cols = ["term_id", "level_id"]
    student_groupings = (
        get_census_population(records, settings)
        .groupingSets(
            [
                ["student_id", *cols]
                for cols in (term_level_cols, ["term_id"], ["level_id"], [])
            ],
            "student_id",
            *term_level_cols,
        )
        .agg(F.grouping_id().alias("attendance_rolled_up"))
    )
    group_cols = ["attendance_rolled_up", *term_level_cols]
    demographic_cols = ["gender_code", "ethnicity"]
    base_counts = (
        student_groupings.join(records.students, "student_id", "left")
        .groupBy(*group_cols, "gender_code", ethnicity().alias("ethnicity"))
        .agg(
            F.count("*").alias("students"),
            F.count_if("is_first_generation").alias("first_gen"),
        )
    )
    # The grouping ID has one bit per grouping column; the lowest two are the demographic columns.
    rolled_up = F.col("attendance_rolled_up") * 4 + F.grouping_id()
    return (
        base_counts.groupingSets(
            [
                [*group_cols, *cols]
                for cols in (demographic_cols, ["gender_code"], ["ethnicity"], [])
            ],
            *group_cols,
            *demographic_cols,
        )
        .agg(
            rolled_up.cast("int").alias("rolled_up"),
            F.sum("students").alias("headcount"),
            F.sum("first_gen").alias("first_gen_headcount"),
        )
        .select(
            "rolled_up",
            *term_level_cols,
            *demographic_cols,
            "headcount",
            "first_gen_headcount",
        )
    )


def college_enrollment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare headcounts year over year by merged college, so mergers do not appear as growth."""
    records = open_records(spark, source)
    registered = get_registered_rows(records).filter(is_well_formed("term_id"))
    college = merged_college_code("primary_major_college_id", records.policy).alias(
        "college_id"
    )
    student_term_window = Window.partitionBy("term_id", "student_id").orderBy(
        "college_id"
    )
    headcounts = (
        registered.select("term_id", "student_id", college)
        .distinct()
        .withColumn("counts_for_term", F.row_number().over(student_term_window) == 1)
        .groupBy("term_id", "college_id")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if("counts_for_term").alias("unduplicated"),
        )
    )
    college_window = Window.partitionBy("college_id").orderBy(
        F.col("term_id").cast("int")
    )
    prior_headcount = F.sum("headcount").over(college_window.rangeBetween(-100, -100))
    term_total = F.sum("unduplicated").over(Window.partitionBy("term_id"))
    return headcounts.select(
        "term_id",
        "college_id",
        "headcount",
        null_to_zero(prior_headcount).alias("prior_headcount"),
        (F.col("headcount") / prior_headcount).alias("growth_ratio"),
        (F.col("headcount") / term_total).alias("term_share"),
    )


def census_day_enrollment(
    spark: SparkSession, source: Source, census_day: int = 15
) -> DataFrame:
    """Reconstruct each term's undergraduate headcount and FTE as of the start of census day.

    The ``known_`` columns use only rows recorded before then; the rest include late-arriving data.
    """
    records = open_records(spark, source)
    cutoff = at_hour(F.date_add("term_start_date", census_day), 0)
    dedup_order = F.struct(*DEDUP_ORDER_COLUMNS)
    latest_registrations = (
        records.registrations.join(records.calendar, "term_code")
        .filter(F.col("rsts_date") < cutoff)
        .groupBy(*REGISTRATION_KEYS)
        .agg(
            F.max(dedup_order).alias("final"),
            F.max(F.when(F.col("activity_date") < cutoff, dedup_order)).alias("known"),
        )
        .unpivot(PERSON_TERM_KEYS, ["final", "known"], "view", "decision")
        .select(*PERSON_TERM_KEYS, "view", "decision.*")
    )
    # A student's credit load for a view is null only if they have no enrolled registrations in it.
    credits_by_view = [
        F.sum(F.when(F.col("view") == view, null_to_zero("credit_hr"))).alias(view)
        for view in ("final", "known")
    ]
    credit_loads = (
        filter_enrolled(latest_registrations, records)
        .groupBy(*PERSON_TERM_KEYS)
        .agg(*credits_by_view)
    )
    credits = total_credits(null_to_zero("final"))
    return (
        credit_loads.unionByName(
            records.calendar.select("term_code"), allowMissingColumns=True
        )
        .groupBy("term_code")
        .agg(
            F.count("final").alias("headcount"),
            credits.alias("credits"),
            (credits.cast("double") / rules.FTE_CREDITS).alias("fte"),
            F.count("known").alias("known_headcount"),
            total_credits(null_to_zero("known")).alias("known_credits"),
        )
    )


def registration_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and cumulative registration counts per term, with prior-year running totals."""
    records = open_records(spark, source)
    offset = F.datediff(truncate_to_day("initial_reg_date"), "term_start_date").alias(
        "day_offset"
    )
    daily_counts = (
        records.term_headers.filter(F.col("initial_reg_date").isNotNull())
        .join(records.calendar.filter(is_well_formed("term_code")), "term_code")
        .groupBy("term_code", offset)
        .count()
    )
    # Emit each daily count twice: for its own term, and as the prior-year value for next year's.
    null_count = F.lit(None).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2),
        "term_code",
        "count",
        null_count,
        add_years("term_code", 1),
        null_count,
        "count",
    )
    timeline = daily_counts.select(
        "day_offset", stacked_counts.alias("term_code", "new_students", "prior")
    )
    term_window = Window.partitionBy("term_code")
    cumulative_window = term_window.orderBy("day_offset")
    prior_total = F.when(
        F.count("prior").over(term_window) > 0,
        null_to_zero(F.sum("prior").over(cumulative_window)),
    )
    return timeline.select(
        "term_code",
        "day_offset",
        "new_students",
        F.sum("new_students").over(cumulative_window).alias("total_students"),
        prior_total.alias("prior_year_total"),
    ).filter(F.col("new_students").isNotNull())


def credits_by_college_and_subject(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate credit hours by term, student's college and subject, for budgeting and staffing."""
    records = open_records(spark, source)
    student_credits = (
        courses.with_course_details(
            enrolled_rows(records), courses.get_active_sections(records), "left"
        )
        .groupBy(*PERSON_TERM_KEYS, "subject")
        .agg(F.sum("credit_hr").alias("credits"))
    )
    merged_code = merged_college_code("coll_code", records.policy).alias("coll_code")
    college_history = records.history.select("pidm", "effective_term", merged_code)
    return (
        with_effective_record(student_credits, college_history)
        .groupBy("term_code", "coll_code", "subject")
        .agg(
            F.count("*").alias("n_students"), total_credits("credits").alias("credits")
        )
    )


def build_term_sketches(enrolled: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the enrolled students for each term."""
    sketch = F.hll_sketch_agg("pidm", _SKETCH_BITS)
    return enrolled.groupBy("term_code").agg(sketch.alias("sketch"))


def estimate_range_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct student count for every term range by merging per-term sketches."""
    start_terms = F.collect_list("term_code").over(Window.orderBy("term_code"))
    term_ranges = sketches.withColumn("starts", start_terms).select(
        F.explode("starts").alias("first_term"),
        F.col("term_code").alias("last_term"),
        "sketch",
    )
    cumulative_window = Window.partitionBy("first_term").orderBy("last_term")
    return term_ranges.select(
        "first_term",
        "last_term",
        F.row_number().over(cumulative_window).alias("n_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "headcount"
        ),
    )


def approx_unduplicated_headcount(
    spark: SparkSession, source: Source, store_path: str | None = None
) -> DataFrame:
    """Write one compact sketch per term and use them to estimate headcounts for all term ranges."""
    sketches = build_term_sketches(enrolled_rows(open_records(spark, source)))
    return estimate_range_headcounts(write_report(sketches, store_path))

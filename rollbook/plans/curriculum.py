"""Course analytics: repeats, withdrawals, co-enrollment and term-to-term transitions."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.academics import course_label
from rollbook.functions.choices import null_to_zero
from rollbook.functions.lists import SEPARATOR
from rollbook.operators.baskets import (
    frequent_sets,
    explode_next_item,
    build_weighted_baskets,
)
from rollbook.operators.graphs import page_rank
from rollbook.scratch import materialize
from rollbook.sources.records import Source, open_records
from rollbook.students.courses import (
    count_course_transitions,
    get_enrolled_courses,
    get_sections_with_known_course,
    build_term_schedules,
    with_course_details,
)
from rollbook.students.registrations import get_enrollment_outcomes


def course_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how often students repeat each course in a later term."""
    return (
        get_enrolled_courses(open_records(spark, source))
        .groupBy("course", "pidm")
        .agg(F.count_distinct("term_code").alias("terms"))
        .groupBy("course")
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.col("terms") > 1).alias("repeaters"),
            F.sum("terms").alias("attempts"),
            F.max("terms").alias("most_attempts"),
        )
        .withColumn("repeat_rate", F.col("repeaters") / F.col("students"))
    )


def course_withdrawal_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the number and share of enrolled students who withdrew, per course and term.

    Switching to another section of the same course does not count as a withdrawal.
    """
    records = open_records(spark, source)
    outcomes = get_enrollment_outcomes(records)
    return (
        with_course_details(
            outcomes,
            get_sections_with_known_course(records),
            skewed_like=records.registrations,
        )
        .groupBy(
            "term_code",
            course_label("subject", "course_number").alias("course"),
            "pidm",
        )
        .agg(F.bool_or("stays").alias("stays"))
        .groupBy("term_code", "course")
        .agg(
            F.count("*").alias("students"),
            F.count_if(~F.col("stays")).alias("withdrew"),
        )
        .withColumn("withdrawal_rate", F.col("withdrew") / F.col("students"))
    )


def course_pair_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count co-enrolled students per course pair and term, to avoid exam scheduling conflicts.

    Pairs are generated from distinct schedules, so course size and duplicate rows add no work.
    """
    enrolled_courses = get_enrolled_courses(open_records(spark, source))
    schedules = build_weighted_baskets(
        enrolled_courses, ["pidm"], "course", scope=["term_code"]
    )
    exploded_schedules = explode_next_item(schedules, "course_a")
    # Pair each course with itself to get its total enrollment in the same aggregation.
    paired_course = F.explode(F.array_prepend("items", F.col("course_a")))
    pair_counts = (
        exploded_schedules.withColumn("course_b", paired_course)
        .groupBy("term_code", "course_a", "course_b")
        .agg(F.sum("weight").alias("shared_students"))
    )
    shared = F.col("shared_students")
    headcount_a = F.max(shared).over(Window.partitionBy("term_code", "course_a"))
    headcount_b = F.max(shared).over(Window.partitionBy("term_code", "course_b"))
    overlaps = pair_counts.withColumn(
        "overlap", shared / (headcount_a + headcount_b - shared)
    )
    return overlaps.filter(F.col("course_a") != F.col("course_b"))


def course_bundles(
    spark: SparkSession,
    source: Source,
    min_schedules: int = 5,
    min_support: float = 0.001,
    max_courses: int = 4,
) -> DataFrame:
    """Find frequent itemsets of courses taken in the same term, as block scheduling candidates."""
    enrolled_courses = get_enrolled_courses(open_records(spark, source))
    schedules = materialize(
        build_weighted_baskets(enrolled_courses, ["pidm", "term_code"], "course"),
        "schedules",
    )
    total_schedules = schedules.agg(F.sum("weight")).first()[0] or 0
    threshold = max(
        min_schedules, math.ceil(Fraction(str(min_support)) * total_schedules)
    )
    return (
        frequent_sets(schedules, threshold, max_courses)
        .filter(F.size("items") > 1)
        .select(
            F.array_join("items", SEPARATOR).alias("bundle"),
            F.size("items").alias("n_courses"),
            F.col("weight").alias("n_schedules"),
            (F.col("weight") / total_schedules).alias("support"),
        )
    )


def course_flow_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the term-to-term course transition graph to identify central courses."""
    enrolled_courses = get_enrolled_courses(open_records(spark, source))
    schedules = materialize(build_term_schedules(enrolled_courses), "schedules")
    edges = materialize(
        count_course_transitions(schedules).toDF("src", "dst", "weight"), "flows"
    )
    nodes = schedules.select(F.explode("courses").alias("node")).distinct()
    inflows = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("inflow")
    )
    return (
        page_rank(nodes, edges, iterations, damping)
        .join(inflows, "node", "left")
        .select(
            F.col("node").alias("course"),
            null_to_zero("inflow").alias("inflow"),
            "score",
        )
    )

"""Classmate groups and course history similarity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.baskets import explode_next_item
from rollbook.operators.graphs import connected_components, build_edges_by_shared_value
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import top_n_per_group
from rollbook.operators.similarity import DEFAULT_BLOCK_SIZE, find_most_similar_sets
from rollbook.scratch import materialize
from rollbook.settings import TARGET_TERM
from rollbook.sources.records import Source, open_records
from rollbook.students.courses import get_enrolled_courses
from rollbook.students.registrations import (
    PERSON_TERM_KEYS,
    REGISTRATION_KEYS,
    SECTION_KEYS,
    enrolled_rows,
)

# A single task generates all of a student's section combinations, so above this limit
# overlap counting is always used.
_MAX_CHOICES = 1_000_000


def classmate_groups(
    spark: SparkSession, source: Source, min_shared: int = 3, usual_sections: int = 16
) -> DataFrame:
    """Find informal learning communities: connected components of students who share sections.

    To avoid a pairwise self-join, each student's sections are expanded into combinations of size
    ``min_shared``, and students with a common combination are linked. A record with more than
    ``usual_sections``, such as a placeholder that reserves seats, may have more combinations than
    classmates; it is then matched by overlap counting instead. Both strategies are exact.
    """
    enrolled = enrolled_rows(open_records(spark, source))
    seats = materialize(enrolled.select(*REGISTRATION_KEYS).distinct(), "seats")
    outlier_seats = materialize(_get_outlier_seats(seats, usual_sections), "seats")
    if outlier_seats.isEmpty():
        edges = _edges_by_section_combinations(seats, min_shared)
    else:
        probe_seats = materialize(_get_probe_seats(outlier_seats, min_shared), "seats")
        probe_students = probe_seats.select(*PERSON_TERM_KEYS).distinct()
        remaining_seats = lookup_join(
            seats, probe_students, PERSON_TERM_KEYS, "left_anti"
        )
        edges = _edges_by_section_combinations(remaining_seats, min_shared)
        edges = edges.union(_edges_by_overlap_count(probe_seats, seats, min_shared))
    return connected_components(edges, ["term_code"]).select(
        "term_code",
        F.col("node").alias("pidm"),
        F.col("component").alias("group_pidm"),
        F.col("size").alias("group_size"),
    )


def similar_course_histories(
    spark: SparkSession,
    source: Source,
    term: str = TARGET_TERM,
    peers: int = 5,
    min_courses: int = 10,
    block_size: int = DEFAULT_BLOCK_SIZE,
    orderings: int | None = None,
) -> DataFrame:
    """Find, for each student in a term, the peers with the most similar course history.

    Students are compared in blocks of ``block_size``, under several ``orderings`` that place similar
    students together. The result is exact when all students fit in one block, and approximate
    otherwise. Larger blocks and more orderings improve recall at a higher cost.
    """
    records = open_records(spark, source)
    current_enrollments = enrolled_rows(records).filter(F.col("term_code") == term)
    histories = (
        get_enrolled_courses(records, F.col("term_code") <= term)
        .unionByName(
            current_enrollments.select(*PERSON_TERM_KEYS), allowMissingColumns=True
        )
        .groupBy(F.col("pidm").alias("id"))
        .agg(
            F.collect_set("course").alias("items"),
            F.bool_or(F.col("term_code") == term).alias("is_query"),
        )
        .filter(F.size("items") >= min_courses)
    )
    matches = find_most_similar_sets(histories, peers, block_size, orderings)
    ranked = matches.select("id", "rank", "peer", "similarity")
    return ranked.toDF("pidm", "peer_rank", "peer_pidm", "similarity")


def _edges_by_section_combinations(seats: DataFrame, min_shared: int) -> DataFrame:
    sections = F.sort_array(F.collect_list("crn")).alias("items")
    schedules = (
        seats.repartition(*PERSON_TERM_KEYS).groupBy(*PERSON_TERM_KEYS).agg(sections)
    )
    combinations = materialize(
        schedules.filter(F.size("items") >= min_shared), "schedules"
    )
    crn_columns = [f"crn_{position}" for position in range(min_shared)]
    for name in crn_columns:
        combinations = explode_next_item(combinations, name)
    return build_edges_by_shared_value(
        combinations, "pidm", crn_columns, scope=["term_code"]
    )


def _get_outlier_seats(seats: DataFrame, usual_sections: int) -> DataFrame:
    """Return the seats of students exceeding ``usual_sections`` in a term, with section ``size``."""
    outlier_students = (
        seats.groupBy(*PERSON_TERM_KEYS).count().filter(F.col("count") > usual_sections)
    )
    outlier_seats = lookup_join(
        seats, materialize(outlier_students, "holders"), PERSON_TERM_KEYS, "left_semi"
    )
    section_sizes = seats.groupBy(*SECTION_KEYS).agg(F.count("*").alias("size"))
    return lookup_join(outlier_seats, section_sizes, SECTION_KEYS, skewed_like=seats)


def _get_probe_seats(outlier_seats: DataFrame, min_shared: int) -> DataFrame:
    """Return the seats to probe for candidates, for students better matched by overlap counting.

    Uses prefix filtering: anyone who shares n sections with a student shares at least one outside
    that student's n - 1 ``largest``. Candidates are therefore generated from the smaller sections,
    and the largest are used only for verification.
    """
    largest = top_n_per_group(
        outlier_seats, PERSON_TERM_KEYS, [F.desc("size"), "crn"], min_shared - 1, "rank"
    )
    smaller = outlier_seats.join(largest, REGISTRATION_KEYS, "left_anti")
    estimated_combinations = F.pow(F.count("*"), min_shared) / math.factorial(
        min_shared
    )
    probe_students = (
        smaller.groupBy(*PERSON_TERM_KEYS)
        .agg(
            (
                estimated_combinations > F.least(F.sum("size"), F.lit(_MAX_CHOICES))
            ).alias("counts")
        )
        .filter("counts")
        .join(largest, PERSON_TERM_KEYS, "left")
        .groupBy(*PERSON_TERM_KEYS)
        .agg(F.collect_list("crn").alias("largest"))
    )
    probe_seats = lookup_join(
        smaller, probe_students, PERSON_TERM_KEYS, "inner", skewed_like=outlier_seats
    )
    return probe_seats.select(*REGISTRATION_KEYS, "largest")


def _edges_by_overlap_count(
    probe_seats: DataFrame, seats: DataFrame, min_shared: int
) -> DataFrame:
    edge_keys = ["term_code", "src", "dst"]
    candidates = seats.withColumnRenamed("pidm", "dst")
    return (
        lookup_join(
            candidates,
            probe_seats.withColumnRenamed("pidm", "src"),
            SECTION_KEYS,
            "inner",
        )
        .groupBy(*edge_keys, "largest")
        .agg(F.count("*").alias("in_smaller"))
        .withColumn("crn", F.explode_outer("largest"))
        .join(
            candidates.withColumn("in_largest", F.lit(1)),
            [*SECTION_KEYS, "dst"],
            "left",
        )
        .groupBy(*edge_keys)
        .agg((F.max("in_smaller") + F.count("in_largest")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .select(*edge_keys)
    )

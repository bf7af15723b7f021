"""Identity resolution: find duplicate person records, which inflate headcounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graphs import connected_components, build_edges_by_shared_value
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize
from rollbook.sources.records import Source, open_records
from rollbook.students import people

_FAMILY = ["birth_date", "last_name"]
_NAMESAKES = [*_FAMILY, "first_name"]
_PAIRS_PER_PART = 1_000_000


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster people who share a current or former ID, directly or transitively."""
    names = open_records(spark, source).details.filter(people.is_from_source("spriden"))
    ids = (
        names.filter(F.col("spriden_id") != "").select("pidm", "spriden_id").distinct()
    )
    clusters = connected_components(
        build_edges_by_shared_value(ids, "pidm", ["spriden_id"])
    )
    return (
        names.select("pidm")
        .distinct()
        .join(clusters.withColumnRenamed("node", "pidm"), "pidm", "left")
        .select(
            "pidm",
            F.coalesce("component", "pidm").alias("cluster_pidm"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def duplicate_person_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Pair people with the same birth date and last name and first names within edit distance 1.

    Names are joined on blocking keys that only similar names share. This avoids comparing
    everyone with the same birth date and last name, so cost scales with the number of true matches.
    """
    records = open_records(spark, source)
    normalized_names = (
        records.details.filter(people.is_current_name())
        .select(
            "pidm",
            F.col("spriden_id").alias("student_id"),
            F.lower(F.trim("spriden_last_name")).alias("last_name"),
            F.lower(F.trim("spriden_first_name")).alias("first_name"),
        )
        .filter((F.col("last_name") != "") & (F.col("first_name") != ""))
    )
    birth_dates = records.students.select("student_id", "birth_date").dropna()
    with_birth_dates = lookup_join(
        normalized_names, birth_dates, ["student_id"], "inner"
    )
    persons = materialize(
        with_birth_dates.select("pidm", *_NAMESAKES).distinct(), "names"
    )
    matches = materialize(_find_similar_names(persons), "matches")
    other_persons = persons.withColumnsRenamed(
        {"pidm": "other_pidm", "first_name": "other_name"}
    )
    # Every pair of people with matching names is output, so salt the join to spread common names.
    salt = F.pmod(F.xxhash64("pidm"), "parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left_df = lookup_join(persons, matches, _NAMESAKES, "inner").withColumn(
        "part", salt
    )
    right_df = lookup_join(other_persons, matches, [*_FAMILY, "other_name"], "inner")
    return (
        left_df.join(right_df.withColumn("part", all_salts), [*matches.columns, "part"])
        .filter(F.col("pidm") < F.col("other_pidm"))
        .groupBy(F.col("pidm").alias("pidm_a"), F.col("other_pidm").alias("pidm_b"))
        .agg(
            F.min((F.col("first_name") != F.col("other_name")).cast("int")).alias(
                "name_distance"
            )
        )
    )


def _find_similar_names(persons: DataFrame) -> DataFrame:
    """Return name pairs within edit distance 1, each with its salt bucket count in ``parts``."""
    name_counts = persons.groupBy(*_NAMESAKES).agg(F.count("*").alias("people"))
    has_multiple_names = F.min("first_name") != F.max("first_name")
    multi_name_groups = (
        persons.groupBy(*_FAMILY)
        .agg(has_multiple_names.alias("differ"))
        .filter("differ")
    )
    left_df = lookup_join(
        name_counts, multi_name_groups, _FAMILY, "left_semi", skewed_like=persons
    ).withColumn("edit_key", F.explode(_edit_distance_keys(F.col("first_name"))))
    right_df = left_df.withColumnsRenamed(
        {"first_name": "other_name", "people": "other_people"}
    )
    fuzzy_matches = (
        left_df.join(right_df, [*_FAMILY, "edit_key"])
        .filter(F.levenshtein("first_name", "other_name", 1) == 1)
        .select(*_NAMESAKES, "people", "other_name", "other_people")
        .distinct()
    )
    exact_matches = name_counts.filter(F.col("people") > 1).select(
        "*", "first_name", "people"
    )
    n_buckets = F.least(
        "people", F.ceil(F.col("people") / _PAIRS_PER_PART * F.col("other_people"))
    )
    return fuzzy_matches.union(exact_matches).select(
        *_NAMESAKES, "other_name", n_buckets.alias("parts")
    )


def _edit_distance_keys(name: Column) -> Column:
    """Return hashes of ``name`` with a wildcard inserted or substituted at each position.

    Two names share a wildcard pattern if and only if their edit distance is at most 1.
    """

    def hash_pattern(prefix_len: Column, skip_len: int) -> Column:
        return F.xxhash64(
            F.left(name, prefix_len),
            prefix_len,
            F.substr(name, prefix_len + 1 + skip_len),
        )

    insertion_positions = F.sequence(F.lit(0), F.length(name))
    substitution_positions = F.sequence(F.lit(0), F.length(name) - 1)
    return F.concat(
        F.transform(insertion_positions, lambda pos: hash_pattern(pos, 0)),
        F.transform(substitution_positions, lambda pos: hash_pattern(pos, 1)),
    )

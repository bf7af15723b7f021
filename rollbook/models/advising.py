"""Course recommendations for continuing students."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.terms import previous_main_term
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import top_n_per_group
from rollbook.operators.sizing import input_bytes, estimate_num_partitions
from rollbook.scratch import materialize
from rollbook.settings import TARGET_TERM
from rollbook.sources.records import Source, open_records
from rollbook.students.courses import (
    count_course_transitions,
    get_enrolled_courses,
    build_term_schedules,
)

# Small enough that popularity never outweighs a rule; it is only a fallback for short lists.
_POPULARITY_WEIGHT = 1e-9
# Each student has hundreds of candidates, and a task holds the candidates of all its students.
_STUDENTS_PER_TASK = 5000
_MAX_BROADCAST_MODEL_BYTES = 8 << 20


def course_recommendations(
    spark: SparkSession,
    source: Source,
    term: str = TARGET_TERM,
    last_term: str | None = None,
    choices: int = 5,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Recommend new courses for ``term`` to students enrolled in ``last_term``.

    Association rules (course -> next course) are mined from earlier terms. A candidate's score is
    the summed confidence of the rules that lead to it from the student's latest courses. Any
    remaining slots are filled with the most popular courses the student has not taken.
    ``last_term`` defaults to the spring or fall before ``term``.
    """
    last_term = last_term or previous_main_term(term)
    if last_term >= term:
        raise ValueError(f"the last term {last_term} does not lie before {term}")
    enrollments = get_enrolled_courses(
        open_records(spark, source), F.col("term_code") < term
    )
    schedules = materialize(build_term_schedules(enrollments), "schedules")
    rules, popular = _mine_course_rules(schedules, min_confidence)
    students = (
        schedules.groupBy("pidm")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("courses"))).alias("taken"),
            F.max(F.when(F.col("term_code") == last_term, F.col("courses"))).alias(
                "last_courses"
            ),
        )
        .filter(F.col("last_courses").isNotNull())
    )
    scores = _score_candidates(
        materialize(students, "students"), rules, popular, choices
    )
    top_courses = top_n_per_group(
        scores, ["pidm"], [F.desc("score"), "course"], choices, "choice_no"
    )
    return top_courses.select("pidm", "choice_no", "course", "score")


def _score_candidates(
    students: DataFrame, rules: DataFrame, popular: DataFrame, choices: int
) -> DataFrame:
    """Score each student's candidates: untaken courses suggested by a rule or by popularity."""
    model = rules.withColumn("place", F.lit(0)).unionByName(
        popular.withColumn("course", F.lit(""))
    )

    def build_join_key(course: Column, rank: Column) -> Column:
        return F.struct(course.alias("course"), rank.alias("place"))

    # For a student with n courses, the n + choices most popular include enough untaken ones.
    ranks = F.sequence(F.lit(1), F.size("taken") + choices)
    join_keys = F.concat(
        F.transform("last_courses", lambda course: build_join_key(course, F.lit(0))),
        F.transform(ranks, lambda rank: build_join_key(F.lit(""), rank)),
    )
    num_partitions = estimate_num_partitions(
        students, students.count(), _STUDENTS_PER_TASK
    )
    student_keys = students.repartition(num_partitions, "pidm").select(
        "pidm", "taken", F.inline(join_keys)
    )
    if input_bytes(model) <= _MAX_BROADCAST_MODEL_BYTES:
        candidates = student_keys.join(F.broadcast(model), ["course", "place"])
    else:
        candidates = lookup_join(student_keys, model, ["course", "place"], "inner")
    # A broadcast join preserves the partitioning, in which case Spark skips this shuffle.
    return (
        candidates.filter(~F.array_contains("taken", F.col("next_course")))
        .select("pidm", F.col("next_course").alias("course"), "score")
        .repartition(num_partitions, "pidm")
        .groupBy("pidm", "course")
        .agg(F.sum("score").alias("score"))
    )


def _mine_course_rules(
    schedules: DataFrame, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``course`` -> ``next_course`` rules and all courses by popularity rank (``place``)."""
    course_counts = (
        schedules.select(F.explode("courses").alias("course")).groupBy("course").count()
    )
    rules = (
        count_course_transitions(schedules)
        .join(course_counts, "course")
        .select(
            "course", "next_course", (F.col("weight") / F.col("count")).alias("score")
        )
        .filter(F.col("score") >= min_confidence)
    )
    # This unpartitioned window holds only one row per course in the catalog.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "course"))
    popular = course_counts.withColumn("place", rank).select(
        "place",
        F.col("course").alias("next_course"),
        (_POPULARITY_WEIGHT / F.col("place")).alias("score"),
    )
    return materialize(rules, "rules"), materialize(popular, "popular")

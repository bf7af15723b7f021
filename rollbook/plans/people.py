"""Person attributes: name, race, first-generation status, earned hours and AP results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import parse_ap_result
from rollbook.functions.lists import format_list
from rollbook.sources.records import Source, open_records
from rollbook.students import people


def current_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Select each person's current ID and name from their identity history."""
    names = open_records(spark, source).details.filter(people.is_current_name())
    return (
        names.groupBy("pidm")
        .agg(people.current_name().alias("name"))
        .select("pidm", "name.*")
    )


def race_from_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Derive one race label per person from citizenship, ethnicity and declared races."""
    records = open_records(spark, source)
    race_attributes = records.details.groupBy("pidm").agg(
        people.aggregate_race().alias("race")
    )
    return people.with_race_desc(race_attributes, records)


def first_generation_lookup(
    spark: SparkSession,
    source: Source,
    table: str = rules.FIRST_GENERATION_TABLE,
    attribute: str = rules.FIRST_GENERATION_ATTRIBUTE,
    seq: int = 1,
) -> DataFrame:
    """Look up first-generation status, or another supplemental attribute, for every person."""
    value = people.attribute_value(people.is_attribute(table, attribute, seq))
    return (
        open_records(spark, source)
        .details.groupBy("pidm")
        .agg(value.alias("first_gen"))
    )


def institutional_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the hours each person has earned at the college, excluding transfer hours."""
    earned_hours = open_records(spark, source).details.filter(
        people.is_institutional_hours()
    )
    return earned_hours.groupBy("pidm").agg(
        people.sum_institutional_hours().alias("hrs_earned")
    )


def ap_course_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Parse transcript comments into a list of AP exam results per person."""
    summaries = people.summarize_ap_comments(
        people.ap_comments(open_records(spark, source).details)
    )
    return summaries.withColumn("ap_courses", format_list("ap_runs")).drop("ap_runs")


def ap_result_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count comments, people and personal best scores per AP exam and score, for credit policy."""
    comments = people.ap_comments(open_records(spark, source).details)
    result = F.col("result")
    per_person = (
        comments.select("pidm", parse_ap_result("comment").alias("result"))
        .filter((F.length(result) > 2) & F.right(result, F.lit(2)).rlike("^ [1-5]"))
        .groupBy(
            "pidm",
            F.left(result, F.length(result) - 2).alias("exam"),
            F.right(result, F.lit(1)).try_cast("int").alias("score"),
        )
        .count()
        .withColumn("best", F.max("score").over(Window.partitionBy("pidm", "exam")))
    )
    return per_person.groupBy("exam", "score").agg(
        F.sum("count").alias("n_comments"),
        F.count("*").alias("n_persons"),
        F.count_if(F.col("score") == F.col("best")).alias("n_best"),
    )

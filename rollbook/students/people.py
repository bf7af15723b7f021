"""Person-level attributes derived from the unioned per-person tables.

Most attributes are conditional aggregates that filter on their own source table, so any number of
them can be computed in one pass with ``details.groupBy("pidm")``, in constant memory per person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import parse_ap_result, gpa_desc_sort_key
from rollbook.functions.choices import first_by, first_match
from rollbook.functions.lists import collect_runs, empty_to_null
from rollbook.policy import Policy
from rollbook.sources.records import Records
from rollbook.students.registrations import total_credits


def is_from_source(*sources: str) -> Column:
    """Match rows from the given source tables."""
    return F.col("source_table").isin(*sources)


def is_current_name() -> Column:
    """Match name rows that have not been superseded by a later change."""
    return is_from_source("spriden") & F.col("spriden_change_ind").isNull()


def current_name() -> Column:
    """Aggregate: ``student_id``, ``first_name`` and ``last_name`` of the current name row."""
    name = F.struct(
        F.col("spriden_id").alias("student_id"),
        F.col("spriden_first_name").alias("first_name"),
        F.col("spriden_last_name").alias("last_name"),
    )
    sort_keys = ["spriden_id", "spriden_last_name", "spriden_first_name"]
    return first_by(name, sort_keys, is_current_name())


def get_current_ids(details: DataFrame) -> DataFrame:
    """Return the ``student_id`` used in the warehouse for each person who has one."""
    current_names = details.filter(is_current_name() & F.col("spriden_id").isNotNull())
    return current_names.groupBy("pidm").agg(F.min("spriden_id").alias("student_id"))


def aggregate_race() -> Column:
    """Aggregate: the declared race ``code`` and a ``label`` that overrides it when not null."""
    is_person_row = is_from_source("spbpers")
    is_nonresident = is_person_row & (
        F.col("spbpers_citz_code") == rules.NONRESIDENT_CITIZENSHIP
    )
    is_hispanic = is_person_row & (
        F.col("spbpers_ethn_cde") == rules.HISPANIC_ETHNICITY
    )
    code = F.when(is_from_source("gorprac"), empty_to_null("gorprac_race_cde"))
    is_multiracial = (F.count(code) > 1) | F.bool_or(
        code.contains(rules.RACE_CODE_SEPARATOR)
    )
    label = first_match(
        [
            (F.bool_or(is_nonresident), "Nonresident alien"),
            (
                F.bool_or(is_hispanic | code.contains(rules.HISPANIC_RACE_LETTER)),
                "Hispanic",
            ),
            (is_multiracial, "Two or more races"),
        ]
    )
    return F.struct(label.alias("label"), F.max(code).alias("code"))


def with_race_desc(people: DataFrame, records: Records) -> DataFrame:
    """Replace the ``race`` struct with ``race_desc``, which is null for a single unmapped code."""
    race_lookup = records.labels("gorrace", "race_code", "race_name")
    declared_race = F.when(F.col("race.code").isNull(), "Unknown").otherwise(
        F.col("race_name")
    )
    return (
        people.join(race_lookup, F.col("race.code") == F.col("race_code"), "left")
        .withColumn("race_desc", F.coalesce("race.label", declared_race))
        .drop("race", "race_code", "race_name")
    )


def is_attribute(
    table: str = rules.FIRST_GENERATION_TABLE,
    attribute: str = rules.FIRST_GENERATION_ATTRIBUTE,
    seq: int = 1,
) -> Column:
    """Match the rows of one supplemental attribute (default: first-generation status)."""
    return (
        is_from_source("student_attribute")
        & (F.col("table_name") == table)
        & (F.col("attribute_name") == attribute)
        & (F.col("seq") == seq)
    )


def attribute_value(condition: Column) -> Column:
    """Aggregate: the attribute value matching ``condition``, or the maximum if several match."""
    return F.max(F.when(condition, F.col("attribute_value")))


def is_first_generation() -> Column:
    """Match first-generation attribute rows whose value is exactly ``Y``."""
    return is_attribute() & (F.col("attribute_value") == "Y")


def high_school_gpa(policy: Policy) -> Column:
    """Return a high-school row's GPA string or ``GED``, or null if neither applies."""
    gpa = F.when(F.col("sorhsch_sbgi_code").isin(*policy.ged_schools), "GED")
    return F.when(is_from_source("sorhsch"), gpa.otherwise(F.col("sorhsch_gpa")))


def aggregate_latest_school(policy: Policy) -> Column:
    """Aggregate: ``school_code``, ``graduation_date`` and ``hs_gpa`` of the latest high school.

    Only rows with a GPA or GED are considered. Ties are broken by highest GPA, then by smallest
    school code and GPA string.
    """
    gpa = high_school_gpa(policy)
    school = F.struct(
        F.col("sorhsch_sbgi_code").alias("school_code"),
        F.col("sorhsch_graduation_date").alias("graduation_date"),
        gpa.alias("hs_gpa"),
    )
    latest_first = -F.unix_date("sorhsch_graduation_date")
    sort_keys = [latest_first, gpa_desc_sort_key(gpa), "sorhsch_sbgi_code", gpa]
    return first_by(school, sort_keys, gpa.isNotNull())


def get_latest_schools(details: DataFrame, policy: Policy) -> DataFrame:
    """Return the latest high school with a GPA or GED for each person who has one."""
    schools_with_gpa = details.filter(
        is_from_source("sorhsch") & high_school_gpa(policy).isNotNull()
    )
    latest = schools_with_gpa.groupBy("pidm").agg(
        aggregate_latest_school(policy).alias("school")
    )
    return latest.select("pidm", "school.*")


def is_institutional_hours() -> Column:
    """Match rows of institutional hours, i.e. those earned at the college itself."""
    return is_from_source("shrlgpa") & (
        F.col("shrlgpa_gpa_type_ind") == rules.INSTITUTIONAL_HOURS
    )


def sum_institutional_hours() -> Column:
    """Aggregate: total institutional hours earned across all levels and terms."""
    return total_credits(
        F.when(is_institutional_hours(), F.col("shrlgpa_hours_earned"))
    )


def ap_comments(details: DataFrame, marker: str = rules.AP_MARKER) -> DataFrame:
    """Return transcript comments containing ``marker``, even inside a word such as APPEAL."""
    comments = details.filter(
        is_from_source("shrtmcm") & F.col("shrtmcm_comment").contains(marker)
    )
    return comments.select("pidm", F.col("shrtmcm_comment").alias("comment"))


def summarize_ap_comments(comments: DataFrame) -> DataFrame:
    """Return ``n_comments``, ``n_items`` (comments with a result) and ``ap_runs`` per person."""
    result_counts = comments.groupBy(
        "pidm", parse_ap_result("comment").alias("result")
    ).count()
    return result_counts.groupBy("pidm").agg(
        F.sum("count").alias("n_comments"),
        F.sum(F.when(F.col("result") != "", F.col("count")).otherwise(0)).alias(
            "n_items"
        ),
        collect_runs("result", "count").alias("ap_runs"),
    )


def get_schedule_blocks(details: DataFrame) -> DataFrame:
    """Return ``pidm``, ``term_code`` and ``block_code`` for every schedule block assignment."""
    return details.filter(is_from_source("sfrblpa")).select(
        "pidm",
        F.col("sfrblpa_term_code").alias("term_code"),
        F.col("sfrblpa_blck_code").alias("block_code"),
    )

"""Student data from the reporting warehouse: registration status, ethnicity and colleges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import merged_college_code, merged_college_name
from rollbook.functions.choices import first_match
from rollbook.policy import Policy
from rollbook.settings import EnrollmentSettings
from rollbook.sources.records import Records


def get_registered_rows(records: Records) -> DataFrame:
    """Return registered rows at all levels on a reported campus, excluding null campuses."""
    is_reported_campus = (
        F.col("primary_major_campus_id") != records.policy.excluded_campus
    )
    return records.enrollments.filter(F.col("is_registered") & is_reported_campus)


def get_census_population(records: Records, settings: EnrollmentSettings) -> DataFrame:
    """Return the registered rows within the enrollment report's term range."""
    in_term_range = F.col("term_id").between(settings.first_term, settings.last_term)
    return get_registered_rows(records).filter(in_term_range)


def ethnicity() -> Column:
    """Derive one of ten labels, in order of precedence: citizenship, Hispanic origin, race.

    Not interchangeable with the registrar's ``race_desc``, whose inputs and spellings differ.
    """
    citizenship_cases = [
        (F.col("is_international"), rules.INTERNATIONAL_LABEL),
        (
            F.col("us_citizenship_code") == rules.NONRESIDENT_CITIZENSHIP,
            rules.NONRESIDENT_LABEL,
        ),
    ]
    flag_cases = [
        (F.col(flag), label) for flag, label in rules.ETHNICITY_FLAG_LABELS.items()
    ]
    return first_match(citizenship_cases + flag_cases, rules.UNSPECIFIED_LABEL)


def merged_college_columns(
    policy: Policy, corrected: bool = False
) -> dict[str, Column]:
    """Return the post-merger college name and id columns for the primary and secondary majors.

    Unless ``corrected`` is set, a primary college that was never merged gets its original name as
    its id, for backward compatibility with consumers of the enrollment report.
    """
    primary_fallback = (
        "primary_major_college_id" if corrected else "primary_major_college_desc"
    )
    return {
        "primary_major_college_desc": merged_college_name(
            "primary_major_college_desc", policy
        ),
        "college_id1": merged_college_code(
            "primary_major_college_id", policy, primary_fallback
        ),
        "secondary_major_college_desc": merged_college_name(
            "secondary_major_college_desc", policy
        ),
        "college_id2": merged_college_code("secondary_major_college_id", policy),
    }

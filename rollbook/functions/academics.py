"""Row-level academic rules: colleges, courses, credit loads, grades and AP results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.choices import ColumnOrName, as_column, recode
from rollbook.policy import Policy

# An unsigned decimal number below 100, with optional surrounding spaces.
_GPA_PATTERN = r"^ *(?=\.?[0-9])0*[0-9]{0,2}(\.[0-9]*)? *\z"
_GPA_DECIMALS = 24


def merged_college_code(
    code: ColumnOrName, policy: Policy, fallback: ColumnOrName | None = None
) -> Column:
    """Map a merged college's code to its successor; others use ``fallback`` or are unchanged."""
    return recode(code, policy.college_code_mergers, fallback)


def merged_college_name(name: ColumnOrName, policy: Policy) -> Column:
    """Map a merged or renamed college to its current name, leaving other names unchanged."""
    return recode(name, policy.college_name_mergers)


def course_label(subject: ColumnOrName, number: ColumnOrName) -> Column:
    """Concatenate subject and course number, e.g. ``BUS1050``, skipping nulls."""
    return F.concat_ws("", subject, number)


def is_first_year_course(
    subject: ColumnOrName, number: ColumnOrName, policy: Policy
) -> Column:
    """Return whether a course counts as a first-year experience course."""
    subject = as_column(subject)
    number = as_column(number)
    matches = subject.isin(*policy.first_year_subjects)
    for course_subject, course_number in policy.first_year_courses:
        matches |= (subject == course_subject) & (number == course_number)
    return matches


def is_full_time(credits: ColumnOrName, policy: Policy) -> Column:
    """Return whether a term's credits meet the full-time threshold; false if null."""
    return F.coalesce(as_column(credits) >= policy.full_time_credits, F.lit(False))


def credit_load_label(credits: ColumnOrName, policy: Policy) -> Column:
    """Return ``FT`` for a full-time credit load, otherwise ``PT``."""
    return F.when(is_full_time(credits, policy), "FT").otherwise("PT")


def parse_gpa(gpa_text: ColumnOrName) -> Column:
    """Parse a GPA string as a decimal; null for invalid values like ``GED``, ``N/A`` or ``3,45``.

    Excess fractional digits are replaced with a trailing 1 (a sticky digit), so the result rounds
    the same way as the original value.
    """
    excess_digits_pattern = rf"^(\d*\.\d{{{_GPA_DECIMALS - 1}}})0*[1-9]\d*$"
    truncated = F.regexp_replace(F.trim(gpa_text), excess_digits_pattern, r"$1\1")
    gpa = truncated.try_cast(f"decimal({_GPA_DECIMALS + 2},{_GPA_DECIMALS})")
    return F.when(as_column(gpa_text).rlike(_GPA_PATTERN), gpa)


def gpa_desc_sort_key(gpa_text: ColumnOrName) -> Column:
    """Build a full-precision key that sorts GPA strings by descending value; null if invalid."""
    integer_part = F.lpad(F.regexp_extract(gpa_text, r"^ *0*([0-9]*)", 1), 2, "0")
    fraction = F.rtrim(F.regexp_extract(gpa_text, r"\.([0-9]*)", 1), F.lit("0"))
    complement = F.translate(
        F.concat(integer_part, fraction), "0123456789", "9876543210"
    )
    # "~" sorts after every digit, so a prefix (3.4) follows the longer, higher value (3.45).
    return F.when(
        as_column(gpa_text).rlike(_GPA_PATTERN), F.concat(complement, F.lit("~"))
    )


def index_points(act_score: ColumnOrName, gpa: ColumnOrName) -> Column:
    """Compute the unrounded admission index from an ACT score and a numeric GPA."""
    return as_column(act_score) + as_column(gpa) * rules.INDEX_GPA_WEIGHT


def index_score(act_score: ColumnOrName, gpa_text: ColumnOrName) -> Column:
    """Compute the admission index, rounded half-up to one decimal; null if an input is missing."""
    return F.round(index_points(act_score, parse_gpa(gpa_text)), 1).cast(
        "decimal(12,1)"
    )


def parse_ap_result(comment: ColumnOrName) -> Column:
    """``AP Exam - Civics test score - 4`` as ``Civics 4``."""
    body = F.substr(as_column(comment), F.lit(rules.AP_HEADING_LENGTH + 1))
    return F.replace(body, F.lit(rules.AP_SCORE_WORDING), F.lit(""))

"""DuckDB reference queries for ``schedules``."""

from rollbook import rules
from rollbook.students.definitions_sql import truncated_listagg_sql, with_ctes

_FIRST_YEAR_PAIRS = tuple(list(course) for course in rules.FIRST_YEAR_COURSES)
_FIRST_YEAR_LABELS = tuple("".join(course) for course in rules.FIRST_YEAR_COURSES)

IS_FIRST_YEAR = f"(subject = 'SSC' OR [subject, course_number] IN {_FIRST_YEAR_PAIRS})"

IS_OTHER = f"""(subject NOT IN ('ENGL', 'MATH', 'SSC')
    AND concat(subject, course_number) NOT IN {_FIRST_YEAR_LABELS})"""

COURSE_LIST_AGG = "string_agg(item, ', ' ORDER BY course_number, item)"

REGISTERED_LIST_AGGS = f"""
    {COURSE_LIST_AGG} FILTER (subject = 'ENGL') AS engl_registered,
    {COURSE_LIST_AGG} FILTER (subject = 'MATH') AS math_registered,
    {COURSE_LIST_AGG} FILTER ({IS_FIRST_YEAR}) AS fye_registered,
    string_agg(item, ', ' ORDER BY subject, course_number) FILTER ({IS_OTHER}) AS oth_registered"""


def current_lists_sql(relation: str) -> str:
    return f"""
    SELECT pidm, term_code, {REGISTERED_LIST_AGGS}
    FROM {relation} LEFT JOIN active_section USING (term_code, crn) GROUP BY pidm, term_code"""


def prior_lists_sql(relation: str, keys: str) -> str:
    other_courses = f"(FROM {relation} WHERE subject NOT IN ('ENGL', 'MATH'))"
    return f"""
    FROM (SELECT {keys}, {COURSE_LIST_AGG} FILTER (subject = 'ENGL') AS engl_prior,
                 {COURSE_LIST_AGG} FILTER (subject = 'MATH') AS math_prior
          FROM {relation} GROUP BY {keys})
    LEFT JOIN ({truncated_listagg_sql(other_courses, keys, "course_number, item", "oth_prior")}) USING ({keys})"""


ENROLLED_ITEMS = (
    "(FROM enrolled JOIN active_section USING (term_code, crn) WHERE item IS NOT NULL)"
)

_WAITLISTED_ITEMS = """(FROM classified JOIN active_section USING (term_code, crn)
    WHERE enrl_status = 'WL' AND item IS NOT NULL AND subject NOT IN ('ENGL', 'MATH'))"""

CLASSIFY_REGISTRATIONS = with_ctes(
    "SELECT term_code, pidm, crn, credit_hr, enrl_status FROM classified"
)

TERM_CREDIT_LOAD = with_ctes("""
    SELECT pidm, term_code, enrolled_rows, credits AS term_registered_credits,
           if(credits >= 12, 'FT', 'PT') AS ft_pt_ind
    FROM term_load""")

CURRENT_COURSE_LISTS = with_ctes(current_lists_sql("enrolled"))

PRIOR_COURSE_LISTS = with_ctes(
    prior_lists_sql(f"(FROM {ENROLLED_ITEMS} WHERE term_code < '202140')", "pidm")
)

WAITLISTED_COURSES = with_ctes(
    truncated_listagg_sql(
        _WAITLISTED_ITEMS, "pidm, term_code", "course_number, item", "waitlisted"
    )
)

"""DuckDB SQL equivalents of the ``sections`` extracts."""

from rollbook.plans.schedules_sql import IS_FIRST_YEAR, IS_OTHER
from rollbook.students.definitions_sql import with_ctes

SECTION_CATALOG = with_ctes("FROM any_section")

SECTION_LABELS = with_ctes(
    "SELECT term_code, crn, nullif(concat(subject, course_number), '') AS course FROM any_section"
)

SECTION_SEASONS = with_ctes(
    "SELECT term_code, crn, term_code[:4] AS term_year, term_code[5:] AS season FROM any_section"
)

SECTION_GROUPS = with_ctes(f"""
    SELECT term_code, crn,
           CASE WHEN subject IN ('ENGL', 'MATH') THEN lower(subject) WHEN {IS_FIRST_YEAR} THEN 'fye'
                WHEN {IS_OTHER} THEN 'oth' END || '_registered' AS listed_in
    FROM any_section""")

FIRST_YEAR_SECTIONS = with_ctes(f"FROM any_section WHERE {IS_FIRST_YEAR}")

NON_GATEWAY_SECTIONS = with_ctes(
    "FROM any_section WHERE subject <> 'ENGL' AND subject <> 'MATH'"
)

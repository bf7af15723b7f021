"""DuckDB SQL reference queries for ``cohorts``."""

from rollbook.students.definitions_sql import (
    code_lookup_sql,
    merged_college_code_sql,
    with_ctes,
)

CURRENT_PROGRAM = code_lookup_sql(
    "smrprle", "program_code", "if(curr_ind = 'Y', description, NULL)"
)


def effective_record_sql(person_terms: str) -> str:
    """Build an as-of join from ``person_terms`` to the student record effective in each term."""
    return f"""
    SELECT p.*, r.* EXCLUDE (pidm) FROM {person_terms} p
    ASOF LEFT JOIN student_record r ON p.pidm = r.pidm AND p.term_code >= r.effective_term"""


TERM_HEADERS = (
    "(SELECT sfbetrm_pidm AS pidm, sfbetrm_term_code AS term_code FROM sfbetrm)"
)

REGISTRATION_DAY = """(SELECT sfbetrm_initial_reg_date::DATE FROM sfbetrm
                       WHERE sfbetrm_pidm = pidm AND sfbetrm_term_code = term_code)"""

STUDENT_RECORD_AS_OF = with_ctes(effective_record_sql(TERM_HEADERS))

STUDENT_TERM_SNAPSHOT = with_ctes(f"""
    SELECT pidm, term_code, {code_lookup_sql("stvterm", "term_code")} AS stvterm_desc,
           levl_code, {code_lookup_sql("stvlevl", "levl_code")} AS stvlevl_desc,
           {merged_college_code_sql("s.coll_code")} AS coll_code,
           {code_lookup_sql("stvcoll", merged_college_code_sql("s.coll_code"))} AS stvcoll_desc,
           styp_code, program_code,
           if(effective_term = term_code AND styp_code IS NOT NULL, 'Y', 'N') AS fterm_ind
    FROM ({effective_record_sql("term_load")}) s
    WHERE stst_code = 'AS' AND term_code[:4] BETWEEN '2012' AND '2021'""")

INCOMING_COHORT = with_ctes(f"""
    SELECT pidm, term_code, {code_lookup_sql("stvterm", "term_code")} AS stvterm_desc,
           {code_lookup_sql("stvcoll", merged_college_code_sql("coll_code"))} AS stvcoll_desc,
           {CURRENT_PROGRAM} AS program, {code_lookup_sql("stvresd", "resd_code")} AS stvresd_desc,
           {REGISTRATION_DAY} AS initial_reg_date
    FROM cohort WHERE term_code[:4] BETWEEN '2012' AND '2021'""")

FRESHMEN_WITH_EARLIER_TERMS = with_ctes(
    """
    SELECT pidm, c.term_code, count(*)::INT AS earlier_terms, min(l.term_code) AS first_term
    FROM cohort c JOIN term_load l USING (pidm) WHERE l.term_code < c.term_code GROUP BY 1, 2"""
)

COHORT_EXCLUSION_REASONS = with_ctes("""
    WITH judged AS (
        SELECT effective_term AS term_code,
               CASE WHEN stst_code IS DISTINCT FROM 'AS' THEN 'inactive'
                    WHEN count(crn) = 0 THEN 'no_registration'
                    WHEN NOT bool_or(in_scope) THEN 'out_of_scope'
                    WHEN bool_or(in_scope AND sits) THEN 'in_cohort'
                    WHEN bool_or(in_scope AND waits) THEN 'waitlisted'
                    ELSE 'not_enrolled' END AS outcome
        FROM student_record s
        LEFT JOIN registration r ON s.pidm = r.pidm AND effective_term = r.term_code
        WHERE styp_code = 'F' GROUP BY s.pidm, effective_term, stst_code)
    SELECT term_code, outcome, count(*) AS n_persons,
           count(*) / sum(count(*)) OVER (PARTITION BY term_code) AS share
    FROM judged GROUP BY term_code, outcome""")

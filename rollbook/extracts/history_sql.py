"""DuckDB SQL equivalents of the ``history`` extracts."""

from rollbook.plans.cohorts_sql import CURRENT_PROGRAM, REGISTRATION_DAY, TERM_HEADERS
from rollbook.students.definitions_sql import (
    code_lookup_sql,
    merged_college_code_sql,
    with_ctes,
)

_MERGED_COLLEGE_EXPR = merged_college_code_sql("r.coll_code")

FRESHMAN_RECORDS = with_ctes("FROM student_record WHERE styp_code = 'F'")

MERGED_COLLEGE_CODES = with_ctes(
    f"SELECT pidm, effective_term, coll_code, {_MERGED_COLLEGE_EXPR} AS merged_coll_code FROM student_record r"
)

RECORD_COLLEGES = with_ctes(f"""
    SELECT pidm, effective_term, {_MERGED_COLLEGE_EXPR} AS coll_code,
           {code_lookup_sql("stvcoll", _MERGED_COLLEGE_EXPR)} AS stvcoll_desc
    FROM student_record r""")

RECORD_LABELS = with_ctes(f"""
    SELECT pidm, effective_term AS term_code,
           {code_lookup_sql("stvterm", "effective_term")} AS stvterm_desc,
           {code_lookup_sql("stvlevl", "levl_code")} AS stvlevl_desc,
           {code_lookup_sql("stvcoll", _MERGED_COLLEGE_EXPR)} AS stvcoll_desc
    FROM student_record r""")

RECORD_PROGRAMS = with_ctes(
    f"SELECT pidm, effective_term, program_code, {CURRENT_PROGRAM} AS program FROM student_record"
)

RECORD_REGISTRATION_FLAGS = with_ctes("""
    SELECT pidm, effective_term,
           if(EXISTS (FROM sfbetrm
                      WHERE sfbetrm_pidm = pidm AND sfbetrm_term_code = effective_term),
              'Y', 'N') AS has_header
    FROM student_record""")

LATEST_RECORDS = with_ctes("""
    FROM (SELECT DISTINCT pidm FROM person_details)
    LEFT JOIN (SELECT DISTINCT ON (pidm) * FROM student_record ORDER BY pidm, effective_term DESC)
        USING (pidm)""")

EFFECTIVE_TERMS = with_ctes("""
    SELECT pidm, term_code,
           (SELECT max(effective_term) FROM student_record r
            WHERE r.pidm = l.pidm AND effective_term <= term_code) AS effective_term
    FROM term_load l""")

FIRST_TERM_FLAGS = with_ctes(f"""
    SELECT h.*, if(styp_code IS NULL, 'N', 'Y') AS fterm_ind
    FROM {TERM_HEADERS} h
    LEFT JOIN student_record r ON r.pidm = h.pidm AND effective_term = term_code""")

TERM_RESIDENCIES = with_ctes(f"""
    SELECT l.pidm, term_code, resd_code, {code_lookup_sql("stvresd", "resd_code")} AS stvresd_desc
    FROM term_load l LEFT JOIN student_record r ON r.pidm = l.pidm AND effective_term = term_code
    WHERE term_code = '202140'""")

TERM_HEADER_DATES = """
    SELECT sfbetrm_pidm AS pidm, sfbetrm_term_code AS term_code,
           sfbetrm_initial_reg_date AS initial_reg_date, initial_reg_date::DATE AS registration_day
    FROM sfbetrm"""

INITIAL_REGISTRATION_DATES = with_ctes(
    f"SELECT pidm, term_code, {REGISTRATION_DAY} AS initial_reg_date FROM term_load"
)

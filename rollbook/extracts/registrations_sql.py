"""DuckDB SQL equivalents of the ``registrations`` extracts."""

from rollbook.plans.schedules_sql import (
    COURSE_LIST_AGG,
    ENROLLED_ITEMS,
    REGISTERED_LIST_AGGS,
    current_lists_sql,
)
from rollbook.students.definitions_sql import truncated_listagg_sql, with_ctes

REPORTED_CAMPUS_REGISTRATIONS = with_ctes("""
    SELECT * EXCLUDE (in_scope, known_status, sits, waits) FROM registration
    WHERE camp_code <> 'XXX'""")

DISTINCT_REGISTRATIONS = with_ctes(
    "SELECT DISTINCT pidm, term_code, crn FROM registration"
)

REGISTRATION_COURSES = with_ctes("""
    SELECT term_code, crn, pidm, rsts_code, subject, course_number
    FROM registration LEFT JOIN any_section USING (term_code, crn)""")

PRIOR_COURSE_ROWS = with_ctes("""
    SELECT c.term_code, c.crn, pidm, enrl_status, subject, course_number
    FROM classified c LEFT JOIN active_section s
        ON s.term_code = c.term_code AND s.crn = c.crn
       AND c.term_code < '202140' AND enrl_status = 'Y'""")

ENROLLED_STUDENT_TERMS = with_ctes(
    "SELECT pidm, term_code FROM term_load WHERE term_code[:4] BETWEEN '2012' AND '2021'"
)

ENROLLED_AND_WAITING_CREDITS = with_ctes("""
    SELECT pidm, term_code,
           (sum(credit_hr) FILTER (enrl_status = 'Y'))::DECIMAL(17, 3) AS enrolled_credits,
           (sum(credit_hr) FILTER (enrl_status = 'WL'))::DECIMAL(17, 3) AS waiting_credits
    FROM classified GROUP BY pidm, term_code
    HAVING bool_or(enrl_status = 'Y') AND bool_or(enrl_status = 'WL')""")

CREDIT_OVERLOADS = with_ctes("FROM term_load WHERE credits > 18")

TERM_HEADER_LOADS = with_ctes("""
    SELECT sfbetrm_pidm AS pidm, sfbetrm_term_code AS term_code,
           sfbetrm_initial_reg_date AS initial_reg_date, enrolled_rows, credits
    FROM sfbetrm LEFT JOIN term_load l ON l.pidm = sfbetrm_pidm AND l.term_code = sfbetrm_term_code
    """)

FULL_PART_TIME = f"SELECT pidm, term_code, if(credits >= 12, 'FT', 'PT') AS ft_pt_ind FROM ({TERM_HEADER_LOADS})"

TARGET_TERM_COURSE_LISTS = with_ctes(
    current_lists_sql("(FROM enrolled WHERE term_code = '202140')")
)

SCHEDULE_LISTS = with_ctes(
    """
    SELECT pidm, term_code, string_agg(item, ', ' ORDER BY subject, course_number) AS schedule
    FROM enrolled LEFT JOIN active_section USING (term_code, crn) GROUP BY pidm, term_code"""
)

COURSE_LISTS_BY_STATUS = with_ctes(
    f"""
    SELECT pidm, term_code, {COURSE_LIST_AGG} FILTER (enrl_status = 'Y') AS enrolled_in,
           {COURSE_LIST_AGG} FILTER (enrl_status = 'WL') AS waited_for,
           {COURSE_LIST_AGG} FILTER (enrl_status = 'N') AS left_courses
    FROM classified LEFT JOIN active_section USING (term_code, crn) GROUP BY pidm, term_code"""
)

COURSE_HISTORY_LISTS = with_ctes(f"""
    FROM (SELECT DISTINCT pidm FROM enrolled)
    LEFT JOIN ({truncated_listagg_sql(ENROLLED_ITEMS, "pidm", "course_number, item", "courses")}) USING (pidm)
    """)

CAMPUS_SCHEDULES = with_ctes(
    f"""
    SELECT pidm, term_code, camp_code, levl_code, sum(credit_hr)::DECIMAL(17, 3) AS credits,
           {REGISTERED_LIST_AGGS}
    FROM registration LEFT JOIN active_section USING (term_code, crn) GROUP BY 1, 2, 3, 4"""
)

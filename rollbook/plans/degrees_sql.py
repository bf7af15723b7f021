"""DuckDB SQL reference queries for ``degrees``."""

from rollbook.students.definitions_sql import (
    code_lookup_sql,
    merged_college_code_sql,
    with_ctes,
)

# One row per fall cohort member and subsequent fall term.
_MEMBER_YEARS = """
    SELECT *,
           EXISTS (FROM shrdgmr WHERE shrdgmr_pidm = m.pidm AND shrdgmr_degs_code = 'AW'
                   AND shrdgmr_levl_code = 'UG' AND shrdgmr_term_code_grad >= m.term_code
                   AND shrdgmr_term_code_grad < closing) AS has_degree,
           EXISTS (FROM term_load l WHERE l.pidm = m.pidm AND l.term_code = closing) AS is_there
    FROM (SELECT *, (entry_year + k) || '40' AS closing
          FROM (SELECT *, unnest(range(1, 11))::INT AS k FROM fall_cohort)) m"""

DEGREE_COMPLETION = with_ctes(f"""
    SELECT term_code AS cohort_term, k AS within_years, count(*) AS cohort_size,
           count(*) FILTER (has_degree) AS graduated,
           count(*) FILTER (NOT has_degree AND is_there) AS still_enrolled,
           cohort_size - graduated - still_enrolled AS not_enrolled,
           graduated / cohort_size AS graduation_rate
    FROM ({_MEMBER_YEARS})
    WHERE k IN (4, 5, 6) AND closing IN (SELECT sfrstcr_term_code FROM sfrstcr)
    GROUP BY term_code, k""")

TIME_TO_DEGREE_CURVES = with_ctes(f"""
    WITH followed AS (
        SELECT *, {code_lookup_sql("stvcoll", merged_college_code_sql("coll_code"))} AS college
        FROM ({_MEMBER_YEARS}) WHERE closing <= '202240'
        QUALIFY term_code = min(term_code) OVER (PARTITION BY pidm)
            AND k <= min(if(has_degree OR NOT is_there, k, 99))
                     OVER (PARTITION BY pidm, term_code)),
    counted AS (
        SELECT college, k AS study_year, count(*) AS at_risk,
               count(*) FILTER (has_degree) AS graduated,
               count(*) FILTER (NOT has_degree AND NOT is_there) AS departed
        FROM followed GROUP BY college, k),
    weighted AS (
        SELECT *, coalesce(product(1 - (graduated + departed) / at_risk) OVER (
            PARTITION BY college ORDER BY study_year
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS remaining
        FROM counted)
    SELECT * EXCLUDE (remaining),
           sum(remaining * graduated / at_risk) OVER so_far AS p_graduated,
           sum(remaining * departed / at_risk) OVER so_far AS p_departed,
           remaining * (1 - (graduated + departed) / at_risk) AS p_persisting
    FROM weighted WINDOW so_far AS (PARTITION BY college ORDER BY study_year)""")

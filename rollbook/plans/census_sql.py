"""DuckDB SQL reference queries for ``census``, using exact counts."""

from rollbook.plans.cohorts_sql import effective_record_sql
from rollbook.plans.enrollment_sql import ETHNICITY
from rollbook.students.definitions_sql import (
    code_lookup_sql,
    merged_college_code_sql,
    with_ctes,
)

ENROLLMENT_CENSUS_CUBE = with_ctes(f"""
    SELECT grouping(term_id, level_id, gender_code, ethnicity)::INT AS rolled_up,
           term_id, level_id, gender_code, ethnicity, count(DISTINCT student_id) AS headcount,
           count(DISTINCT student_id) FILTER (is_first_generation) AS first_gen_headcount
    FROM (SELECT *, {ETHNICITY} AS ethnicity FROM registered LEFT JOIN student USING (student_id))
    WHERE term_id BETWEEN '201540' AND '202040'
    GROUP BY CUBE (term_id, level_id, gender_code, ethnicity) HAVING headcount > 0""")

COLLEGE_ENROLLMENT_TREND = with_ctes(f"""
    WITH counted AS (
        SELECT term_id, {merged_college_code_sql("primary_major_college_id")} AS college_id,
               count(DISTINCT student_id) AS headcount
        FROM registered WHERE regexp_full_match(term_id, '[0-9]{{6}}') GROUP BY 1, 2)
    SELECT c.*, coalesce(p.headcount, 0) AS prior_headcount,
           c.headcount / p.headcount AS growth_ratio,
           c.headcount / (SELECT count(DISTINCT student_id) FROM registered r
                          WHERE r.term_id = c.term_id) AS term_share
    FROM counted c
    LEFT JOIN counted p ON try_cast(p.term_id AS INT) = try_cast(c.term_id AS INT) - 100
                       AND p.college_id IS NOT DISTINCT FROM c.college_id""")


def _census_totals_sql(activity_filter: str) -> str:
    return f"""
    SELECT term_code, count(DISTINCT pidm) AS people, sum(credit_hr) AS hours
    FROM (SELECT DISTINCT ON (pidm, term_code, crn) *
          FROM registration JOIN census USING (term_code) WHERE rsts_date < cutoff AND {activity_filter}
          ORDER BY rsts_date DESC, activity_date DESC, rsts_code DESC, credit_hr DESC,
                   camp_code DESC, levl_code DESC)
    WHERE in_scope AND sits GROUP BY term_code"""


CENSUS_DAY_ENROLLMENT = with_ctes(
    f"""
    WITH census AS (
        SELECT code AS term_code, term_start_date + INTERVAL 15 DAY AS cutoff FROM code_values
        WHERE source_table = 'term' AND term_start_date IS NOT NULL)
    SELECT term_code, coalesce(late.people, 0) AS headcount,
           coalesce(late.hours, 0)::DECIMAL(17, 3) AS credits, credits::DOUBLE / 15 AS fte,
           coalesce(known.people, 0) AS known_headcount,
           coalesce(known.hours, 0)::DECIMAL(17, 3) AS known_credits
    FROM census
    LEFT JOIN ({_census_totals_sql("true")}) late USING (term_code)
    LEFT JOIN ({_census_totals_sql("activity_date < cutoff")}) known USING (term_code)"""
)

REGISTRATION_PACE = f"""
    WITH daily AS (
        SELECT term_code, day_offset, count(*) AS new_students
        FROM (SELECT sfbetrm_term_code AS term_code,
                     (sfbetrm_initial_reg_date::DATE
                      - {code_lookup_sql("term", "sfbetrm_term_code", "term_start_date")})::INT
                         AS day_offset
              FROM sfbetrm)
        WHERE day_offset IS NOT NULL AND regexp_full_match(term_code, '[0-9]{{6}}') GROUP BY ALL)
    SELECT *,
           (SELECT sum(new_students)::BIGINT FROM daily o
            WHERE o.term_code = d.term_code AND o.day_offset <= d.day_offset) AS total_students,
           (SELECT sum(if(o.day_offset <= d.day_offset, new_students, 0))::BIGINT FROM daily o
            WHERE try_cast(o.term_code AS INT) = try_cast(d.term_code AS INT) - 100)
               AS prior_year_total
    FROM daily d"""

CREDITS_BY_COLLEGE_AND_SUBJECT = with_ctes(f"""
    SELECT term_code, {merged_college_code_sql("e.coll_code")} AS coll_code, subject,
           count(DISTINCT pidm) AS n_students, sum(credit_hr)::DECIMAL(17, 3) AS credits
    FROM ({effective_record_sql("enrolled")}) e LEFT JOIN active_section USING (term_code, crn)
    GROUP BY 1, 2, 3""")

# The exact counts that ``approx_unduplicated_headcount`` estimates.
EXACT_RANGE_HEADCOUNTS = with_ctes("""
    WITH term AS (SELECT DISTINCT term_code AS code FROM term_load)
    SELECT a.code AS first_term, b.code AS last_term, count(DISTINCT term_code)::INT AS n_terms,
           count(DISTINCT pidm) AS headcount
    FROM term a JOIN term b ON a.code <= b.code
    JOIN term_load ON term_code BETWEEN a.code AND b.code
    GROUP BY 1, 2""")

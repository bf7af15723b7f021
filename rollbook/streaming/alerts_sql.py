"""DuckDB reference queries for the final results of the ``alerts`` jobs."""

from rollbook.students.definitions_sql import with_ctes

STREAM_FULL_TIME_DROPS = with_ctes(
    """
    WITH standing AS (
        SELECT DISTINCT ON (pidm, term_code, moment, crn) pidm, term_code, moment,
               if(in_scope AND sits, coalesce(credit_hr, 0), 0) AS counted
        FROM (SELECT DISTINCT pidm, term_code, rsts_date AS moment FROM registration)
        JOIN registration USING (pidm, term_code) WHERE rsts_date <= moment
        ORDER BY rsts_date DESC, activity_date DESC, rsts_code DESC, credit_hr DESC,
                 camp_code DESC, levl_code DESC),
    timeline AS (
        SELECT pidm, term_code, moment, sum(counted)::DECIMAL(17, 3) AS carried,
               lag(sum(counted)) OVER (PARTITION BY pidm, term_code ORDER BY moment) AS earlier
        FROM standing GROUP BY pidm, term_code, moment)
    SELECT pidm, term_code, max(carried) AS peak_credits, arg_max(carried, moment) AS final_credits,
           max(moment) FILTER (earlier >= 12 AND carried < 12) AS dropped_at
    FROM timeline GROUP BY pidm, term_code HAVING peak_credits >= 12 AND final_credits < 12"""
)

STREAM_HOLD_VIOLATIONS = with_ctes(
    """
    SELECT pidm, term_code, crn, rsts_date, count(DISTINCT hold_type) AS n_hold_types,
           min(from_date) AS held_since
    FROM enrolled JOIN blocking_hold USING (pidm)
    WHERE blocks_registration AND rsts_date BETWEEN from_date AND to_date GROUP BY ALL"""
)

"""DuckDB reference queries for the final results of the ``activity`` jobs."""

from rollbook.students.definitions_sql import with_ctes

STREAM_REGISTRATION_ACTIVITY = with_ctes(
    """
    SELECT term_code, rsts_date::DATE AS status_day, enrl_status, count(*) AS n_rows,
           sum(credit_hr)::DECIMAL(17, 3) AS credits,
           count(*) FILTER (activity_date > rsts_date + INTERVAL 24 HOUR) AS late_rows
    FROM (SELECT DISTINCT * FROM classified) WHERE rsts_date IS NOT NULL GROUP BY 1, 2, 3"""
)

STREAM_REGISTRATION_SESSIONS = with_ctes("""
    WITH action AS (
        SELECT pidm, rsts_date, waits,
               coalesce(rsts_date > lag(rsts_date) OVER (PARTITION BY pidm ORDER BY rsts_date)
                                    + INTERVAL 30 MINUTE, true) AS opens
        FROM registration WHERE rsts_date IS NOT NULL)
    SELECT pidm, min(rsts_date) AS first_action, max(rsts_date) AS last_action,
           count(*) AS n_actions, count(*) FILTER (waits) AS n_waitlisted
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY pidm ORDER BY rsts_date) AS sitting
          FROM action)
    GROUP BY pidm, sitting""")

"""DuckDB reference queries that reproduce the exact results of ``planning``."""

from rollbook.students.definitions_sql import merged_college_code_sql, with_ctes

ENROLLMENT_PROJECTION = with_ctes(f"""
    WITH RECURSIVE place AS (
        SELECT student_id, fall,
               min(coalesce({merged_college_code_sql("primary_major_college_id")}, '?')) AS college_id
        FROM registered JOIN range(2015, 2021) falls(fall) ON term_id = fall || '40' GROUP BY 1, 2),
    move AS (
        SELECT a.college_id AS origin, b.college_id,
               count(*) / sum(count(*)) OVER (PARTITION BY a.college_id) AS rate
        FROM place a LEFT JOIN place b ON a.student_id = b.student_id AND b.fall = a.fall + 1
        WHERE a.fall < 2020 GROUP BY 1, 2),
    college AS (
        SELECT college_id, count(*) FILTER (fall = 2020) AS present,
               count(*) FILTER (fall = 2020 AND student_id NOT IN (
                   SELECT student_id FROM place WHERE fall = 2019)) AS entrants
        FROM place GROUP BY college_id),
    ahead(college_id, years_ahead, projected) AS (
        SELECT college_id, 0, present::DOUBLE FROM college
        UNION ALL
        SELECT college_id, years_ahead + 1, entrants + coalesce(staying, 0)
        FROM ahead JOIN college USING (college_id)
        LEFT JOIN (SELECT move.college_id, sum(projected * rate) AS staying
                   FROM ahead JOIN move ON origin = ahead.college_id GROUP BY 1) USING (college_id)
        WHERE years_ahead < 5)
    FROM ahead WHERE years_ahead > 0""")

# The columns of ``course_demand_forecast`` that do not depend on the model.
OBSERVED_COURSE_DEMAND = with_ctes("""
    SELECT course, count(*) FILTER (term_code = '202140') AS last_fall,
           count(*) FILTER (term_code = '202240') AS actual
    FROM course_taken GROUP BY course HAVING bool_or(term_code < '202240' AND term_code LIKE '%40')
    """)

"""DuckDB reference query for the exact (non-approximate) results of ``grades``."""

from rollbook.students.definitions_sql import with_ctes

GPA_CLASS_RANK = with_ctes("""
    SELECT *, count(*) OVER class AS class_size,
           rank() OVER (class ORDER BY gpa DESC) AS class_rank,
           cume_dist() OVER (class ORDER BY gpa) AS percentile,
           class_rank <= (class_size + 9) // 10 AS top_tenth
    FROM (SELECT term_id, level_id, student_id, max(institutional_cumulative_gpa) AS gpa
          FROM registered GROUP BY ALL HAVING gpa IS NOT NULL)
    WINDOW class AS (PARTITION BY term_id, level_id)""")

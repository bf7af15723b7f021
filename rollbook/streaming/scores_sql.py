"""DuckDB reference query for the final result of the ``scores`` job."""

from rollbook.students.definitions_sql import with_ctes

STREAM_BEST_SCORES = with_ctes("""
    SELECT pidm, test_code, best_score, min(test_date) FILTER (score = best_score) AS best_date,
           count(DISTINCT test_date) AS n_test_days
    FROM (SELECT *, max(score) OVER (PARTITION BY pidm, test_code) AS best_score
          FROM placement_attempt)
    GROUP BY pidm, test_code, best_score""")

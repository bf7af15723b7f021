"""DuckDB reference queries that reproduce the exact results of ``admissions``."""

from rollbook.students.definitions_sql import with_ctes

ADMISSION_INDEX_VALIDITY = with_ctes("""
    WITH first_term AS (
        SELECT DISTINCT ON (student_id) student_id, term_id[:4] AS entered,
               institutional_cumulative_gpa::DOUBLE AS y
        FROM registered WHERE level_id = 'UG' ORDER BY student_id, term_id, y DESC),
    moment AS (
        SELECT coalesce(entered, 'all') AS entry_year, count(*) AS n_students,
               avg(a) AS mean_a, avg(g) AS mean_g, avg(y) AS mean_y,
               var_pop(a) AS aa, var_pop(g) AS gg, var_pop(y) AS yy,
               covar_pop(a, g) AS ag, covar_pop(a, y) AS ay, covar_pop(g, y) AS gy
        FROM (SELECT entered, y, act_score::DOUBLE AS a, latest_high_school_gpa::DOUBLE AS g
              FROM first_term JOIN student USING (student_id) JOIN best_exam USING (sis_system_id))
        WHERE a + g + y IS NOT NULL GROUP BY ROLLUP (entered) HAVING count(*) >= 10)
    SELECT entry_year, n_students, mean_y - act_weight * mean_a - gpa_weight * mean_g AS intercept,
           act_weight, gpa_weight, (act_weight * ay + gpa_weight * gy) / yy AS r_squared
    FROM (SELECT *, if(yy > 1e-12 AND aa * gg - ag * ag > 1e-12, aa * gg - ag * ag, NULL) AS det,
                 (gg * ay - ag * gy) / det AS act_weight, (aa * gy - ag * ay) / det AS gpa_weight
          FROM moment)""")

# The columns of ``act_score_imputation`` that do not depend on the model.
IMPUTATION_INPUTS = with_ctes("""
    SELECT student_id, act_score, sat_score,
           act_score IS NOT NULL AND student_id IN (
               SELECT student_id FROM student_term_level WHERE term_id < '202140') AS in_training
    FROM student LEFT JOIN best_exam USING (sis_system_id)""")

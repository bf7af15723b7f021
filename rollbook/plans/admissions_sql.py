"""DuckDB reference queries for the ``admissions`` jobs."""

from rollbook.students.definitions_sql import code_lookup_sql, parse_gpa_sql, with_ctes

PLACEMENT_SCORES_WIDE = with_ctes("""
    SELECT pidm, max(score) FILTER (test_code = 'A05') AS act_score,
           max(score) FILTER (test_code = 'A02') AS act_math,
           max(score) FILTER (test_code = 'A01') AS act_english,
           max(score) FILTER (test_code = 'CPTW') AS accuplacer_wri,
           max(score) FILTER (test_code = 'ALEKS') AS aleks
    FROM placement_attempt GROUP BY pidm""")

LATEST_HIGH_SCHOOL = f"""
    FROM (SELECT pidm, sorhsch_sbgi_code AS school_code, sorhsch_graduation_date AS graduation_date,
                 if(school_code IN ('459995', '960000'), 'GED', sorhsch_gpa) AS hs_gpa
          FROM person_details WHERE source_table = 'sorhsch')
    WHERE hs_gpa IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pidm
        ORDER BY graduation_date DESC, {parse_gpa_sql("hs_gpa")} DESC, school_code, hs_gpa)"""

ADMISSION_INDEX = with_ctes(f"""
    SELECT pidm, act_score, hs_gpa,
           round(act_score + 10 * {parse_gpa_sql("hs_gpa")}, 1)::DECIMAL(12, 1) AS index_score
    FROM (SELECT pidm, max(score) AS act_score FROM placement_attempt
          WHERE test_code = 'A05' GROUP BY pidm)
    FULL JOIN ({LATEST_HIGH_SCHOOL}) USING (pidm)""")

_COHORT_WITH_SIZE = """(SELECT pidm, term_code AS cohort_term,
    count(*) OVER (PARTITION BY term_code) AS members FROM cohort)"""

COHORT_SCORE_QUARTILES = with_ctes(f"""
    SELECT cohort_term, test_code, count(*) AS n_scored, count(*) / max(members) AS share_scored,
           quantile_cont(best, 0.25) AS q1, quantile_cont(best, 0.5) AS median,
           quantile_cont(best, 0.75) AS q3
    FROM {_COHORT_WITH_SIZE}
    JOIN (SELECT pidm, test_code, max(score) AS best FROM placement_attempt GROUP BY ALL)
        USING (pidm)
    WHERE best IS NOT NULL GROUP BY cohort_term, test_code""")

FEEDER_HIGH_SCHOOLS = with_ctes(f"""
    WITH school AS (
        SELECT DISTINCT ON (pidm) pidm, sorhsch_sbgi_code AS school_code FROM person_details
        WHERE source_table = 'sorhsch' AND school_code NOT IN ('459995', '960000')
        ORDER BY pidm, sorhsch_graduation_date DESC, school_code)
    SELECT cohort_term, school_code, count(*) AS freshmen,
           rank() OVER (PARTITION BY cohort_term ORDER BY count(*) DESC) AS school_rank,
           count(*) / max(members) AS cohort_share
    FROM {_COHORT_WITH_SIZE} JOIN school USING (pidm)
    GROUP BY cohort_term, school_code QUALIFY school_rank <= 10""")

MATH_PLACEMENT_BY_SCORE = with_ctes(f"""
    WITH first_math AS (
        SELECT DISTINCT ON (pidm) pidm, course_number,
               {code_lookup_sql("term", "term_code", "term_start_date")} AS begun
        FROM enrolled JOIN active_section USING (term_code, crn)
        WHERE subject = 'MATH' AND course_number IS NOT NULL
        ORDER BY pidm, term_code, course_number),
    banded AS (
        SELECT course_number,
               (SELECT (floor(max(score) / 10) * 10)::INT FROM placement_attempt a
                WHERE a.pidm = m.pidm AND test_code = 'ALEKS' AND test_date <= begun) AS score_band
        FROM first_math m)
    SELECT score_band, course_number, count(*) AS n_students,
           count(*) / sum(count(*)) OVER (PARTITION BY score_band) AS band_share
    FROM banded GROUP BY score_band, course_number""")

PROSPECT_YIELD = with_ctes("""
    SELECT act_score, count(*) AS prospects,
           count(*) FILTER (sis_system_id IN (SELECT sis_system_id FROM student)) AS students,
           students / prospects AS yield_rate
    FROM best_exam WHERE act_score IS NOT NULL GROUP BY act_score""")

LAST_SITTING_BEFORE_REGISTRATION = """
    SELECT sfbetrm_pidm AS pidm, sfbetrm_term_code AS term_code,
           sfbetrm_initial_reg_date::DATE AS registration_day, sortest_test_date AS test_date,
           sortest_tesc_code AS test_code, sortest_test_score AS test_score
    FROM sfbetrm JOIN sortest
        ON sortest_pidm = sfbetrm_pidm AND sortest_test_date <= sfbetrm_initial_reg_date::DATE
    QUALIFY test_date = max(test_date) OVER (PARTITION BY pidm, term_code)"""

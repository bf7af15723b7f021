"""DuckDB SQL equivalents of the ``people`` extracts."""

from rollbook.plans.people_sql import FIRST_GENERATION_LOOKUP
from rollbook.students.definitions_sql import parse_gpa_sql, with_ctes

FORMER_NAMES = """
    SELECT pidm, spriden_id, spriden_first_name, spriden_last_name, spriden_change_ind
    FROM person_details WHERE source_table = 'spriden' AND spriden_change_ind IS NOT NULL"""

AP_COMMENTS = with_ctes("SELECT pidm, comment FROM ap_comment")

AP_RESULTS = with_ctes("FROM ap_comment")

DECLARED_RACES = """
    SELECT pidm,
           string_agg(nullif(gorprac_race_cde, ''), '|' ORDER BY gorprac_race_cde) AS race_codes
    FROM person_details WHERE source_table = 'gorprac' GROUP BY pidm"""

HOURS_BY_TYPE = """
    SELECT pidm, shrlgpa_gpa_type_ind AS gpa_type,
           sum(shrlgpa_hours_earned)::DECIMAL(17, 3) AS hrs_earned
    FROM person_details WHERE source_table = 'shrlgpa' GROUP BY 1, 2"""

HIGH_SCHOOL_GPAS = f"""
    SELECT pidm, sorhsch_gpa AS hs_gpa, ({parse_gpa_sql("hs_gpa")})::DECIMAL(9, 6) AS gpa
    FROM person_details WHERE source_table = 'sorhsch'"""

RECORD_ATTRIBUTES = with_ctes("""
    SELECT pidm, effective_term, max(attribute_value) AS attribute_value
    FROM student_record LEFT JOIN first_gen_entry USING (pidm) GROUP BY 1, 2""")

FIRST_GENERATION_SOURCES = with_ctes(f"""
    SELECT student_id, pidm, first_gen, is_first_generation FROM ({FIRST_GENERATION_LOOKUP})
    LEFT JOIN current_id USING (pidm) LEFT JOIN student USING (student_id)""")

RECODED_ATTEMPTS = """
    SELECT sortest_pidm AS pidm, sortest_tesc_code AS test_code, sortest_test_score AS score,
           sortest_test_date AS test_date,
           if(test_code IN ('A02N', 'ALEKSN'), test_code[:-2], test_code) AS main_code
    FROM sortest"""

PLACEMENT_ATTEMPTS = with_ctes("FROM placement_attempt")

BEST_TEST_SCORES = with_ctes(
    "SELECT pidm, test_code, max(score) AS score FROM placement_attempt GROUP BY 1, 2"
)

BEST_ATTEMPTS = with_ctes(
    "SELECT DISTINCT ON (pidm, test_code) * FROM placement_attempt ORDER BY score DESC, test_date"
)

RANKED_ATTEMPTS = with_ctes("""
    SELECT *, row_number() OVER (PARTITION BY pidm, test_code ORDER BY score DESC, test_date)
              AS place
    FROM (SELECT *, count(*) AS times_reported FROM placement_attempt GROUP BY ALL)""")

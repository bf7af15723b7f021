"""DuckDB SQL equivalents of the ``warehouse`` extracts."""

from rollbook.students.definitions_sql import (
    code_lookup_sql,
    merged_college_name_sql,
    with_ctes,
)

_ENROLLMENT_KEYS = "student_id, term_id, level_id"
_TERM_START_EXPR = (
    f"{code_lookup_sql('term', 'term_id', 'term_start_date')} AS term_start_date"
)

STUDENT_ORIGINS = """
    SELECT student_id, first_admit_country_desc AS country, first_admit_state_code AS state,
           first_admit_county_desc AS county
    FROM student"""

ATHLETE_ENROLLMENTS = f"""
    SELECT {_ENROLLMENT_KEYS}, athlete_activity_desc, student_time_code
    FROM student_term_level WHERE is_athlete"""

ENROLLMENTS_BETWEEN = """
    SELECT * FROM student_term_level WHERE term_id >= '201540' AND term_id <= '202040'"""

REGISTERED_POPULATION = with_ctes(
    "FROM registered WHERE term_id >= '201540' AND term_id <= '202040'"
)

ENROLLMENT_CALENDAR = (
    f"SELECT {_ENROLLMENT_KEYS}, {_TERM_START_EXPR} FROM student_term_level"
)

ENROLLMENT_DEMOGRAPHICS = f"""
    SELECT {_ENROLLMENT_KEYS}, {_TERM_START_EXPR}, birth_date, gender_code, COLUMNS('first_admit_.*'),
           latest_high_school_gpa
    FROM student_term_level LEFT JOIN student USING (student_id)"""

MERGED_COLLEGE_NAMES = f"""
    SELECT {_ENROLLMENT_KEYS}, primary_major_college_desc,
           {merged_college_name_sql("primary_major_college_desc")} AS merged_college_desc
    FROM student_term_level"""

ROUNDED_GPAS = f"""
    SELECT {_ENROLLMENT_KEYS}, round(institutional_cumulative_gpa, 1)::DECIMAL(4, 1) AS gpa
    FROM student_term_level"""

BEST_ADMISSION_EXAMS = with_ctes("FROM best_exam")


def _exam_scores_sql(exam_code: str) -> str:
    return f"""unnest(coalesce((SELECT list(highest_exam_score) FROM prospect_exam e
        WHERE e.sis_system_id = s.sis_system_id AND exam_code = '{exam_code}'), [NULL]))"""


ACT_REPORTS = (
    f"SELECT student_id, {_exam_scores_sql('ACT')} AS act_score FROM student s"
)

EXAM_COMBINATIONS = f"""
    SELECT student_id, act_score, {_exam_scores_sql("SATR")} AS sat_score
    FROM (SELECT *, {_exam_scores_sql("ACT")} AS act_score FROM student s) s"""

ENROLLMENT_EXAM_SCORES = with_ctes(f"""
    SELECT {_ENROLLMENT_KEYS}, sis_system_id, act_score, sat_score FROM student_term_level
    LEFT JOIN student USING (student_id) LEFT JOIN best_exam USING (sis_system_id)""")

WAREHOUSE_INDEX_POINTS = with_ctes("""
    SELECT student_id, (act_score + 10 * latest_high_school_gpa)::DECIMAL(14, 3) AS index_points
    FROM student LEFT JOIN best_exam USING (sis_system_id)""")

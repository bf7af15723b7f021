"""DuckDB SQL reference queries for ``enrollment``."""

from rollbook import rules
from rollbook.plans.enrollment import REPORT_COLUMNS
from rollbook.students.definitions_sql import (
    code_lookup_sql,
    merged_college_code_sql,
    merged_college_name_sql,
    with_ctes,
)

_ETHNICITY_FLAG_CASES = " ".join(
    f"WHEN {flag} THEN '{label}'" for flag, label in rules.ETHNICITY_FLAG_LABELS.items()
)

ETHNICITY = f"""CASE WHEN is_international THEN '{rules.INTERNATIONAL_LABEL}'
    WHEN us_citizenship_code = '2' THEN '{rules.NONRESIDENT_LABEL}'
    {_ETHNICITY_FLAG_CASES} ELSE '{rules.UNSPECIFIED_LABEL}' END"""


def _consolidate_colleges_sql(relation: str, corrected: bool = False) -> str:
    fallback_col = None if corrected else "e.primary_major_college_desc"
    return f"""
    SELECT * REPLACE (
               {merged_college_name_sql("e.primary_major_college_desc")} AS primary_major_college_desc,
               {merged_college_name_sql("e.secondary_major_college_desc")} AS secondary_major_college_desc),
           {merged_college_code_sql("primary_major_college_id", fallback_col)} AS college_id1,
           {merged_college_code_sql("secondary_major_college_id")} AS college_id2
    FROM {relation} e"""


def _report_sql(last_term: str, corrected: bool) -> str:
    all_exam_joins = " ".join(
        f"LEFT JOIN (SELECT sis_system_id, highest_exam_score AS {column} FROM prospect_exam "
        f"WHERE exam_code = '{code}') USING (sis_system_id)"
        for column, code in (("act_score", "ACT"), ("sat_score", "SATR"))
    )
    exam_joins = (
        "LEFT JOIN best_exam USING (sis_system_id)" if corrected else all_exam_joins
    )
    return f"""
    SELECT {", ".join(REPORT_COLUMNS)}
    FROM (SELECT *, term_desc AS term, student_id AS studentid, student_type_desc AS student_type,
                 is_first_generation AS firstgen, {ETHNICITY} AS ethnicity,
                 {code_lookup_sql("term", "term_id", "term_start_date")} AS term_start_date
          FROM ({_consolidate_colleges_sql("registered", corrected)})
          LEFT JOIN (FROM student {exam_joins}) USING (student_id))
    WHERE term_id BETWEEN '201540' AND '{last_term}'"""


ENROLLMENT_REPORT = with_ctes(_report_sql("202040", corrected=False))

ENROLLMENT_REPORT_CORRECTED = with_ctes(_report_sql("202040", corrected=True))

ENROLLMENT_TERM_REFRESH = with_ctes(f"""
    SELECT term_id, count(*) AS n_rows, count(DISTINCT studentid) AS n_students,
           count(act_score) AS act_rows, if(term_id >= '202020', 2, 1) AS load_no
    FROM ({_report_sql("202140", corrected=False)}) GROUP BY term_id""")

ETHNICITY_FROM_FLAGS = f"SELECT student_id, {ETHNICITY} AS ethnicity FROM student"

COLLEGE_CONSOLIDATION = f"""
    SELECT student_id, term_id, level_id, primary_major_college_desc, college_id1,
           secondary_major_college_desc, college_id2
    FROM ({_consolidate_colleges_sql("student_term_level")})"""

"""DuckDB reference queries for ``people``."""

from rollbook.students.definitions_sql import code_lookup_sql, with_ctes

CURRENT_IDENTITY = with_ctes("""
    SELECT DISTINCT ON (pidm) pidm, spriden_id AS student_id, spriden_first_name AS first_name,
           spriden_last_name AS last_name
    FROM current_name ORDER BY pidm, student_id, last_name, first_name""")

RACE_FROM_CODES = f"""
    SELECT pidm,
           CASE WHEN list_contains(citizenships, '2') THEN 'Nonresident alien'
                WHEN list_contains(origins, '2') OR contains(array_to_string(races, ''), 'H')
                     THEN 'Hispanic'
                WHEN len(races) > 1 OR contains(races[1], '|') THEN 'Two or more races'
                WHEN len(races) = 1 THEN {code_lookup_sql("gorrace", "races[1]")}
                ELSE 'Unknown' END AS race_desc
    FROM (SELECT pidm, list(spbpers_citz_code) FILTER (source_table = 'spbpers') AS citizenships,
                 list(spbpers_ethn_cde) FILTER (source_table = 'spbpers') AS origins,
                 list(gorprac_race_cde)
                     FILTER (source_table = 'gorprac' AND gorprac_race_cde <> '') AS races
          FROM person_details GROUP BY pidm)"""

FIRST_GENERATION_LOOKUP = with_ctes("""
    SELECT pidm, max(attribute_value) AS first_gen
    FROM (SELECT DISTINCT pidm FROM person_details) LEFT JOIN first_gen_entry USING (pidm)
    GROUP BY pidm""")

INSTITUTIONAL_HOURS = """
    SELECT pidm, sum(shrlgpa_hours_earned)::DECIMAL(17, 3) AS hrs_earned
    FROM person_details WHERE source_table = 'shrlgpa' AND shrlgpa_gpa_type_ind = 'I'
    GROUP BY pidm"""


def ap_lists_sql(comments: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS n_comments, count(nullif(result, '')) AS n_items,
           string_agg(nullif(result, ''), ', ' ORDER BY result) AS ap_courses
    FROM {comments} GROUP BY {keys}"""


AP_COURSE_LISTS = with_ctes(ap_lists_sql("ap_comment", "pidm"))

AP_RESULT_COUNTS = with_ctes("""
    WITH graded AS (
        SELECT pidm, result[:-3] AS exam, try_cast(result[-1] AS INT) AS score
        FROM ap_comment WHERE regexp_full_match(result, '(?s).+ [1-5]'))
    SELECT exam, score, count(*) AS n_comments, count(DISTINCT pidm) AS n_persons,
           count(DISTINCT pidm) FILTER (score = best) AS n_best
    FROM (SELECT *, max(score) OVER (PARTITION BY pidm, exam) AS best FROM graded)
    GROUP BY exam, score""")

"""DuckDB reference queries for the ``audits`` jobs."""

from rollbook.plans.enrollment_sql import ETHNICITY_FROM_FLAGS
from rollbook.plans.people_sql import RACE_FROM_CODES
from rollbook.students.definitions_sql import with_ctes


def _duplicate_keys_sql(
    source_name: str, keys: str, relation: str | None = None
) -> str:
    padded_keys = [*keys.split(), "NULL", "NULL"][:3]
    select_list = ", ".join(
        f"{value}::VARCHAR AS key_{n}" for n, value in enumerate(padded_keys, 1)
    )
    return f"""
    SELECT '{source_name}' AS source_name, {select_list}, count(*) AS n_rows,
           count(DISTINCT whole_row) AS n_variants
    FROM {relation or source_name} whole_row GROUP BY {", ".join(keys.split())} HAVING n_rows > 1"""


def _person_details_sql(source_table: str) -> str:
    return f"(FROM person_details WHERE source_table = '{source_table}')"


SOURCE_KEY_AUDIT = with_ctes(
    " UNION ALL ".join(
        [
            _duplicate_keys_sql(
                "sfrstcr", "sfrstcr_pidm sfrstcr_term_code sfrstcr_crn"
            ),
            _duplicate_keys_sql("student_term_level", "student_id term_id level_id"),
            _duplicate_keys_sql("prospect_exam", "sis_system_id exam_code"),
            _duplicate_keys_sql(
                "rpratrm", "rpratrm_pidm rpratrm_period rpratrm_fund_code"
            ),
            _duplicate_keys_sql("sgbstdn", "sgbstdn_pidm sgbstdn_term_code_eff"),
            _duplicate_keys_sql("sfbetrm", "sfbetrm_pidm sfbetrm_term_code"),
            _duplicate_keys_sql("ssbsect", "ssbsect_term_code ssbsect_crn"),
            _duplicate_keys_sql("student", "student_id"),
            _duplicate_keys_sql(
                "sfrblpa", "pidm sfrblpa_term_code", _person_details_sql("sfrblpa")
            ),
            _duplicate_keys_sql("spbpers", "pidm", _person_details_sql("spbpers")),
            _duplicate_keys_sql("spriden", "pidm", "current_name"),
        ]
    )
)


def _orphan_counts_sql(
    check_name: str, child_table: str, foreign_key: str, parent_query: str
) -> str:
    return f"""
    SELECT '{check_name}' AS link, count(*) AS n_rows, count(*) - count(value) AS null_rows,
           count(value) FILTER (NOT found) AS orphan_rows,
           count(DISTINCT value) FILTER (NOT found) AS orphan_values
    FROM (SELECT {foreign_key} AS value,
                 EXISTS (FROM ({parent_query}) targets(target) WHERE target = {foreign_key}) AS found
          FROM {child_table})"""


def _codes(source_table: str) -> str:
    return f"SELECT code FROM code_values WHERE source_table = '{source_table}'"


SOURCE_REFERENCE_AUDIT = with_ctes(
    " UNION ALL ".join(
        [
            _orphan_counts_sql(
                "status", "sfrstcr", "sfrstcr_rsts_code", _codes("stvrsts")
            ),
            _orphan_counts_sql(
                "section",
                "sfrstcr",
                "[sfrstcr_term_code, sfrstcr_crn]",
                "SELECT [term_code, crn] FROM any_section",
            ),
            _orphan_counts_sql(
                "record", "sfrstcr", "sfrstcr_pidm", "SELECT sgbstdn_pidm FROM sgbstdn"
            ),
            _orphan_counts_sql(
                "college", "sgbstdn", "sgbstdn_coll_code_1", _codes("stvcoll")
            ),
            _orphan_counts_sql(
                "program", "sgbstdn", "sgbstdn_program_1", _codes("smrprle")
            ),
            _orphan_counts_sql(
                "hold_type", "sprhold", "sprhold_hldd_code", _codes("stvhldd")
            ),
            _orphan_counts_sql(
                "student",
                "student_term_level",
                "student_id",
                "SELECT student_id FROM student",
            ),
            _orphan_counts_sql(
                "calendar", "student_term_level", "term_id", _codes("term")
            ),
            _orphan_counts_sql(
                "prospect",
                "prospect_exam",
                "sis_system_id",
                "SELECT sis_system_id FROM student",
            ),
        ]
    )
)

WAREHOUSE_RECONCILIATION = with_ctes("""
    SELECT student_id, term_code, registrar_load, warehouse_load,
           CASE WHEN warehouse_load IS NULL THEN 'registrar_only'
                WHEN registrar_load IS NULL THEN 'warehouse_only' ELSE 'load_differs' END AS finding
    FROM (SELECT student_id, term_code, if(sum(credit_hr) >= 12, 'F', 'P') AS registrar_load
          FROM enrolled JOIN current_id USING (pidm) GROUP BY 1, 2)
    FULL JOIN (SELECT student_id, term_id AS term_code,
                      min(if(student_time_code = 'F', 'F', 'P')) AS warehouse_load
               FROM registered WHERE level_id = 'UG' GROUP BY 1, 2) USING (student_id, term_code)
    WHERE registrar_load IS DISTINCT FROM warehouse_load""")

STALE_CREDIT_AUDIT = with_ctes("""
    SELECT *, reported_credits >= 12 AND held_credits < 12 AS wrongly_full_time
    FROM (SELECT pidm, term_code, coalesce(max(credits), 0)::DECIMAL(17, 3) AS reported_credits,
                 coalesce(sum(credit_hr) FILTER (in_scope AND sits), 0)::DECIMAL(17, 3)
                     AS held_credits
          FROM term_load JOIN decided USING (pidm, term_code) GROUP BY pidm, term_code)
    WHERE reported_credits <> held_credits""")

RACE_RULE_CROSSWALK = with_ctes(f"""
    SELECT race_desc, ethnicity, count(*) AS n_persons,
           count(*) / sum(count(*)) OVER (PARTITION BY race_desc) AS share
    FROM current_id JOIN ({RACE_FROM_CODES}) USING (pidm)
    JOIN ({ETHNICITY_FROM_FLAGS}) USING (student_id) GROUP BY race_desc, ethnicity""")

"""Shared DuckDB SQL definitions for the reference queries that tests compare job output against.

The queries favour obvious correctness over performance.
"""

import re
from collections.abc import Mapping

from rollbook import rules


def recode_sql(
    expr: str, mapping: Mapping[str, str], fallback: str | None = None
) -> str:
    cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
    return f"CASE {expr} {cases} ELSE {fallback or expr} END"


def merged_college_code_sql(code: str, fallback: str | None = None) -> str:
    return recode_sql(code, rules.COLLEGE_CODE_MERGERS, fallback)


def merged_college_name_sql(name: str) -> str:
    return recode_sql(name, rules.COLLEGE_NAME_MERGERS)


def code_lookup_sql(source_table: str, code: str, column: str = "description") -> str:
    predicate = f"source_table = '{source_table}' AND code = {code}"
    return f"(SELECT {column} FROM code_values WHERE {predicate})"


def parse_gpa_sql(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, ' *([0-9]+\.?[0-9]*|\.[0-9]+) *') "
        f"AND try_cast({expr} AS DOUBLE) < 100 THEN try_cast({expr} AS DECIMAL(22, 20)) END"
    )


def truncated_listagg_sql(relation: str, keys: str, order_by: str, alias: str) -> str:
    """Return SQL that concatenates ``item`` from ``relation`` per key, truncated to 4000 bytes."""
    return f"""
    SELECT {keys},
           CASE WHEN max(through) - 2 <= 4000 THEN string_agg(item, ', ' ORDER BY through)
                ELSE concat(string_agg(item || ', ', '' ORDER BY through)
                            FILTER (through + 3 <= 4000), '...') END AS {alias}
    FROM (SELECT *, sum(strlen(item) + 2)
                    OVER (PARTITION BY {keys} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS through
          FROM {relation})
    GROUP BY {keys}"""


# CTEs in dependency order. Each may reference those defined before it.
CTE_DEFINITIONS = {
    "registration": """
        SELECT sfrstcr_pidm AS pidm, sfrstcr_term_code AS term_code, sfrstcr_crn AS crn,
               sfrstcr_credit_hr AS credit_hr, sfrstcr_rsts_code AS rsts_code,
               sfrstcr_camp_code AS camp_code, sfrstcr_levl_code AS levl_code,
               sfrstcr_rsts_date AS rsts_date, sfrstcr_activity_date AS activity_date,
               (levl_code = 'UG' AND camp_code <> 'XXX') IS TRUE AS in_scope,
               code IS NOT NULL AS known_status, (incl_sect_enrl = 'Y') IS TRUE AS sits,
               (rsts_code = 'WL') IS TRUE AS waits
        FROM sfrstcr
        LEFT JOIN code_values ON source_table = 'stvrsts' AND code = sfrstcr_rsts_code""",
    "classified": """
        SELECT *, if(sits, 'Y', if(waits, 'WL', 'N')) AS enrl_status
        FROM registration WHERE in_scope AND known_status""",
    "enrolled": "FROM registration WHERE in_scope AND sits",
    "decided": """
        FROM registration
        QUALIFY 1 = row_number() OVER (
            PARTITION BY pidm, term_code, crn
            ORDER BY rsts_date DESC, activity_date DESC, rsts_code DESC, credit_hr DESC,
                     camp_code DESC, levl_code DESC)""",
    "term_load": """
        SELECT pidm, term_code, count(*) AS enrolled_rows, sum(credit_hr)::DECIMAL(17, 3) AS credits
        FROM enrolled GROUP BY ALL""",
    "any_section": """
        SELECT ssbsect_term_code AS term_code, ssbsect_crn AS crn, ssbsect_subj_code AS subject,
               ssbsect_crse_numb AS course_number, ssbsect_ssts_code AS ssts_code,
               ssbsect_max_enrl AS max_enrl
        FROM ssbsect""",
    "active_section": """
        SELECT *, subject || course_number AS course,
               nullif(subject || coalesce(course_number, ''), '') AS item
        FROM any_section WHERE ssts_code = 'A'""",
    "course_taken": """
        SELECT DISTINCT pidm, term_code, course
        FROM enrolled JOIN active_section USING (term_code, crn) WHERE course IS NOT NULL""",
    "student_record": """
        SELECT sgbstdn_pidm AS pidm, sgbstdn_term_code_eff AS effective_term,
               sgbstdn_stst_code AS stst_code, sgbstdn_styp_code AS styp_code,
               sgbstdn_levl_code AS levl_code, sgbstdn_coll_code_1 AS coll_code,
               sgbstdn_program_1 AS program_code, sgbstdn_resd_code AS resd_code
        FROM sgbstdn""",
    "cohort": """
        SELECT r.*, term_code, enrolled_rows, credits
        FROM student_record r JOIN term_load l ON r.pidm = l.pidm AND effective_term = term_code
        WHERE stst_code = 'AS' AND styp_code = 'F'""",
    "fall_cohort": """
        FROM cohort JOIN range(2012, 2022) falls(entry_year) ON term_code = entry_year || '40'""",
    "placement_attempt": """
        SELECT sortest_pidm AS pidm, regexp_replace(sortest_tesc_code, 'N$', '') AS test_code,
               sortest_test_score AS score, sortest_test_date AS test_date
        FROM sortest
        WHERE sortest_tesc_code IN ('A01', 'A02', 'A02N', 'A05', 'ALEKS', 'ALEKSN', 'CPTW')""",
    "typed_hold": """
        SELECT sprhold_pidm AS pidm, code AS hold_type, sprhold_release_ind AS release_ind,
               sprhold_from_date AS from_date, sprhold_to_date AS to_date, description,
               (reg_hold_ind = 'Y') IS TRUE AS blocks_registration,
               (grad_hold_ind = 'Y') IS TRUE AS blocks_graduation
        FROM sprhold JOIN code_values ON source_table = 'stvhldd' AND code = sprhold_hldd_code""",
    "blocking_hold": """
        FROM typed_hold WHERE release_ind = 'N' AND (blocks_registration OR blocks_graduation)""",
    "aid_offer": """
        SELECT rpratrm_pidm AS pidm, rpratrm_period AS term_code, rpratrm_fund_code AS fund_code,
               rpratrm_offer_amt AS offer_amt
        FROM rpratrm""",
    "pell_offer": "FROM aid_offer WHERE fund_code = 'FPELL' AND offer_amt > 0",
    "assigned_block": """
        SELECT pidm, sfrblpa_term_code AS term_code, sfrblpa_blck_code AS block_code
        FROM person_details WHERE source_table = 'sfrblpa'""",
    "current_name": """
        FROM person_details WHERE source_table = 'spriden' AND spriden_change_ind IS NULL""",
    "current_id": """
        SELECT pidm, min(spriden_id) AS student_id
        FROM current_name WHERE spriden_id IS NOT NULL GROUP BY pidm""",
    "first_gen_entry": """
        SELECT pidm, attribute_value FROM person_details
        WHERE (source_table, table_name, attribute_name, seq)
              IS NOT DISTINCT FROM ('student_attribute', 'SPBPERS', 'FIRST_GEN_STUDENT', 1)""",
    "ap_comment": """
        SELECT pidm, shrtmcm_comment AS comment,
               replace(shrtmcm_comment[11:], ' test score -', '') AS result
        FROM person_details WHERE source_table = 'shrtmcm' AND contains(shrtmcm_comment, 'AP')""",
    "registered": """
        FROM student_term_level WHERE is_registered AND primary_major_campus_id <> 'XXX'""",
    "best_exam": """
        SELECT sis_system_id, max(highest_exam_score) FILTER (exam_code = 'ACT') AS act_score,
               max(highest_exam_score) FILTER (exam_code = 'SATR') AS sat_score
        FROM prospect_exam WHERE exam_code IN ('ACT', 'SATR') AND sis_system_id IS NOT NULL
        GROUP BY ALL""",
}


def with_ctes(query: str) -> str:
    """Prepend the CTEs that ``query`` references, directly or transitively."""
    required_ctes: list[str] = []
    for name, definition in reversed(CTE_DEFINITIONS.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS ({definition})")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM ({query})"
        if required_ctes
        else query
    )

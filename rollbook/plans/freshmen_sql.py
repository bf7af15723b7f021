"""DuckDB reference queries for ``freshmen``, composed from the report's component queries."""

from rollbook.plans import (
    admissions_sql,
    aid_sql,
    cohorts_sql,
    people_sql,
    schedules_sql,
)
from rollbook.plans.freshmen import REPORT_COLUMNS
from rollbook.plans.holds_sql import TERM_OPENING, hold_summaries_sql
from rollbook.students.definitions_sql import code_lookup_sql, with_ctes

_PERSON_TERM_KEYS = "pidm, term_code"
_TERM_START = (
    f"{code_lookup_sql('term', 'term_code', 'term_start_date')} + INTERVAL 8 HOUR"
)


def _profiles_sql(
    keys: list[str], term_filter: str, holds_at: str, corrected: bool
) -> str:
    course_relation = "enrolled"
    comment_relation = "(FROM member JOIN ap_comment USING (pidm))"
    term_queries = [aid_sql.TERM_PELL_AND_BLOCKS]
    if not corrected:
        course_relation = comment_relation = (
            f"(FROM enrolled SEMI JOIN member USING ({_PERSON_TERM_KEYS}) LEFT JOIN ap_comment USING (pidm))"
        )
        term_queries = [
            f"SELECT {_PERSON_TERM_KEYS}, 'Y' AS pell_award FROM pell_offer",
            "FROM assigned_block",
        ]
    prior_items = f"""(
        SELECT m.pidm, m.term_code, subject, course_number, item FROM member m
        JOIN {schedules_sql.ENROLLED_ITEMS} e ON e.pidm = m.pidm AND e.term_code < m.term_code)"""
    active_holds = f"member JOIN blocking_hold USING (pidm) WHERE {holds_at} BETWEEN from_date AND to_date"
    term_queries += [
        f"SELECT {_PERSON_TERM_KEYS}, sum(credit_hr)::DECIMAL(17, 3) AS term_registered_credits "
        f"FROM {course_relation} GROUP BY ALL",
        schedules_sql.current_lists_sql(course_relation),
        schedules_sql.prior_lists_sql(prior_items, _PERSON_TERM_KEYS),
        schedules_sql.WAITLISTED_COURSES,
        people_sql.ap_lists_sql(comment_relation, _PERSON_TERM_KEYS),
        hold_summaries_sql(active_holds, _PERSON_TERM_KEYS),
    ]
    person_queries = [
        people_sql.CURRENT_IDENTITY,
        people_sql.RACE_FROM_CODES,
        people_sql.FIRST_GENERATION_LOOKUP,
        people_sql.INSTITUTIONAL_HOURS,
        admissions_sql.PLACEMENT_SCORES_WIDE,
        f"SELECT pidm, hs_gpa, index_score FROM ({admissions_sql.ADMISSION_INDEX})",
    ]
    join_clauses = [
        f"LEFT JOIN ({query}) USING ({_PERSON_TERM_KEYS})" for query in term_queries
    ]
    join_clauses += [f"LEFT JOIN ({query}) USING (pidm)" for query in person_queries]
    return with_ctes(f"""
    WITH member AS (FROM ({cohorts_sql.INCOMING_COHORT}) WHERE {term_filter})
    SELECT {", ".join(keys + REPORT_COLUMNS)}
    FROM (SELECT * REPLACE (coalesce(race_desc, if(on_file, NULL, 'Unknown')) AS race_desc,
                            coalesce(pell_award, 'N') AS pell_award),
                 if(term_registered_credits >= 12, 'FT', 'PT') AS ft_pt_ind
          FROM (SELECT *, pidm IN (SELECT pidm FROM person_details) AS on_file FROM member)
          {" ".join(join_clauses)})""")


FRESHMEN_REPORT = _profiles_sql(
    [], "term_code = '202140'", TERM_OPENING, corrected=False
)

FRESHMEN_REPORT_CORRECTED = _profiles_sql(
    ["pidm"], "term_code = '202140'", TERM_OPENING, corrected=True
)

FRESHMEN_COHORT_BACKFILL = _profiles_sql(
    ["term_code", "pidm"], "true", _TERM_START, corrected=True
)

FRESHMEN_CREDIT_INFLATION = with_ctes("""
    SELECT pidm, term_code, count(*) AS ap_comments, credits AS true_credits,
           sum(credits)::DECIMAL(17, 3) AS reported_credits,
           (credits < 12 AND sum(credits) >= 12) IS TRUE AS wrongly_full_time
    FROM cohort JOIN ap_comment USING (pidm)
    GROUP BY pidm, term_code, credits HAVING count(*) >= 2""")

FRESHMEN_OUTREACH_LIST = with_ctes(f"""
    WITH member AS (FROM cohort WHERE term_code = '202140'),
    so_far AS (
        FROM enrolled JOIN active_section USING (term_code, crn) WHERE term_code <= '202140'),
    concern AS (
        SELECT pidm, 'hold' AS reason FROM member JOIN blocking_hold USING (pidm)
        WHERE blocks_registration AND {TERM_OPENING} BETWEEN from_date AND to_date
        UNION SELECT pidm, 'part_time' FROM member WHERE coalesce(credits, 0) < 12
        UNION SELECT pidm, 'no_english' FROM member
              WHERE pidm NOT IN (SELECT pidm FROM so_far WHERE subject = 'ENGL')
        UNION SELECT pidm, 'no_math' FROM member
              WHERE pidm NOT IN (SELECT pidm FROM so_far WHERE subject = 'MATH'))
    SELECT *, (count(*) OVER (PARTITION BY pidm))::INT AS n_reasons FROM concern""")

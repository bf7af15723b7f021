"""DuckDB reference queries for ``holds``."""

from rollbook.students.definitions_sql import with_ctes

TERM_OPENING = "TIMESTAMP '2021-08-23 08:00:00'"


def hold_summaries_sql(hold_relation: str, keys: str) -> str:
    return f"""
    SELECT {keys}, if(bool_or(blocks_registration), 'Y', 'N') AS registration_holds,
           if(bool_or(blocks_graduation), 'Y', 'N') AS graduation_holds,
           count(DISTINCT nullif(description, '')) AS n_descriptions,
           string_agg(DISTINCT description, ', ' ORDER BY description)
               FILTER (description <> '') AS hold_description
    FROM {hold_relation} GROUP BY {keys}"""


HOLDS_AT_TERM_OPENING = with_ctes(
    hold_summaries_sql(
        f"blocking_hold WHERE {TERM_OPENING} BETWEEN from_date AND to_date", "pidm"
    )
)

HOLD_SPELLS = with_ctes(
    """
    WITH held AS (FROM blocking_hold WHERE blocks_registration AND from_date <= to_date),
    opener AS (
        SELECT DISTINCT pidm, from_date AS spell_start FROM held h
        WHERE NOT EXISTS (FROM held o WHERE o.pidm = h.pidm AND o.from_date < h.from_date
                                        AND o.to_date >= h.from_date))
    SELECT h.pidm, spell_start, max(to_date) AS spell_end, count(*) AS n_holds,
           count(DISTINCT hold_type) AS n_types
    FROM held h ASOF JOIN opener o ON h.pidm = o.pidm AND from_date >= spell_start GROUP BY ALL"""
)

DAILY_BLOCKED_STUDENTS = with_ctes(
    """
    SELECT morning::DATE AS as_of_date,
           count(DISTINCT pidm) FILTER (blocks_registration) AS registration_blocked,
           count(DISTINCT pidm) FILTER (blocks_graduation) AS graduation_blocked,
           count(DISTINCT pidm) AS any_blocked
    FROM generate_series(TIMESTAMP '2012-01-01 08:00:00', TIMESTAMP '2021-12-31 08:00:00',
                         INTERVAL 1 DAY) mornings(morning)
    LEFT JOIN blocking_hold ON morning BETWEEN from_date AND to_date GROUP BY morning"""
)

"""DuckDB SQL equivalents of the ``seats`` queries."""

from rollbook.students.definitions_sql import truncated_listagg_sql, with_ctes

COURSE_SEAT_DEMAND = with_ctes("""
    WITH offered AS (
        SELECT *, (SELECT count(*) FROM decided d
                   WHERE sits AND d.term_code = s.term_code AND d.crn = s.crn) AS filled
        FROM active_section s WHERE course IS NOT NULL)
    SELECT term_code, subject, course_number, sections, seats, seated, either - seated AS waiting,
           full_sections
    FROM (SELECT term_code, subject, course_number, count(*) AS sections,
                 if(bool_or(max_enrl IS NULL), NULL, sum(max_enrl))::BIGINT AS seats,
                 count(*) FILTER (filled >= max_enrl) AS full_sections
          FROM offered GROUP BY 1, 2, 3)
    JOIN (SELECT term_code, subject, course_number, count(DISTINCT pidm) FILTER (sits) AS seated,
                 count(DISTINCT pidm) FILTER (sits OR waits) AS either
          FROM offered LEFT JOIN decided USING (term_code, crn) GROUP BY 1, 2, 3)
        USING (term_code, subject, course_number)""")

WAITLIST_POSITIONS = with_ctes("""
    SELECT term_code, crn, pidm, rsts_date AS waiting_since,
           row_number() OVER (PARTITION BY term_code, crn ORDER BY rsts_date, pidm)
               AS queue_position,
           ssts_code IS NOT NULL AND (max_enrl IS NULL OR queue_position <= max_enrl - filled)
               AS can_be_seated
    FROM (SELECT *, count(*) FILTER (sits) OVER (PARTITION BY term_code, crn) AS filled
          FROM decided)
    LEFT JOIN active_section USING (term_code, crn) WHERE waits""")

WAITLIST_OUTCOMES = with_ctes(
    """
    WITH wait AS (
        SELECT *, (SELECT min(rsts_date) FROM registration r
                   WHERE sits AND (r.pidm, r.term_code, r.crn) = (w.pidm, w.term_code, w.crn)
                     AND rsts_date > began) AS ended
        FROM (SELECT pidm, term_code, crn, min(rsts_date) AS began FROM registration
              WHERE waits AND rsts_date IS NOT NULL GROUP BY ALL) w)
    SELECT term_code, subject, count(*) AS waits, count(ended) AS seated,
           median((epoch_us(ended) - epoch_us(began)) / 3600000000) AS median_hours
    FROM wait LEFT JOIN any_section USING (term_code, crn) GROUP BY term_code, subject"""
)

_TRUNCATED_ROSTERS = truncated_listagg_sql(
    "(FROM attendee WHERE item IS NOT NULL)", "term_code, crn", "item", "roster"
)

SECTION_ROSTERS = with_ctes(f"""
    WITH attendee AS (
        SELECT DISTINCT term_code, crn, pidm, nullif(student_id, '') AS item
        FROM enrolled LEFT JOIN current_id USING (pidm))
    FROM (SELECT term_code, crn, count(*) AS n_students, count(*) - count(item) AS n_unlisted
          FROM attendee GROUP BY term_code, crn)
    LEFT JOIN ({_TRUNCATED_ROSTERS}) USING (term_code, crn)""")

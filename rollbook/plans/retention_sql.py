"""DuckDB reference queries for ``retention``."""

from rollbook.students.definitions_sql import merged_college_code_sql, with_ctes

COHORT_RETENTION = with_ctes("""
    WITH followed AS (
        SELECT c.term_code AS cohort_term, years_after::INT AS years_after,
               (entry_year + years_after) || '40' AS later_fall, l.pidm IS NOT NULL AS there,
               bool_and(l.pidm IS NOT NULL)
                   OVER (PARTITION BY c.pidm, c.term_code ORDER BY years_after) AS throughout
        FROM (SELECT *, unnest(range(1, 7)) AS years_after FROM fall_cohort) c
        LEFT JOIN term_load l
            ON l.pidm = c.pidm AND l.term_code = (entry_year + years_after) || '40')
    SELECT cohort_term, years_after, count(*) AS cohort_size, count(*) FILTER (there) AS retained,
           count(*) FILTER (throughout) AS unbroken, retained / cohort_size AS retention_rate
    FROM followed WHERE later_fall IN (SELECT sfrstcr_term_code FROM sfrstcr)
    GROUP BY cohort_term, years_after""")

# Fall cohort members, and whether they enrolled in the next fall.
RETURNING_MEMBERS = """
    SELECT *, EXISTS (FROM term_load l WHERE l.pidm = c.pidm
                      AND l.term_code = (entry_year + 1) || '40') AS returned
    FROM fall_cohort c"""

RETENTION_EQUITY_GAPS = with_ctes(f"""
    WITH member AS (
        SELECT term_code AS cohort_term, returned,
               avg(returned::INT) OVER (PARTITION BY term_code) AS whole_rate,
               [EXISTS (FROM pell_offer p WHERE p.pidm = m.pidm AND p.term_code = m.term_code),
                pidm IN (SELECT pidm FROM first_gen_entry WHERE attribute_value = 'Y'),
                credits >= 12] AS flags
        FROM ({RETURNING_MEMBERS}) m)
    SELECT cohort_term, dimension, if(applies, 'Y', 'N') AS flag, count(*) AS members,
           count(*) FILTER (returned) AS retained, retained / members AS retention_rate,
           retention_rate / nullif(max(whole_rate), 0) AS rate_ratio
    FROM (SELECT *, unnest(['pell', 'first_gen', 'full_time']) AS dimension,
                 unnest(flags) AS applies
          FROM member)
    GROUP BY 1, 2, 3""")

ENROLLMENT_SPELLS = with_ctes("""
    WITH main_term AS (
        SELECT pidm, term_code, 2 * try_cast(term_code[:4] AS INT) + (term_code[5] = '4')::INT AS n
        FROM term_load WHERE regexp_full_match(term_code, '[0-9]{4}[24]0')),
    marked AS (
        SELECT *, lag(n) OVER (PARTITION BY pidm ORDER BY n) IS DISTINCT FROM n - 1 AS opens,
               lead(n) OVER (PARTITION BY pidm ORDER BY n) - n - 1 AS away
        FROM main_term)
    SELECT pidm, spell_no::INT AS spell_no,
           min(term_code) AS first_term, max(term_code) AS last_term,
           count(*)::INT AS n_terms, nullif(max(away), 0) AS terms_away
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY pidm ORDER BY n) AS spell_no FROM marked)
    GROUP BY pidm, spell_no""")

COLLEGE_CHANGE_FLOWS = with_ctes(f"""
    WITH flow AS (
        SELECT term_code, from_college, to_college, count(*) AS moves
        FROM (SELECT effective_term AS term_code, {merged_college_code_sql("coll_code")} AS to_college,
                     lag(to_college) OVER (PARTITION BY pidm ORDER BY effective_term)
                         AS from_college
              FROM student_record WHERE coll_code IS NOT NULL)
        WHERE from_college <> to_college GROUP BY ALL)
    SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
    FROM flow f LEFT JOIN flow back ON back.term_code = f.term_code
        AND back.from_college = f.to_college AND back.to_college = f.from_college""")

GATEWAY_COURSE_UPTAKE = with_ctes("""
    SELECT cohort_term, count(*) AS members, count(*) FILTER ('ENGL' IN subjects) AS took_english,
           count(*) FILTER ('MATH' IN subjects) AS took_math,
           count(*) FILTER (list_has_all(subjects, ['ENGL', 'MATH'])) AS took_both,
           took_both / members AS both_rate
    FROM (SELECT c.term_code AS cohort_term,
                 (SELECT list(subject) FROM enrolled e JOIN active_section USING (term_code, crn)
                  WHERE e.pidm = c.pidm AND e.term_code < (entry_year + 1) || '40'
                    AND course_number >= '1000') AS subjects
          FROM fall_cohort c)
    GROUP BY cohort_term""")

CREDIT_MILESTONES = with_ctes("""
    SELECT DISTINCT ON (pidm, milestone) pidm, milestone, term_code, total_credits, terms_taken
    FROM (SELECT *, (sum(coalesce(credits, 0)) OVER so_far)::DECIMAL(17, 3) AS total_credits,
                 (count(*) OVER so_far)::INT AS terms_taken
          FROM term_load WINDOW so_far AS (PARTITION BY pidm ORDER BY term_code))
    JOIN unnest([30, 60, 90, 120]) milestones(milestone) ON total_credits >= milestone
    ORDER BY term_code""")

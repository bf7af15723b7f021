"""DuckDB SQL reference queries for ``curriculum``."""

from rollbook.students.definitions_sql import with_ctes

COURSE_REPEATS = with_ctes("""
    SELECT course, count(*) AS students, count(*) FILTER (terms > 1) AS repeaters,
           sum(terms)::BIGINT AS attempts, max(terms) AS most_attempts,
           repeaters / students AS repeat_rate
    FROM (SELECT course, count(*) AS terms FROM course_taken GROUP BY course, pidm)
    GROUP BY course""")

COURSE_WITHDRAWAL_RATES = with_ctes(
    """
    WITH staying AS (
        SELECT DISTINCT pidm, term_code, course, true AS stays
        FROM decided JOIN active_section USING (term_code, crn) WHERE in_scope AND sits)
    SELECT term_code, course, count(*) AS students, count(*) - count(stays) AS withdrew,
           withdrew / students AS withdrawal_rate
    FROM course_taken LEFT JOIN staying USING (pidm, term_code, course) GROUP BY 1, 2"""
)

COURSE_PAIR_CONFLICTS = with_ctes(
    """
    WITH sized AS (
        SELECT *, count(*) OVER (PARTITION BY term_code, course) AS takers FROM course_taken)
    SELECT term_code, a.course AS course_a, b.course AS course_b, count(*) AS shared_students,
           count(*) / (max(a.takers) + max(b.takers) - count(*)) AS overlap
    FROM sized a JOIN sized b USING (pidm, term_code) WHERE a.course < b.course GROUP BY 1, 2, 3"""
)


def _extend_bundles_sql(itemsets: str) -> str:
    return f"""
    SELECT pidm, term_code, t.course, s.bundle || ', ' || t.course AS bundle,
           n_courses + 1 AS n_courses
    FROM {itemsets} s JOIN course_taken t USING (pidm, term_code) WHERE t.course > s.course
    QUALIFY count(*) OVER (PARTITION BY s.bundle, t.course)
            >= greatest(5, (SELECT schedules FROM total) / 1000)"""


COURSE_BUNDLES = with_ctes(
    f"""
    WITH total AS (SELECT count(DISTINCT (pidm, term_code)) AS schedules FROM course_taken),
    ones AS (SELECT *, course AS bundle, 1 AS n_courses FROM course_taken),
    twos AS ({_extend_bundles_sql("ones")}), threes AS ({_extend_bundles_sql("twos")}), fours AS ({_extend_bundles_sql("threes")})
    SELECT bundle, n_courses, count(*) AS n_schedules,
           count(*) / (SELECT schedules FROM total) AS support
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY bundle, n_courses"""
)

COURSE_FLOW_RANK = with_ctes("""
    WITH RECURSIVE numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY pidm ORDER BY term_code) AS nth
        FROM course_taken),
    flow AS (
        SELECT a.course AS src, b.course AS dst, count(*) AS weight
        FROM numbered a JOIN numbered b ON a.pidm = b.pidm AND b.nth = a.nth + 1
        WHERE a.course <> b.course GROUP BY 1, 2),
    share AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS part FROM flow),
    node AS (
        SELECT course, count(*) OVER () AS n, course NOT IN (SELECT src FROM flow) AS dead_end
        FROM (SELECT DISTINCT course FROM course_taken)),
    walk(step, course, score) AS (
        SELECT 0, course, 1 / n FROM node
        UNION ALL
        SELECT step + 1, course,
               0.15 / n + 0.85 * (coalesce(passed, 0) + sum(if(dead_end, score, 0)) OVER () / n)
        FROM walk JOIN node USING (course)
        LEFT JOIN (SELECT dst AS course, sum(score * part) AS passed
                   FROM walk JOIN share ON src = walk.course GROUP BY dst) USING (course)
        WHERE step < 20)
    SELECT course, (SELECT coalesce(sum(weight), 0)::BIGINT FROM flow WHERE dst = course) AS inflow,
           score
    FROM walk WHERE step = 20""")

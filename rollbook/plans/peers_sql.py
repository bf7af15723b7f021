"""DuckDB reference queries that compute exact results for ``peers``."""

from rollbook.students.definitions_sql import with_ctes

CLASSMATE_GROUPS = with_ctes("""
    WITH RECURSIVE seat AS (SELECT DISTINCT term_code, crn, pidm FROM enrolled),
    link AS (
        SELECT term_code, a.pidm AS one, b.pidm AS other
        FROM seat a JOIN seat b USING (term_code, crn)
        WHERE a.pidm <> b.pidm GROUP BY 1, 2, 3 HAVING count(*) >= 3),
    reach(term_code, pidm, root) AS (
        SELECT term_code, one, one FROM link GROUP BY 1, 2 HAVING one < min(other)
        UNION
        SELECT term_code, other, root FROM reach JOIN link USING (term_code) WHERE one = pidm)
    SELECT term_code, pidm, min(root) AS group_pidm,
           count(*) OVER (PARTITION BY term_code, min(root)) AS group_size
    FROM reach GROUP BY term_code, pidm""")

# All candidate pairs for ``similar_course_histories``: those with at least one course in common.
ALL_HISTORY_SIMILARITIES = with_ctes("""
    WITH past AS (
        SELECT *, count(*) OVER (PARTITION BY pidm) AS size
        FROM (SELECT DISTINCT pidm, course FROM course_taken WHERE term_code <= '202140')
        QUALIFY size >= 10)
    SELECT a.pidm, b.pidm AS peer_pidm,
           count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM past a JOIN past b USING (course)
    WHERE a.pidm <> b.pidm AND a.pidm IN (SELECT pidm FROM enrolled WHERE term_code = '202140')
    GROUP BY 1, 2""")

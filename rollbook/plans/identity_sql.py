"""DuckDB reference queries for ``identity``."""

from rollbook.students.definitions_sql import with_ctes

IDENTITY_CLUSTERS = """
    WITH RECURSIVE known AS (
        SELECT pidm, nullif(spriden_id, '') AS id FROM person_details
        WHERE source_table = 'spriden'),
    reach(pidm, other) AS (
        SELECT DISTINCT pidm, pidm FROM known
        UNION
        SELECT r.pidm, b.pidm
        FROM reach r JOIN known a ON a.pidm = r.other JOIN known b ON a.id = b.id)
    SELECT pidm, min(other) AS cluster_pidm, count(*) AS cluster_size FROM reach GROUP BY pidm"""

# DuckDB's edit distance counts bytes, so check for a single edit at each character position.
DUPLICATE_PERSON_CANDIDATES = with_ctes("""
    WITH person AS (
        SELECT pidm, birth_date, lower(trim(spriden_last_name, ' ')) AS family,
               lower(trim(spriden_first_name, ' ')) AS given
        FROM current_name JOIN student ON spriden_id = student_id
        WHERE family <> '' AND given <> '')
    SELECT a.pidm AS pidm_a, b.pidm AS pidm_b, min(a.given <> b.given)::INT AS name_distance
    FROM person a JOIN person b USING (birth_date, family)
    WHERE a.pidm < b.pidm AND list_bool_or([
        a.given[:n] = b.given[:n] AND (a.given[n + 2:] IN (b.given[n + 1:], b.given[n + 2:])
                                       OR a.given[n + 1:] = b.given[n + 2:])
        FOR n IN range(length(a.given) + 1)])
    GROUP BY a.pidm, b.pidm""")

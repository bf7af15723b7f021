"""DuckDB reference query for the final result of the ``seats`` job."""

from rollbook.students.definitions_sql import with_ctes

STREAM_SECTION_SEATS = with_ctes(
    """
    SELECT term_code, crn, count(*) FILTER (sits) AS seated,
           count(*) FILTER (waits AND NOT sits) AS waiting, max(max_enrl) - seated AS seats_left
    FROM decided LEFT JOIN any_section USING (term_code, crn) GROUP BY term_code, crn"""
)

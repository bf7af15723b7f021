"""DuckDB reference query for the current registrations table built by ``loads``."""

from rollbook.students.definitions_sql import with_ctes

REGISTRATION_UPSERT = with_ctes(
    "SELECT * EXCLUDE (in_scope, known_status, sits, waits) FROM decided"
)

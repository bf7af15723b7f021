"""Tests for the cleanup of temporary tables."""

from rollbook.scratch import materialize, materialize_and_clean_up, short_lived_tables
from rollbook.sources.files import is_folder


def test_removes_only_tables_created_within_scope(spark):
    table_dirs = {}

    def track_table(name: str, df):
        table_dirs[name] = df.inputFiles()[0].rpartition("/")[0]
        return df

    def get_existing_tables() -> set[str]:
        return {name for name, path in table_dirs.items() if is_folder(spark, path)}

    outer_df = track_table("before", materialize(spark.range(3), "numbers"))
    with short_lived_tables(spark):
        result_df = materialize_and_clean_up(
            spark, lambda: track_table("step", materialize(outer_df, "step")), "end"
        )
        assert track_table("result", result_df).count() == 3
        assert get_existing_tables() == {"before", "result"}
    assert get_existing_tables() == {"before"}

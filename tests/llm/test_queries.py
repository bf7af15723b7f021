"""Check exact corpus jobs against reference SQL, and the query plans of JVM-only jobs."""

import duckdb
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.__main__ import main
from tests.support import assert_results_equal, get_reference_sql


@pytest.mark.parametrize("job", [queries.duplicate_groups, queries.url_verdicts])
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        expected = pa.table(conn.sql(get_reference_sql(job)))
    assert_results_equal(job(spark, sample), expected)


@pytest.mark.parametrize("job", [queries.contaminated_documents, queries.url_verdicts])
def test_plan_is_jvm_only_with_single_scan(spark, sample, capsys, job):
    job(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    slow_operators = ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
    assert not [operator for operator in slow_operators if operator in plan]
    assert plan.count("documents.parquet") + plan.count("pages.parquet") == 1
    assert "html" not in plan


def test_cli_lists_and_runs_jobs(spark, sample, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85% of their" in " ".join(capsys.readouterr().out.split())
    main(["url_verdicts", "--source", sample, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 250

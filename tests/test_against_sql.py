"""Compare every job that has an exact SQL equivalent against its reference query.

Each job runs on the sample tables, on messy tables with large-input plans, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.jobs import discover_jobs
from tests.support import (
    LARGE_INPUT_CONF,
    assert_results_equal,
    run_sql,
    get_reference_sql,
    write_source,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def sources(data_root, messy_source, tmp_path_factory):
    empty_source = write_source(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_root / "sf0.01"),
        "messy": messy_source,
        "empty": empty_source,
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_job(name, tables):
        session = spark.newSession()
        for key, value in LARGE_INPUT_CONF.items() if tables == "messy" else ():
            session.conf.set(key, value)
        return JOBS_WITH_SQL[name](session, sources[tables]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, sources, name, tables):
    expected = run_sql(get_reference_sql(JOBS_WITH_SQL[name]), sources[tables])
    assert expected.num_rows > 0 or tables == "empty"
    assert_results_equal(results[name, tables].result(), expected)

import os
from pathlib import Path

import pytest

from rollbook.session import build_session
from tests.college import College
from tests.messy import generate_messy_tables
from tests.support import LARGE_INPUT_CONF, session_settings, sorted_rows, write_source


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Use a time zone with DST to catch accidental conversions from local time to instants.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def college():
    return College()


@pytest.fixture
def run(spark, college, tmp_path):
    """Provide a function that runs a job on the test's ``college`` and returns the sorted rows."""
    return lambda job, **options: sorted_rows(
        job(spark, college.write(tmp_path), **options)
    )


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request):
    """Run a test once with the default query plans and once with the large-input plans."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")

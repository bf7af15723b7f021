import random

import pytest


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the directory containing the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")

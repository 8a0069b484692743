import os
from pathlib import Path

import pytest

from shelfweek.session import get_session
from tests.builders import write_tables
from tests.plans import NO_BROADCAST_CONF

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "shelfweek tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on input tables passed as lists of rows."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(NO_BROADCAST_CONF)

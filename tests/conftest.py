import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from martwright.session import build_session, overridden
from tests.awkward import generate_edge_case_tables
from tests.builders import write_extract

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny stages, so the optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight saving time zone, which must not affect results."""
    session = build_session(
        "martwright tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(overridden(spark, overrides))


def _test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(_test_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(_test_data_dir() / "sf0.1")


@pytest.fixture(scope="session")
def extract_of(spark, tmp_path_factory):
    """Return a factory that writes the given rows as a new extract and returns its directory.

    Tables that are not specified are written empty.
    """
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), tables)


@pytest.fixture(scope="session")
def awkward(extract_of) -> str:
    return extract_of(**generate_edge_case_tables(seed=1))

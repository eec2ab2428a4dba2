import os
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closecast.operators.series import BLOCK_ROWS_SETTING
from tests import market
from tests.support import Dataset, session_settings

SMALL_BLOCK_ROWS = 150


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "4g")
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to verify that wall-clock times don't depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return market.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return market.write_market(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture
def small_blocks(spark):
    """Reduce the block size to split the longer synthetic series, so that both parts of a `Series` have rows."""
    with session_settings(spark, {BLOCK_ROWS_SETTING: SMALL_BLOCK_ROWS}):
        yield


@pytest.fixture(scope="module", params=["sample", "awkward"])
def dataset(request, spark):
    """Yield a `Dataset` for the unmodified sample tables, then for the edge-case tables with long series split.

    The jobs in the test module's `JOBS_UNDER_TEST` run concurrently, because small jobs spend most of their time waiting.
    """
    session = spark.newSession()
    if request.param == "awkward":
        session.conf.set(BLOCK_ROWS_SETTING, SMALL_BLOCK_ROWS)
    with closing(
        Dataset(session, request.getfixturevalue(f"{request.param}_dir"))
    ) as results:
        results.start(request.module.JOBS_UNDER_TEST)
        yield results

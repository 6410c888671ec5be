"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import write_input_file, settings
from thermopeak.operators.slices import MIN_SLICE_ROWS_SETTING
from thermopeak.session import build_session
from thermopeak.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC session to expose any dependence on the session time zone."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Generated code is too short-lived in tests to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_input_file(folder, table, [])
    return str(folder)


@pytest.fixture(scope="module")
def small_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that even small groups span multiple slices."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "16"}):
        yield


@pytest.fixture(scope="module")
def side_by_side(request) -> Iterator[Callable[[Callable], dict[object, Future]]]:
    """Yield a function that submits a check to a thread pool for each selected ``case`` in the module.

    Jobs on small inputs leave most cores idle, so running them concurrently is several times faster.
    """
    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield lambda check: {case: pool.submit(check, case) for case in cases}
    pool.shutdown(cancel_futures=True)

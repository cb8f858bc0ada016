import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spendwright.session import session_builder
from spendwright.sources.store import Store
from tests import tangled
from tests.builders import build_store


@pytest.fixture(scope="session")
def spark():
    """Create a session with one task retry and a large UTC offset to expose time zone bugs."""
    session = (
        session_builder("spendwright-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def tangled_data(tmp_path_factory) -> str:
    return tangled.write(tmp_path_factory.mktemp("tangled"))


@pytest.fixture(scope="session")
def sample_store(spark, sample_data, tmp_path_factory) -> Store:
    return build_store(spark, sample_data, tmp_path_factory.mktemp("sample-store"))


@pytest.fixture(scope="session")
def tangled_store(spark, tangled_data, tmp_path_factory) -> Store:
    return build_store(spark, tangled_data, tmp_path_factory.mktemp("tangled-store"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def started_cases():
    with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:
        yield pool, {}


@pytest.fixture
def side_by_side(request, started_cases) -> Callable:
    """Run the parametrized cases of a test concurrently.

    ``side_by_side(func)`` returns ``func(name)`` for the current case's ``name`` parameter. Small
    Spark jobs leave most cores idle, so the first case submits all selected cases to a thread pool.
    """
    pool, futures = started_cases

    def get_result(func: Callable):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(func, case.callspec.params["name"])
        return futures.pop(request.node).result()

    return get_result

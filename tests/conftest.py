import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Fail on implicit cross joins, including joins whose condition is optimised away.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with build_session("reelrank tests", config) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to generated data with learnable preferences and full-length ranked lists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def follows_tastes(data_dir, sample_dir) -> bool:
    """Return whether the ratings in ``data_dir`` contain a signal that a model can learn."""
    return data_dir == sample_dir


@pytest.fixture(scope="session")
def result_of(request, spark, data_dir):
    """Return a function that runs a job on ``data_dir`` and caches the result across tests.

    On small tables, runtime is dominated by planning and waiting, so the jobs in the selected
    tests' ``job`` parameter run concurrently up front. A failed job is rerun by its own test.
    """
    run_cached = functools.cache(lambda job: job(spark, data_dir).toArrow())
    tests = [test for test in request.session.items if "result_of" in test.fixturenames]
    with ThreadPoolExecutor(6) as pool:
        for job in filter(
            None, dict.fromkeys(test.callspec.params.get("job") for test in tests)
        ):
            pool.submit(run_cached, job)
    return run_cached

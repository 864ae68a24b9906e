import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from panelmend.cli import JOBS
from panelmend.operators.skew import SMALL_GROUP_ROWS_SETTING
from panelmend.session import build_session
from tests.made_up import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than 1/12 of the rows as a hot key, regardless of table size."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(SMALL_GROUP_ROWS_SETTING, "1")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    yield
    spark.conf.unset(SMALL_GROUP_ROWS_SETTING)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def finished_runs() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def result_of(spark, request, finished_runs) -> Callable[[str, str], pa.Table]:
    """Return a function that gets a job's result for a data directory, cached per test session.

    Jobs for all selected cases of the requesting test run concurrently, since a single job leaves
    cores idle.
    """

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    def get_result(name: str, data_dir: str) -> pa.Table:
        cases = (
            test for test in request.session.items if test.function is request.function
        )
        pending = {
            (test.callspec.params["name"], data_dir) for test in cases
        } - finished_runs.keys()
        with ThreadPoolExecutor(6) as pool:
            finished_runs.update(
                {key: pool.submit(run_job, *key) for key in sorted(pending)}
            )
        return finished_runs[name, data_dir].result()

    return get_result

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from tests.handmade import populate_lake
from tests.support import TinyLake, physical_plan
from zonekit import build_session
from zonekit.__main__ import discover_jobs

# Each example is a full table of cases, so a few examples give good coverage.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The tests are too short to benefit from the JVM's optimizing JIT compiler.
SHORT_RUN_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="what to compare the jobs on: 'handmade', 'empty' or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or ["handmade", "sf0.001"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def shared_tables():
    """Return the directory containing the generated tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    if request.param not in ("handmade", "empty"):
        return str(request.getfixturevalue("shared_tables") / request.param)
    lake = TinyLake(spark, tmp_path_factory.mktemp(request.param))
    if request.param == "handmade":
        populate_lake(lake)
    return lake.data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_home = tmp_path_factory.mktemp("derby")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={derby_home} {SHORT_RUN_JVM}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the jobs for the module's selected tests concurrently and return futures by job name."""
    cases = [item for item in request.session.items if item.module is request.module]
    job_names = {
        case.callspec.params["job"] for case in cases if "job" in case.fixturenames
    }

    def run_job(name):
        return discover_jobs()[name](spark, data_dir).toArrow()

    # Run streaming jobs serially: starting Spark's first streaming queries is not thread-safe.
    streaming_jobs = {
        name for name, job in discover_jobs().items() if ".streaming." in job.__module__
    }
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        return {
            name: (streaming_pool if name in streaming_jobs else batch_pool).submit(
                run_job, name
            )
            for name in sorted(job_names)
        }


@pytest.fixture
def tiny(spark, tmp_path):
    """Return a data lake with empty input tables for the test to populate."""
    return TinyLake(spark, tmp_path)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each table the test writes, including temporary tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans

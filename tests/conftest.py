"""Shared Spark session and test data fixtures."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.cli import discover_jobs
from starloom.session import build_session
from starloom.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests import made_up
from tests.support import data_folder, collect_rows


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST transitions, which must not affect any result."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session that forces large-data plans by disabling broadcasts and limiting task size."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(TASK_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    """Parametrize a test over the small-data and large-data query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small input tables of edge cases and return their folder."""
    folder = tmp_path_factory.mktemp("odd-tables")
    made_up.write_tables(folder, made_up.make_edge_case_tables())
    return str(folder)


@pytest.fixture(scope="session")
def folders(odd_dir):
    return {
        "odd": odd_dir,
        "sf0.001": data_folder("sf0.001"),
        "sf0.01": data_folder("sf0.01"),
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, folders):
    """Parametrize a test over the sf0.01 and edge-case datasets."""
    return folders[request.param]


@pytest.fixture(scope="module")
def pending_jobs(request, spark, folders):
    """Submit the jobs named by the `job` markers of the module's selected tests to a thread pool."""

    def run_job(name, folder):
        return collect_rows(discover_jobs()[name](spark, folder))

    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(
            run_job, marker.args[0], folders[item.callspec.params["data_dir"]]
        )
        for item in request.session.items
        if item.module is request.module and (marker := item.get_closest_marker("job"))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def found(request, pending_jobs, data_dir):
    """Wait for the job named by the test's `job` marker and return its rows for `data_dir`."""
    return pending_jobs[request.node.nodeid].result()

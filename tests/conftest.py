import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from playledger.session import build_session
from playledger.sources.changelog import ChangeLog
from tests.awkward import generate_edge_case_feeds
from tests.builders import make_studio, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving and a half-hour offset to expose time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On tiny datasets, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with automatic broadcast joins disabled, to exercise the plans used on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture
def studio(spark):
    """Return a factory that builds a Studio from each feed's records. Omitted feeds are empty."""
    return partial(make_studio, spark)


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run ``check(name)`` concurrently for all selected cases of a test and report the current case's outcome.

    Jobs on tiny datasets are dominated by single-threaded planning, so this makes the suite several times faster.
    """

    def run(check):
        if request.function not in finished_cases:
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.obj is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                finished_cases[request.function] = {
                    name: pool.submit(check, name) for name in names
                }
        finished_cases[request.function][request.node.callspec.params["name"]].result()

    return run


@pytest.fixture
def parts_read(monkeypatch):
    """Record the partitions requested from each change log, keyed by directory name. None means all partitions."""
    requested_parts = defaultdict(set)
    original_read = ChangeLog.read

    def spy_read(log, before=None, parts=None):
        requested_parts[log.versions.path.rpartition("/")[2]] |= (
            {None} if parts is None else set(parts)
        )
        return original_read(log, before, parts)

    monkeypatch.setattr(ChangeLog, "read", spy_read)
    return requested_parts

"""Spark session and input data fixtures shared by all tests."""

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from shelfcast.session import build_session
from shelfcast.sources import files
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": tmp_path_factory.mktemp("checkpoints"),
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
            "spark.ui.showConsoleProgress": False,
            "spark.driver.memory": "6g",
            # The tests run many tiny queries, for which the JVM's optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that plans queries as if tables were very large, in a time zone where DST skips midnight."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "America/Havana")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_chain(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_chain(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return shops.write_inputs(
        tmp_path_factory.mktemp("messy"), **shops.make_messy_tables()
    )


@pytest.fixture(scope="module")
def scalable_plans_only():
    """Fail any action or write that plans a Cartesian or nested loop join, scalar Python UDF or unpartitioned window."""
    unscalable_pattern = re.compile(
        r"CartesianProduct|NestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
    )

    def with_plan_check(action):
        def wrapper(df, *args):
            match = unscalable_pattern.search(
                df._jdf.queryExecution().executedPlan().toString()
            )
            assert not match, f"The plan does not scale: {match.group()}"
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture
def despite_stops(monkeypatch):
    """Retry a job to completion, injecting one failure before each marker write and one during each manifest write."""
    failed_writes = set()

    def fail_first_attempt(write):
        def wrapper(session, path, *content):
            # Ignore run IDs, which change on every attempt, so a retried manifest counts as the same write.
            write_key = path, *(
                re.sub(rb"run=[\w-]+", b"", payload) for payload in content
            )
            if write_key not in failed_writes:
                failed_writes.add(write_key)
                if content:
                    write(session, path, content[0][:9])
                raise InterruptedError("stopped by the test")
            write(session, path, *content)

        return wrapper

    def run_with_retries(job):
        with monkeypatch.context() as patch:
            for name in ("touch", "write_bytes"):
                patch.setattr(files, name, fail_first_attempt(getattr(files, name)))
            while True:
                failure_count = len(failed_writes)
                try:
                    return job()
                except (InterruptedError, StreamingQueryException):
                    if len(failed_writes) == failure_count or failure_count > 200:
                        raise

    yield run_with_retries
    assert failed_writes

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from batchmine.plans.small import local_table
from batchmine.session import build_session
from batchmine.sources.filesystem import HadoopFileSystem
from batchmine.sources.store import Store
from tests.support import LARGE_DATA_CONF, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Fail any plan that contains a join without a join key.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("batchmine-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def table(spark):
    """Build a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: local_table(spark, rows, schema)


@pytest.fixture
def as_if_huge(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def results_of(monkeypatch):
    """Spy on a function in a module and record its return values."""

    def spy(module, name):
        results, original_fn = [], getattr(module, name)

        def wrapper(*args, **kwargs):
            results.append(original_fn(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that injects a failure just before or after the nth store commit takes effect."""
    original_publish = HadoopFileSystem.publish

    @contextmanager
    def inject_commit_failure(nth, after=False):
        attempts = itertools.count(1)

        def failing_publish(fs, path, content):
            should_fail = next(attempts) == nth
            if after or not should_fail:
                original_publish(fs, path, content)
            if should_fail:
                raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(HadoopFileSystem, "publish", failing_publish)
            yield

    return inject_commit_failure

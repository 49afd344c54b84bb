"""Shared pytest fixtures for the Spark session and test tables."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from probelake.sources.versions import CommitLog
from tests.awkward import write_edge_case_tables
from tests.building import SCHEMAS, add_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC, with DST, to catch code that depends on the session time zone.
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
    )
    # Start Spark outside the repo so Python workers cannot import the library, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_parquet_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before `failing_step` is committed."""

    @contextmanager
    def inject_commit_failure(failing_step: int):
        original_commit = CommitLog.commit

        def commit_or_fail(self, step, **metadata):
            if step == failing_step:
                raise InterruptedError
            original_commit(self, step, **metadata)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CommitLog, "commit", commit_or_fail)
            yield

    return inject_commit_failure

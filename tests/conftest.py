"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from tests.support.odd_dataset import write_edge_case_dataset
from yieldgap.session import build_session

JVM_OPTIONS = (
    "-Xmn400m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "3g",
        # Tests run many short queries, which don't benefit from the optimizing JIT or a large young generation.
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    # Start outside the repo so that, as on a cluster, Python workers cannot import the package from the
    # working directory. Failed tasks are retried once.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*,2]", conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of a few dozen indices."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Generate a small edge-case dataset with ties, nulls, duplicates and corrupt workbooks."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

import os
import tempfile

import pytest

from pitchside.session import get_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitchside-test-")
    s = get_session(
        "local[4]",
        app="pitchside-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
            "pitchside.warehouse": os.path.join(scratch, "warehouse"),
        },
    )
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pitchside-run-")

import os
import tempfile

import pytest

from dayclose.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dayclose-tests",
                            extra={"spark.sql.shuffle.partitions": "8",
                                   "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dayclose-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dayclose-test-")

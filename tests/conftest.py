import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from postflow.session import build_session

    state = tempfile.mkdtemp(prefix="postflow-tests-")
    session = build_session(master="local[4]", app_name="postflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": state,
                                   "spark.driver.memory": "4g",
                                   "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")

import os
import tempfile

import pytest

from strata.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="strata-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    # Tests own their session, so they name the checkpoint and output folders.
    session = build_session(
        master="local[4]", app="strata-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.strata.output.dir": os.path.join(scratch, "out"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

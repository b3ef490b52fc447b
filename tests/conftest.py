import os
import tempfile

import pytest

from roomsense.session import build_session
from tests.frames import duck_connection

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str = "0.01") -> str:
    return f"{DATA_ROOT}/sf{sf}"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app="roomsense-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roomsense-tests-"))
    yield session


@pytest.fixture(scope="session")
def base():
    return data_dir("0.01")


@pytest.fixture(scope="session")
def duck(base):
    return duck_connection(base)

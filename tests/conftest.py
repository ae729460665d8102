import os
import tempfile
import time

import pytest

from eddy.session import build_session


os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="eddy-tests-")
    session = build_session(
        "local[4]",
        "eddy-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=os.path.join(work, "checkpoints"),
        spark__sql__warehouse__dir=os.path.join(work, "warehouse"),
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")

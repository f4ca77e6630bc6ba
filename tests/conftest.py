import os
import tempfile

import pytest

from shelfwise.session import build_session


def data_dir() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    s = build_session("local[4]", 4, app_name="shelfwise-tests", extra={
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.local.dir": f"{scratch}/local",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")

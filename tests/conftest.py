import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ebbflow.session import build_session
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "ebbflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false",
              "spark.checkpoint.dir": str(ckpt)})
    session.sparkContext.setLogLevel("ERROR")
    yield session

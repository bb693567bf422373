import os

import pytest

from reckon.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="reckon-tests", shuffle_partitions=8,
                            extra_conf={"spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    return path


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def any_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir

import os

import pytest

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from marketframe.session import build_session

    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")

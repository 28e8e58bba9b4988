import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """Folder of one test table set (sf0.001, sf0.01, odd, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from livetally.session import build_session
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("local[*]", "livetally-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="livetally-tests-")
        session.conf.set("spark.checkpoint.dir", root)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's scratch root."""
    from livetally.session import new_scratch_dir
    return new_scratch_dir(spark, "test")

from __future__ import annotations

import os
import sys
import tempfile
import uuid

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers start in their own folder; they find the package through PYTHONPATH.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from ridelake.session import build_session, checkpoint_dir

    session = build_session(
        "local[4]",
        app_name="ridelake-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd folder under the test data")
    return folder


@pytest.fixture
def scratch(spark) -> str:
    """A new folder under the session's checkpoint folder."""
    from ridelake.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/t-{uuid.uuid4().hex[:12]}"


@pytest.fixture
def tables(scratch):
    from ridelake.sources.tables import TripTables

    return TripTables(scratch, database=f"t_{uuid.uuid4().hex[:12]}")

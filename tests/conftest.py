import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers of the local session import the package from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    from trackstream.session import build_session

    session = build_session(
        "local[4]",
        app_name="trackstream-tests",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir(tmp_path):
    return str(tmp_path)


def positions_df(spark, rows):
    """Track positions from ``(track_id, seq, timestamp, latitude, longitude)`` tuples."""
    return spark.createDataFrame(
        rows, "track_id long, seq long, timestamp long, latitude double, longitude double"
    )

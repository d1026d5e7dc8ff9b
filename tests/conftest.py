import os
import tempfile

import pytest

from quayside.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one table set below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual, expected):
    """Equal as multisets of rows (order ignored)."""
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"

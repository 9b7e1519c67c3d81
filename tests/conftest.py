from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from obsflow.session import build_session

TABLES = [
    "city_list",
    "fetch_cursors",
    "fetch_responses",
    "weather_messages",
    "daily_weather",
    "dashboard_requests",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "obsflow-tests",
        "local[4]",
        spark__sql__shuffle__partitions="4",
        spark__default__parallelism="4",
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests set a scratch checkpoint folder only when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return "NaN" if value != value else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_rows(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)

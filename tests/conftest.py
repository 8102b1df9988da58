"""Shared fixtures: a local Spark session, the test data folders and a
DuckDB connection with the input tables registered as views."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ("user_feed", "country_feed", "user_dim", "country_dim", "event_messages", "event_retries")


def data_dir(name: str) -> str:
    """A folder below TEST_DATA_DIR, e.g. ``sf0.01`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="dimstream-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("dimstream-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        # A session zone far from UTC: results must not depend on it.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_for():
    """``duck_for(folder)``: a DuckDB connection over that folder's tables."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        raise AssertionError("timestamps must be compared as epoch microseconds")
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = [
        F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return Counter(_norm(tuple(r)) for r in df.select(cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    cols = [f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)]
    rows = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return names, Counter(_norm(r) for r in rows)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )


@pytest.fixture(autouse=True)
def no_stream_left_running(request):
    """Every streaming query a test starts must have finished when it ends."""
    yield
    if "spark" in request.fixturenames:
        session = request.getfixturevalue("spark")
        running = [q.name or str(q.id) for q in session.streams.active]
        for q in session.streams.active:
            q.stop()
        assert not running, f"streaming queries left running: {running}"

"""Laws of the loads and the ingestion runs at the job level: repeating a
load or an ingestion changes nothing, a continuous load equals loading each
wave of files in turn, and the nightly chain stops at a failing load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimstream.jobs import queries as Q
from dimstream.jobs.loads import (
    ingest_topic_file,
    load_countries_continuously,
    load_countries_into,
    load_users_continuously,
    load_users_into,
    seed_table,
    stored_events,
)
from dimstream.operators.merge import DuplicateKeyError
from dimstream.plans.users import latest_user_versions
from dimstream.session import unique_name
from dimstream.sources import tables as T
from dimstream.sources.landing import read_landing_lines
from dimstream.streaming.ingest import run_until_done

from .conftest import data_dir

USER_COLS = ["user_id", "created_at", "country_code", "device"]


def rows(df, cols):
    stamped = [F.unix_micros(c).alias(c) if c == "created_at" else F.col(c) for c in cols]
    return sorted((tuple(r) for r in df.select(*stamped).collect()), key=repr)


def test_user_load_twice_gives_the_same_table(spark):
    root = data_dir("sf0.01")
    name = unique_name("user_table")
    seed_table(spark, name, T.USER_TABLE_SCHEMA, T.user_dim(spark, root))
    first = load_users_into(spark, T.user_feed(spark, root), name, "IN")
    once = rows(first.table, USER_COLS)
    second = load_users_into(spark, T.user_feed(spark, root), name, "IN")
    assert rows(second.table, USER_COLS) == once
    assert first.audit["total_rows"] == first.audit["parsed_rows"] + first.audit["corrupt_rows"]
    assert spark.read.parquet(first.rejects_path).count() == first.audit["corrupt_rows"] + first.audit["missing_key_rows"]
    # Users purged from the table and absent from the batch stay absent.
    batch_ids = {r.user_id for r in latest_user_versions(T.user_feed(spark, root)).collect()}
    purged = {r.user_id for r in T.user_dim(spark, root).where("country_code = 'IN'").collect()}
    kept = {r.user_id for r in T.user_dim(spark, root).where("NOT coalesce(country_code = 'IN', false)").collect()}
    gone = purged - batch_ids - kept
    assert gone and not gone & {r.user_id for r in second.table.collect()}


def test_country_load_twice_gives_the_same_table(spark):
    root = data_dir("sf0.01")
    name = unique_name("country_table")
    seed_table(spark, name, T.COUNTRY_TABLE_SCHEMA, T.country_dim(spark, root))
    once = rows(load_countries_into(spark, T.country_feed(spark, root), name).table, ["country_code", "country_name"])
    twice = rows(load_countries_into(spark, T.country_feed(spark, root), name).table, ["country_code", "country_name"])
    assert once == twice


def test_resumed_ingestion_stores_nothing_twice(spark):
    path = T.table_path(data_dir("sf0.01"), "event_messages")
    run = ingest_topic_file(spark, path)
    first = stored_events(spark, run).count()
    ingest_topic_file(spark, path, run=run)
    assert stored_events(spark, run).count() == first == spark.read.parquet(path).count()


def test_continuous_user_load_equals_loads_of_each_wave(spark, tmp_path):
    land, ckpt, archive = (str(tmp_path / p) for p in ("landing", "ckpt", "archive"))
    schema = T.USER_TABLE_SCHEMA
    day1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    start = spark.createDataFrame([("u1", day1, "US", None), ("u9", None, "IN", None)], schema)
    streamed, batched = unique_name("user_table"), unique_name("user_table")
    seed_table(spark, streamed, schema, start)
    seed_table(spark, batched, schema, start)
    # Made-up landing files arriving in two waves.
    waves = [
        {"w1/a.json": ['{"user_id":"u1","created_at":"2026-01-02T00:00:00","country_code":"GB"}', "broken {"],
         "w1/b.txt": ['{"user_id":"zz"}']},
        {"w2/c.json": ['{"user_id":"u2","created_at":"2026-01-03T00:00:00"}',
                       '{"user_id":"u1","created_at":"2026-01-05T00:00:00","country_code":"FR"}']},
    ]
    for n, files in enumerate(waves):
        wave_dir = tmp_path / f"wave{n}"
        for rel, lines in files.items():
            for root in (tmp_path / "landing", wave_dir):
                target = root / rel
                target.parent.mkdir(parents=True, exist_ok=True)
                target.write_text("\n".join(lines) + "\n")
        run_until_done([load_users_continuously(spark, land, streamed, ckpt, archive_dir=archive)])
        load_users_into(spark, read_landing_lines(spark, str(wave_dir)), batched, "IN")
    assert rows(spark.table(streamed), USER_COLS) == rows(spark.table(batched), USER_COLS)
    assert {r.user_id: r.country_code for r in spark.table(streamed).collect()} == {"u1": "FR", "u2": "UNKNOWN"}


def test_continuous_country_load_equals_loads_of_each_wave(spark, tmp_path):
    land, ckpt, archive = (str(tmp_path / p) for p in ("landing", "ckpt", "archive"))
    schema = T.COUNTRY_TABLE_SCHEMA
    start = spark.createDataFrame([("US", "United States"), ("JP", None)], schema)
    streamed, batched = unique_name("country_table"), unique_name("country_table")
    seed_table(spark, streamed, schema, start)
    seed_table(spark, batched, schema, start)
    # Made-up country files arriving in two waves; the backup must be skipped.
    waves = [
        {"a.csv": ["country_code,country_name", "US,United States of America", "XX"],
         "a.csv.bak": ["country_code,country_name", "US,Old Name"]},
        {"b.csv": ["country_code,country_name", "JP,Japan", 'KR,"Korea, Republic of"']},
    ]
    for n, files in enumerate(waves):
        wave_dir = tmp_path / f"wave{n}"
        for rel, lines in files.items():
            for root in (tmp_path / "landing", wave_dir):
                root.mkdir(parents=True, exist_ok=True)
                (root / rel).write_text("\n".join(lines) + "\n")
        run_until_done([load_countries_continuously(spark, land, streamed, ckpt, archive_dir=archive)])
        load_countries_into(spark, read_landing_lines(spark, str(wave_dir), "*.csv"), batched)
    cols = ["country_code", "country_name"]
    assert rows(spark.table(streamed), cols) == rows(spark.table(batched), cols)
    assert dict(map(tuple, spark.table(streamed).collect())) == {
        "US": "United States of America", "JP": None, "KR": "Korea, Republic of",
    }



def test_nightly_refresh_stops_at_a_conflicting_country_batch(spark, tmp_path):
    root = tmp_path / "tables"
    # Made-up input tables: one code with two names in the country batch.
    feeds = {
        "country_feed": ([("c.csv", 1, "country_code,country_name"), ("c.csv", 2, "US,A"), ("c.csv", 3, "US,B")],
                         "file_path string, line_no bigint, line string"),
        "country_dim": ([("US", "United States")], T.COUNTRY_TABLE_SCHEMA),
        "user_feed": ([("u.json", 1, '{"user_id":"u1"}')], "file_path string, line_no bigint, line string"),
        "user_dim": ([], T.USER_TABLE_SCHEMA),
        "event_messages": ([], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"),
    }
    for name, (rows_, schema) in feeds.items():
        spark.createDataFrame(rows_, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    tables_before = {t.name for t in spark.catalog.listTables()}
    with pytest.raises(DuplicateKeyError):
        Q.nightly_refresh(spark, str(root))
    created = {t.name for t in spark.catalog.listTables()} - tables_before
    assert all(name.startswith("country_table") for name in created)


def test_load_counts_come_from_the_write(spark):
    # Made-up lines: a good one, one that is cut off, and one without a user.
    texts = ['{"user_id": "user_1", "created_at": "2026-01-01T00:00:00"}', '{"user_id": "us', '{"country_code": "DE"}']
    feed = spark.createDataFrame([("landing/user/a.json", i, t) for i, t in enumerate(texts, 1)], "file_path string, line_no bigint, line string")
    name = unique_name("counted")
    for lines, counts in ((feed, (3, 2, 1, 1)), (feed.limit(0), (0, 0, 0, 0))):
        report = load_users_into(spark, lines, name)
        assert tuple(report.audit.values()) == counts
        assert spark.read.parquet(report.rejects_path).count() == counts[2] + counts[3]

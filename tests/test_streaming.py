"""Streaming behaviour on small made-up message files: watermark dedup
across runs, restart without loss or repetition, resumable running counts,
and landing files consumed once."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from dimstream.functions.messages import decode_messages
from dimstream.sources.landing import read_landing_lines
from dimstream.streaming.counts import daily_type_counts_stream, latest_counts, record_count_changes
from dimstream.streaming.ingest import ingest_events, read_stored_events, run_until_done
from dimstream.streaming.sources import file_messages

UTC = dt.timezone.utc
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def message(event_id, at, offset, user="u1", kind="view"):
    body = {"event_id": event_id, "user_id": user, "event_type": kind, "event_timestamp": at}
    return (user.encode(), json.dumps(body).encode(), "t", 0, offset, dt.datetime(2026, 1, 20, tzinfo=UTC))


def deliver(spark, folder, rows, n):
    """Write one delivery of made-up messages as a new Parquet file."""
    staging = os.path.join(folder + "_staging", str(n))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staging, f), os.path.join(folder, f"delivery-{n:03d}.parquet"))


def stored_ids(spark, path):
    rows = read_stored_events(spark, path).select("event_id", F.unix_micros("event_timestamp").alias("t")).collect()
    return sorted((r.event_id, r.t) for r in rows)


def micros(text):
    if text is None:
        return None
    return int((dt.datetime.fromisoformat(text).replace(tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1e6)


def test_watermark_dedup_across_runs(spark, tmp_path):
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliveries = [
        [("a", "2026-01-14T10:00:00"), ("a", "2026-01-14T10:00:00"), ("b", "2026-01-14T10:05:00")],
        [("b", "2026-01-14T10:06:00"), ("c", "2026-01-14T11:00:00")],
        [("late", "2026-01-14T10:10:00"), ("a", "2026-01-14T11:01:00")],
        [("z", None)],
    ]
    emitted = [
        [("a", "2026-01-14T10:00:00"), ("b", "2026-01-14T10:05:00")],
        [("c", "2026-01-14T11:00:00")],
        [("a", "2026-01-14T11:01:00")],
        [("z", None)],
    ]
    offset, expected = 0, []
    for n, (rows, new) in enumerate(zip(deliveries, emitted)):
        batch = []
        for event_id, at in rows:
            batch.append(message(event_id, at, offset))
            offset += 1
        deliver(spark, topic, batch, n)
        run_until_done(
            ingest_events(file_messages(spark, topic), out, ckpt, trigger={"availableNow": True}, dedup_delay="10 minutes")
        )
        expected += [(e, micros(t)) for e, t in new]
        assert stored_ids(spark, out) == sorted(expected, key=repr), f"after delivery {n + 1}"


def test_events_without_an_id_move_the_watermark_too(spark, tmp_path):
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The newest event of the first run has no id; it makes the second one's "b" late.
    deliveries = [
        [("a", "2026-01-14T10:00:00"), (None, "2026-01-14T12:00:00")],
        [("b", "2026-01-14T11:49:59"), ("c", "2026-01-14T11:50:01"), (None, "2026-01-14T09:00:00")],
    ]
    for n, rows in enumerate(deliveries):
        deliver(spark, topic, [message(e, at, 10 * n + i) for i, (e, at) in enumerate(rows)], n)
        run_until_done(
            ingest_events(file_messages(spark, topic), out, ckpt, trigger={"availableNow": True}, dedup_delay="10 minutes")
        )
    assert sorted(str(e) for e, _ in ((r.event_id, 0) for r in read_stored_events(spark, out).collect())) == ["None", "None", "a", "c"]


def test_preview_and_files_per_day(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    deliver(spark, topic, [message(f"e{i}", "2026-01-14T10:00:00", i) for i in range(100)], 0)
    shown = []
    run_until_done(
        ingest_events(
            file_messages(spark, topic), out, str(tmp_path / "ckpt"), trigger={"availableNow": True}, files_per_day=2, spread=8,
            preview_checkpoint=str(tmp_path / "preview"), preview_sink=lambda rows, batch: shown.extend(rows.collect()),
        )
    )
    assert len(shown) == 20 and {r.event_type for r in shown} == {"view"}
    assert len({r.event_id for r in shown} & {f"e{i}" for i in range(100)}) == 20
    files = [f for f in os.listdir(os.path.join(out, "date=2026-01-14")) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 2 and read_stored_events(spark, out).count() == 100


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    offset = 0
    for n in range(4):
        rows = []
        for _ in range(50):
            rows.append(message(f"e{offset}", f"2026-01-{10 + n}T10:00:00", offset))
            offset += 1
        rows.append(message(f"e{offset - 1}", f"2026-01-{10 + n}T10:00:00", offset))  # a redelivery
        offset += 1
        deliver(spark, topic, rows, n)
    for _ in range(2):
        (q,) = ingest_events(file_messages(spark, topic, max_files_per_trigger=1), out, ckpt,
                             trigger={"processingTime": "0 seconds"})
        deadline = time.time() + 60
        while not q.recentProgress and time.time() < deadline:
            time.sleep(0.1)
        q.stop()
    run_until_done(ingest_events(file_messages(spark, topic, max_files_per_trigger=1), out, ckpt,
                                 trigger={"availableNow": True}))
    batch = decode_messages(spark.read.parquet(topic)).select("event_id", F.unix_micros("event_timestamp").alias("t"))
    assert stored_ids(spark, out) == sorted((r.event_id, r.t) for r in batch.collect())


def test_running_counts_resume_from_checkpoint(spark, tmp_path):
    topic, changes, ckpt = str(tmp_path / "topic"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    first = [message("a", "2026-01-14T10:00:00", 0), message("b", "2026-01-14T11:00:00", 1, kind="click")]
    second = [message("c", "2026-01-14T12:00:00", 2), message("d", "2026-01-15T00:00:00", 3), message("a", "2026-01-14T10:00:00", 4)]
    for n, rows in enumerate([first, second]):
        deliver(spark, topic, rows, n)
        counts = daily_type_counts_stream(file_messages(spark, topic))
        run_until_done([record_count_changes(counts, changes, ckpt, trigger={"availableNow": True})])
    got = sorted((r.date, r.event_type, r.messages) for r in latest_counts(spark, changes).collect())
    d14, d15 = dt.date(2026, 1, 14), dt.date(2026, 1, 15)
    assert got == [(d14, "click", 1), (d14, "view", 3), (d15, "view", 1)]


def test_line_numbers_survive_split_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up landing files: one long, one short, blank lines and CRLF included.
    long_lines = [f'{{"user_id":"u{i}"}}' if i % 7 else "" for i in range(1, 400)]
    (folder / "big.json").write_text("\n".join(long_lines) + "\n")
    (folder / "small.json").write_bytes(b'{"user_id":"a"}\r\n\r\n{"user_id":"b"}')
    previous = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = read_landing_lines(spark, str(folder), "*.json")
        got = {(r.file_path, r.line_no): r.line for r in lines.collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    want = {("big.json", i + 1): line for i, line in enumerate(long_lines)}
    want.update({("small.json", 1): '{"user_id":"a"}', ("small.json", 2): "", ("small.json", 3): '{"user_id":"b"}'})
    assert got == want

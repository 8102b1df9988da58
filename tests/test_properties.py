"""Property tests: text written by Python's own CSV and JSON writers reads
back to the same values, and merges, newest-per-key and change logs agree
with brute-force versions on random tables with NULL keys, repeated keys
and NULL versions.  Each
example is evaluated in one Spark job, to keep the number of jobs small."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimstream.functions.csv_text import csv_fields
from dimstream.functions.messages import decode_messages
from dimstream.operators.dedup import latest_per_key
from dimstream.operators.merge import change_log, upsert_if_newer

# Field text without line breaks; quotes, commas and spaces included.
field_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=40))
def test_csv_lines_written_by_python_read_back(spark, rows):
    lines = []
    for fields in rows:
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        # Python writes an empty field unquoted (read back as NULL), except
        # a lone empty field, which it quotes.
        want = [None if (f == "" and len(fields) > 1) else f for f in fields]
        assert got[i] == want, (lines[i], got[i], want)


micros = st.integers(min_value=0, max_value=4_102_444_800_000_000)  # 1970 .. 2100
text_value = st.one_of(st.none(), field_text, st.integers(min_value=-(10**12), max_value=10**12))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text_value, text_value, text_value, st.one_of(st.none(), micros), st.booleans()), min_size=1, max_size=40))
def test_event_json_written_by_python_decodes(spark, events):
    values = []
    for event_id, user_id, kind, at, with_zone in events:
        stamp = None
        if at is not None:
            moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=at)
            stamp = moment.isoformat() if with_zone else moment.replace(tzinfo=None).isoformat(sep=" ")
        body = {"event_id": event_id, "user_id": user_id, "event_type": kind, "event_timestamp": stamp}
        values.append(json.dumps(body, ensure_ascii=False).encode())
    rows = [(0, i, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")
    decoded = decode_messages(msgs).withColumn("t", F.unix_micros("event_timestamp"))
    got = {r.offset: (r.event_id, r.user_id, r.event_type, r.t) for r in decoded.collect()}

    def as_text(v):
        return None if v is None else str(v)

    for i, (event_id, user_id, kind, at, _) in enumerate(events):
        assert got[i] == (as_text(event_id), as_text(user_id), as_text(kind), at), values[i]


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
versions = st.one_of(st.none(), st.integers(min_value=0, max_value=5))


def brute_force_merge(target, source, null_safe):
    """MERGE by hand: each target row is replaced by the source row with its
    key when the rule holds; source rows whose key no target row has are
    inserted; NULL keys never match."""

    def newer(t_version, s_version):
        if s_version is None:
            return False
        if t_version is None:
            return null_safe
        return s_version > t_version

    by_key = {k: (k, v, tag) for k, v, tag in source if k is not None}
    out = []
    for k, v, tag in target:
        match = by_key.get(k) if k is not None else None
        out.append(match if match is not None and newer(v, match[1]) else (k, v, tag))
    target_keys = {k for k, _, _ in target if k is not None}
    out += [row for row in source if row[0] is None or row[0] not in target_keys]
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(keys, versions), max_size=12),
    st.lists(st.tuples(keys, versions), max_size=8),
    st.booleans(),
)
def test_merge_matches_brute_force(spark, target_rows, source_rows, null_safe):
    target = [(k, v, f"t{i}") for i, (k, v) in enumerate(target_rows)]
    seen, source = set(), []
    for i, (k, v) in enumerate(source_rows):
        if k is not None and k in seen:
            continue  # a merge source holds one row per key
        seen.add(k)
        source.append((k, v, f"s{i}"))
    schema = "k string, v int, tag string"
    got = upsert_if_newer(
        spark.createDataFrame(target, schema), spark.createDataFrame(source, schema), ["k"], "v", null_safe
    )
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force_merge(target, source, null_safe)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, versions, st.integers(min_value=0, max_value=3)), max_size=20))
def test_newest_per_key_matches_brute_force(spark, rows):
    data = [(k, v, tie, i) for i, (k, v, tie) in enumerate(rows)]
    best = {}
    for k, v, tie, i in data:
        rank = (v is not None, v if v is not None else 0, tie, i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, v, tie, i))
    want = sorted((row for _, row in best.values()), key=repr)
    df = spark.createDataFrame(data, "k string, v int, tie int, i int")
    got = latest_per_key(df, ["k"], "v", ["tie", "i"])
    assert sorted(map(tuple, got.collect()), key=repr) == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, versions), max_size=12), st.lists(st.tuples(keys, versions), max_size=12))
def test_change_log_matches_brute_force(spark, before, after):
    def per_key(rows):
        out = {}
        for k, v in rows:
            if k is not None:
                out.setdefault(k, Counter())[v] += 1
        return out

    b, a = per_key(before), per_key(after)
    want = {}
    for k in set(b) | set(a):
        if k not in b:
            want[k] = "inserted"
        elif k not in a:
            want[k] = "deleted"
        else:
            want[k] = "unchanged" if b[k] == a[k] else "updated"
    schema = "k string, v int"
    got = change_log(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "k")
    assert {r.k: r.change for r in got.collect()} == want

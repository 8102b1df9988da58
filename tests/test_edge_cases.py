"""Small hand-built inputs that pin down the loads, merges, decoding and the
report, including their odd corners.  All rows here are made up for the
tests; the malformed lines are deliberately corrupted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimstream.functions.csv_text import csv_fields
from dimstream.functions.json_text import JsonField, iso_date, iso_timestamp, read_json_fields
from dimstream.functions.messages import decode_messages, encode_events, message_rejects, utc_date
from dimstream.operators.basic import count_by, flatten_struct, preview, row_count, sql_over
from dimstream.operators.merge import DuplicateKeyError, change_log, upsert_if_changed, upsert_if_newer
from dimstream.plans import countries as C
from dimstream.plans import report as R
from dimstream.plans import users as U
from dimstream.plans.behaviour import purchase_funnel, user_sessions
from dimstream.plans.events import parse_day
from dimstream.sinks.tables import create_report_table, replace_day, write_days
from dimstream.session import new_folder, unique_name
from dimstream.sources import tables as T
from dimstream.sources.landing import read_landing_lines, scan_csv_raw, scan_json_inferred
from dimstream.sources.tables import COUNTRY_TABLE_SCHEMA, USER_TABLE_SCHEMA

from .conftest import data_dir

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def lines_df(spark, path, lines):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string"
    )


def utc_text(micros):
    if micros is None:
        return None
    moment = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
    return moment.strftime("%Y-%m-%d %H:%M:%S.%f")


def utc_rows(df, *cols):
    """Rows as tuples with timestamps as UTC text and structs as tuples."""
    stamped = [
        F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in cols
    ]
    out = []
    for r in df.select(*stamped).collect():
        row = []
        for c, v in zip(cols, r):
            if dict(df.dtypes)[c] == "timestamp":
                v = utc_text(v)
            row.append(tuple(v) if hasattr(v, "__fields__") else v)
        out.append(tuple(row))
    return sorted(out, key=repr)


# Made-up landing records; the last two lines are deliberately broken.
USER_LINES = [
    '{"user_id":"user_1001","created_at":"2026-01-10T08:00:00","country_code":"US","device":{"os":"ios","version":16}}',
    '{"user_id":"user_1001","created_at":"2026-01-12T08:00:00","country_code":"GB","device":{"os":"ios","version":17}}',
    '{"user_id":"user_1001","created_at":null,"country_code":"FR","device":null}',
    '{"user_id":"user_1002","created_at":"2026-01-11T09:00:00","country_code":null,"device":{"os":"android","version":14}}',
    '{"user_id":"user_1003","created_at":"2026-01-05T09:00:00","country_code":"DE"}',
    '{"user_id":"user_1004","created_at":"2026-01-11T09:00:00","country_code":"JP"}',
    '{"user_id":"user_1005","created_at":"2026-01-11T09:00:00","country_code":"CA"}',
    '{"user_id":"user_1006","created_at":"2026-01-01T00:00:00","country_code":"IN"}',
    '{"user_id":"user_1008","created_at":"2026-01-11T09:00:00","country_code":"US","device":{"os":"ios","version":"x"}}',
    '{"user_id":"user_1009",',
    '{"created_at":"2026-01-11T09:00:00","country_code":"US"}',
]

USERS_BEFORE = [
    ("user_1001", ts("2026-01-01 00:00:00"), "US", ("ios", 15)),
    ("user_1003", ts("2026-01-09 00:00:00"), "FR", None),
    ("user_1004", ts("2026-01-11 09:00:00"), "AU", None),
    ("user_1005", None, "US", None),
    ("user_1006", ts("2026-01-09 00:00:00"), "IN", None),
    ("user_1007", ts("2026-01-09 00:00:00"), "IN", None),
    ("user_1010", ts("2026-01-09 00:00:00"), None, None),
]

USERS_AFTER = [
    ("user_1001", "2026-01-12 08:00:00.000000", "GB", ("ios", 17)),
    ("user_1002", "2026-01-11 09:00:00.000000", "UNKNOWN", ("android", 14)),
    ("user_1003", "2026-01-09 00:00:00.000000", "FR", None),
    ("user_1004", "2026-01-11 09:00:00.000000", "AU", None),
    ("user_1005", None, "US", None),
    ("user_1006", "2026-01-01 00:00:00.000000", "IN", None),
    ("user_1010", "2026-01-09 00:00:00.000000", None, None),
]


def test_user_load_fixture(spark):
    feed = lines_df(spark, "landing/user/a.json", USER_LINES)
    table = spark.createDataFrame(USERS_BEFORE, USER_TABLE_SCHEMA)
    load = U.plan_user_load(feed, table, purge_code="IN")
    audit = load.audit.collect()[0].asDict()
    assert audit == {"total_rows": 11, "parsed_rows": 9, "corrupt_rows": 2, "missing_key_rows": 1}
    assert utc_rows(load.table, "user_id", "created_at", "country_code", "device") == sorted(USERS_AFTER, key=repr)
    reasons = sorted((r.line_no, r.reason) for r in load.rejects.collect())
    assert reasons == [(9, "corrupt"), (10, "corrupt"), (11, "missing_key")]
    # The rejected rows plus the clean ones are exactly the parsed rows.
    parsed = U.parse_user_feed(feed)
    assert load.rejects.count() + parsed.where("corrupt_record IS NULL AND user_id IS NOT NULL").count() == parsed.count()


def test_user_load_twice_changes_nothing(spark):
    feed = lines_df(spark, "landing/user/a.json", USER_LINES)
    table = spark.createDataFrame(USERS_BEFORE, USER_TABLE_SCHEMA)
    once = U.plan_user_load(feed, table).table
    twice = U.plan_user_load(feed, once).table
    cols = ["user_id", "created_at", "country_code", "device"]
    assert utc_rows(once, *cols) == utc_rows(twice, *cols)
    changes = {r.user_id: r.change for r in change_log(table, once, "user_id").collect()}
    assert changes == {
        "user_1001": "updated", "user_1002": "inserted", "user_1003": "unchanged", "user_1004": "unchanged",
        "user_1005": "unchanged", "user_1006": "updated", "user_1007": "deleted", "user_1010": "unchanged",
    }


def test_null_safe_user_merge_fills_unknown_time(spark):
    table = spark.createDataFrame([("u1", None, "US", None), ("u2", ts("2026-01-05 00:00:00"), "US", None)], USER_TABLE_SCHEMA)
    batch = spark.createDataFrame(
        [("u1", ts("2026-01-02 00:00:00"), "GB", None), ("u2", None, "FR", None)], USER_TABLE_SCHEMA
    )
    strict = {r.user_id: r.country_code for r in U.upsert_users(table, batch).collect()}
    safe = {r.user_id: r.country_code for r in U.upsert_users(table, batch, null_safe=True).collect()}
    assert strict == {"u1": "US", "u2": "US"}
    assert safe == {"u1": "GB", "u2": "US"}


# Made-up country landing file; the last three data lines are malformed or keyless.
COUNTRY_LINES = [
    "country_code,country_name",
    "US,United States of America",
    "GB,United Kingdom",
    "DE,",
    "JP,Japan",
    'KR,"Korea, Republic of"',
    "XX",
    "YY,Two,Extra",
    ",Nowhere",
]
COUNTRIES_BEFORE = [("US", "United States"), ("GB", "United Kingdom"), ("DE", "Germany"), ("IN", "India"), ("JP", None)]


def test_country_load_fixture(spark):
    feed = lines_df(spark, "landing/countries/c.csv", COUNTRY_LINES)
    table = spark.createDataFrame(COUNTRIES_BEFORE, COUNTRY_TABLE_SCHEMA)
    load = C.plan_country_load(feed, table)
    assert load.audit.collect()[0].asDict() == {
        "total_rows": 8, "parsed_rows": 6, "corrupt_rows": 2, "missing_key_rows": 1,
    }
    after = sorted((r.country_code, r.country_name) for r in load.table.collect())
    assert after == sorted(
        [("US", "United States of America"), ("GB", "United Kingdom"), ("DE", "Germany"), ("IN", "India"),
         ("JP", None), ("KR", "Korea, Republic of")]
    )
    safe = dict((r.country_code, r.country_name) for r in C.upsert_countries(table, load.batch, null_safe=True).collect())
    assert safe["DE"] is None and safe["JP"] == "Japan"


def test_country_batch_with_conflicting_names_fails(spark):
    feed = lines_df(spark, "landing/countries/c.csv", ["country_code,country_name", "US,A", "US,B"])
    table = spark.createDataFrame(COUNTRIES_BEFORE, COUNTRY_TABLE_SCHEMA)
    with pytest.raises(DuplicateKeyError):
        C.plan_country_load(feed, table)


def test_identical_country_rows_collapse(spark):
    feed = lines_df(spark, "landing/countries/c.csv", ["country_code,country_name", "US,A", "US,A", "WH,", "WH,"])
    batch = sorted((r.country_code, r.country_name) for r in C.prepared_country_batch(feed).collect())
    assert batch == [("US", "A"), ("WH", None)]


def test_csv_fields_grammar(spark):
    cases = {
        'a,"b,c",,d': ["a", "b,c", None, "d"],
        '"""Old"" X"': ['"Old" X'],
        ",x": [None, "x"],
        "x,": ["x", None],
        '""': [""],
        ' a , b ': [" a ", " b "],
        'VX,"unterminated': None,
        'a"b,c': None,
        '"a"b': ['"a"b'],
        'FR,La "Belle" France': ["FR", 'La "Belle" France'],
        'x,say "a,b" now': ["x", 'say "a', 'b" now'],
        '"a,b"c,"d,""e"""': ['"a', 'b"c', 'd,"e"'],
        "  ": ["  "],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", csv_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


# Made-up topic messages: a redelivery, NULL id, unknown user, odd JSON.
MESSAGES = [
    '{"event_id":"e1","user_id":"user_1001","event_type":"view","event_timestamp":"2026-01-14T10:00:00.123456"}',
    '{"event_id":"e2","user_id":"user_1001","event_type":"click","event_timestamp":"2026-01-14T10:01:00"}',
    '{"event_id":"e2","user_id":"user_1001","event_type":"click","event_timestamp":"2026-01-14T10:01:00"}',
    '{"event_id":"e3","user_id":"user_1002","event_type":"login","event_timestamp":"2026-01-14T23:59:59.999999"}',
    '{"event_id":"e4","user_id":"user_9999","event_type":"purchase","event_timestamp":"2026-01-14T12:00:00"}',
    '{"event_id":null,"user_id":"user_1003","event_type":"view","event_timestamp":"2026-01-14T12:00:00"}',
    '{"event_id":"e5","user_id":"user_1001","event_type":"view","event_timestamp":"2026-01-15T00:00:00"}',
    "not json",
]


def messages_df(spark, values):
    rows = [(0, i, ts("2026-01-20 00:00:00"), None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")


def test_report_fixture(spark):
    users = spark.createDataFrame(
        [(u, ts(t) if t else None, c, None) for u, t, c, _ in USERS_AFTER], USER_TABLE_SCHEMA
    )
    countries = spark.createDataFrame(
        [("US", "United States of America"), ("GB", "United Kingdom"), ("DE", "Germany"), ("IN", "India"),
         ("JP", None), ("KR", "Korea, Republic of")],
        COUNTRY_TABLE_SCHEMA,
    )
    events = decode_messages(messages_df(spark, MESSAGES))
    day = sorted(tuple(r) for r in R.daily_user_activity(events, users, countries, "2026-01-14").collect())
    d14 = dt.date(2026, 1, 14)
    assert day == sorted([
        ("user_1001", "United Kingdom", d14, 3), ("user_1002", "UNKNOWN", d14, 1),
        ("user_1003", "UNKNOWN", d14, 0), ("user_9999", None, d14, 1),
    ])
    every = sorted(R.daily_user_activity_all(events, users, countries, "2026-01-14").collect(), key=repr)
    assert sorted(map(tuple, every), key=repr) == sorted([
        ("user_1001", "United Kingdom", d14, 3), ("user_1002", "UNKNOWN", d14, 1),
        ("user_1003", "UNKNOWN", d14, 0), ("user_9999", None, d14, 1),
        ("user_1001", None, dt.date(2026, 1, 15), 1), (None, None, None, 0),
    ], key=repr)


@pytest.mark.parametrize("bad", ["2026-13-01", "2026-1-14", "2011", "14/01/2026", "", None])
def test_invalid_day_is_rejected(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


# Made-up values at the edges of the decoding rules.
EDGE_VALUES = {
    '{"event_id":"a","event_timestamp":"2026-01-14T23:30:00-05:00"}': ("a", "2026-01-15 04:30:00.000000"),
    '  {"event_id":"b"}  ': ("b", None),
    '{"event_id":7}': ("7", None),
    '{"event_id":"c","extra":{"deep":[1,{"x":[2]}]}}': ("c", None),
    '{"event_id":"d","extra":[[[[{}]]]]}': ("d", None),
    "{}": (None, None),
    '{"event_id":"e"} trailing': "malformed",
    '{"event_id":"f"}{"event_id":"g"}': "malformed",
    '{"event_id":"h"}]': "malformed",
    "42": "malformed",
    '[{"event_id":"i"}]': "malformed",
    '{"event_id":true}': "malformed",
    '{"event_id":"j","event_timestamp":"14/01/2026 10:00:00"}': "malformed",
    '{"event_id":"k","event_timestamp":"2026-01-14T10:00:00.1234567"}': "malformed",
    '{"event_id":"l","event_timestamp":"2026-02-30T10:00:00"}': "malformed",
    '{"event_id":"m","event_timestamp":1768384800}': "malformed",
    None: "null_value",
}


def test_decoding_edges(spark):
    values = list(EDGE_VALUES)
    msgs = messages_df(spark, values)
    decoded = {
        r.offset: r
        for r in decode_messages(msgs).withColumn("event_timestamp", F.unix_micros("event_timestamp")).collect()
    }
    rejects = {r.offset: r.reason for r in message_rejects(msgs).collect()}
    for i, v in enumerate(values):
        want = EDGE_VALUES[v]
        if isinstance(want, str):
            assert rejects.get(i) == want, v
            assert decoded[i].event_id is None and decoded[i].date is None, v
        else:
            assert i not in rejects, v
            got = (decoded[i].event_id, utc_text(decoded[i].event_timestamp))
            assert got == want, v


def test_encode_then_decode_round_trips(spark):
    msgs = messages_df(spark, MESSAGES[:7] + ['{"event_id":"n","user_id":null,"event_type":"","event_timestamp":null}'])
    decoded = decode_messages(msgs)
    encoded = encode_events(decoded)
    again = decode_messages(encoded.withColumn("timestamp", F.current_timestamp()))
    cols = ["partition", "offset", "event_id", "user_id", "event_type", "event_timestamp", "date"]
    assert sorted(map(tuple, again.select(cols).collect()), key=repr) == sorted(
        map(tuple, decoded.select(cols).collect()), key=repr
    )
    keys = {r.offset: r.key for r in encoded.collect()}
    assert keys[0] == b"user_1001" and keys[7] is None


def test_replace_day_clears_a_day_that_became_empty(spark):
    name = unique_name("report")
    create_report_table(spark, name, new_folder(spark, "reports", name))
    day, other = dt.date(2026, 1, 14), dt.date(2026, 1, 13)
    schema = "user_id string, country_name string, date date, event_count bigint"
    first = spark.createDataFrame([("u1", "X", day, 2), ("u2", "Y", other, 1)], schema)
    replace_day(spark, name, first, day)
    replace_day(spark, name, first, other)
    replace_day(spark, name, spark.createDataFrame([], schema), day)
    rows = sorted(tuple(r) for r in spark.table(name).select("user_id", "date").collect())
    assert rows == [("u2", other)]


def test_write_days_leaves_other_days(spark, tmp_path):
    schema = "user_id string, country_name string, event_count bigint, date date"
    path = str(tmp_path / "report")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    write_days(spark.createDataFrame([("a", "X", 1, d1), ("b", "X", 1, d2)], schema), path)
    write_days(spark.createDataFrame([("c", "X", 5, d2)], schema), path)
    got = sorted((r.user_id, r.date) for r in spark.read.parquet(path).collect())
    assert got == [("a", d1), ("c", d2)]


def test_small_steps(spark, tmp_path):
    df = spark.createDataFrame([("a", ("x", 1)), ("b", None), (None, ("y", 2))], "k string, s struct<p: string, q: int>")
    assert flatten_struct(df, "s").columns == ["k", "p", "q"]
    assert sorted(map(tuple, count_by(df, ["k"], "s").collect()), key=repr) == sorted(
        [("a", 1), ("b", 0), (None, 1)], key=repr
    )
    assert row_count(df).collect()[0][0] == 3
    assert [r.k for r in preview(df, 2, ["k"]).collect()] == ["a", "b"]
    assert sql_over(spark, "SELECT count(*) AS n FROM {t} WHERE k = :k", {"k": "a"}, t=df).collect()[0].n == 1
    # Made-up landing folder with a file to skip.
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.csv").write_text("country_code,country_name\nUS,X\n")
    (tmp_path / "d" / "a.json").write_text('{"user_id":"u1"}\n\n')
    (tmp_path / "d" / "b.txt").write_text("nope\n")
    assert scan_csv_raw(spark, str(tmp_path / "d")).count() == 2
    assert scan_json_inferred(spark, str(tmp_path / "d")).columns == ["user_id"]
    lines = sorted(tuple(r) for r in read_landing_lines(spark, str(tmp_path / "d"), "*.json").collect())
    assert lines == [("a.json", 1, '{"user_id":"u1"}'), ("a.json", 2, "")]
    assert read_landing_lines(spark, str(tmp_path / "missing")).count() == 0


def test_merge_keeps_and_inserts_keyless_rows(spark):
    schema = "k string, v string"
    target = spark.createDataFrame([(None, "t-null"), ("a", "old"), ("a", "old2"), ("b", None)], schema)
    source = spark.createDataFrame([(None, "s-null"), ("a", "new"), ("c", "ins")], schema)
    got = sorted(map(tuple, upsert_if_changed(target, source, ["k"], ["v"]).collect()), key=repr)
    assert got == sorted(
        [(None, "t-null"), (None, "s-null"), ("a", "new"), ("a", "new"), ("b", None), ("c", "ins")], key=repr
    )


def test_clean_and_rejected_split_does_not_depend_on_projection(spark):
    root = data_dir("sf0.01")
    users = U.parse_user_feed(T.user_feed(spark, root))
    countries = C.parse_country_feed(T.country_feed(spark, root))
    for parsed, key in ((users, "user_id"), (countries, "country_code")):
        clean = parsed.where(F.col("corrupt_record").isNull() & F.col(key).isNotNull())
        whole = clean.count()
        assert clean.select("file_path").count() == whole
        assert clean.select(key).distinct().count() <= whole
        assert parsed.where(F.col("corrupt_record").isNotNull()).select("line_no").count() + whole + parsed.where(
            F.col("corrupt_record").isNull() & F.col(key).isNull()
        ).select(key).count() == parsed.select("line_no").count()


def test_merge_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("a", 3), (None, 4), (None, 5)], "k string, v int")
    with pytest.raises(DuplicateKeyError):
        upsert_if_newer(target, source, ["k"], "v")
    with pytest.raises(DuplicateKeyError):
        upsert_if_changed(target, source, ["k"], ["v"])
    assert upsert_if_newer(target, source.where("v <> 3"), ["k"], "v").count() == 3


def test_time_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2026-01-01T10:00:00Z",), ("2026-01-01T10:00:00Z\n",)], "t string")
    assert [r.t is None for r in rows.select(iso_timestamp(F.col("t")).alias("t")).collect()] == [False, True]


def test_spaces_are_a_csv_row(spark):
    rows = [("a.csv", 1, "country_code,country_name"), ("a.csv", 2, "  "), ("a.csv", 3, "")]
    feed = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    assert [r.fields for r in C.raw_fields(feed).collect()] == [["country_code", "country_name"], ["  "]]
    assert [r.corrupt_record for r in C.parse_country_feed(feed).collect()] == ["  "]


def test_repeated_names_in_ignored_fields_do_no_harm(spark):
    line = '{"user_id": "u1", "extra": {"k": 1, "k": 2}}'
    feed = spark.createDataFrame([("a.json", 1, line)], "file_path string, line_no long, line string")
    assert [(r.user_id, r.corrupt_record) for r in U.parse_user_feed(feed).collect()] == [("u1", None)]


def test_numbers_keep_their_spelling(spark):
    """Made-up records: a number in a text field is returned as written."""
    lines = {
        '{"user_id": 1.50, "country_code": 1e3}': ("1.50", "1e3"),
        '{"x": {"user_id": 7}, "note": "\\"user_id\\": 8", "user_id":-0}': ("-0", None),
        '{"l": [[{"user_id": 1}], "}"], "user_id" : 123456789012345678901234567890123456789012345 }': (
            "123456789012345678901234567890123456789012345",
            None,
        ),
        '{"user_id": 1.0, "country_code": "2.0", "user_id": 2.00}': ("2.00", "2.0"),
    }
    rows = U.parse_user_feed(lines_df(spark, "u/a.json", list(lines))).orderBy("line_no").collect()
    assert [(r.user_id, r.country_code) for r in rows] == list(lines.values())


def test_numbers_in_very_long_records_keep_their_spelling(spark):
    """The search for the written number must not exhaust the stack."""
    fields = ", ".join(f'"f{i}": [{i}, {{"user_id": "{i}"}}]' for i in range(50_000))
    line = "{" + fields + ', "user_id": 2.50}'
    assert U.parse_user_feed(lines_df(spark, "u/a.json", [line])).first().user_id == "2.50"


def test_iso_date_is_null_for_other_text(spark):
    texts = ["2026-02-28", "2026-02-30", "2026-2-3", "", None, "2026-02-28\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in df.select("i", iso_date(F.col("t")).alias("d")).orderBy("i").collect()]
    assert got == [dt.date(2026, 2, 28), None, None, None, None, None]


def behaviour_events(spark, rows):
    """Made-up events ``(user, type, time)``."""
    events = spark.createDataFrame([(u, k, ts(t)) for u, k, t in rows], "user_id string, event_type string, event_timestamp timestamp")
    return events.withColumn("date", utc_date(F.col("event_timestamp")))


def test_sessions_end_after_more_than_the_gap(spark):
    events = behaviour_events(
        spark,
        [
            ("a", "view", "2026-01-01 23:45:00"),
            ("a", "purchase", "2026-01-02 00:15:00"),  # exactly the gap: same visit, past midnight
            ("a", "purchase ", "2026-01-02 00:45:00.000001"),  # a microsecond more: next visit
            ("b", "purchase", "2026-01-02 00:15:00"),
            (None, "view", "2026-01-02 00:15:00"),
        ],
    )
    got = utc_rows(user_sessions(events), "user_id", "session_start", "session_end", "events", "purchases")
    assert sorted(got) == [
        ("a", "2026-01-01 23:45:00.000000", "2026-01-02 00:15:00.000000", 2, 1),
        ("a", "2026-01-02 00:45:00.000001", "2026-01-02 00:45:00.000001", 1, 0),
        ("b", "2026-01-02 00:15:00.000000", "2026-01-02 00:15:00.000000", 1, 1),
    ]


def test_funnel_needs_the_steps_in_order(spark):
    day = "2026-01-01 10:00:0"
    events = behaviour_events(
        spark,
        [
            ("all", "view", day + "1"), ("all", "click", day + "2"), ("all", "purchase", day + "3"),
            ("late", "view", day + "1"), ("late", "purchase", day + "2"), ("late", "click", day + "3"),
            ("tie", "view", day + "1"), ("tie", "click", day + "1"), ("tie", "purchase", day + "2"),
            ("none", "click", day + "1"), (None, "view", day + "1"),
            ("other", "View", "2026-01-02 10:00:00"),
        ],
    )
    got = [tuple(r) for r in purchase_funnel(events).orderBy("date").collect()]
    assert got == [(dt.date(2026, 1, 1), 3, 2, 1), (dt.date(2026, 1, 2), 0, 0, 0)]


def test_text_after_a_deeply_nested_object(spark):
    # Made-up records: one object four levels deep, alone or with more text after it.
    deep = '{"a": {"b": {"c": {"d": ["}", {}]}}}}'
    after = ["", " \n", " {}", "}", "] {}", "} {}", "}} {}", ", {}", ', "x": {}', ", 'x': {}", "], {}", '}, "x": {}', "], [{}", "}, {}"]
    lines = spark.createDataFrame([(i, deep + rest) for i, rest in enumerate(after)], "i int, line string")
    read = read_json_fields(lines, "line", [JsonField("a", "$.a", "object")])
    assert {r.i for r in read.where("json_ok and a").collect()} == {0, 1}
    assert read.where("not json_ok and a is null").count() == len(after) - 2

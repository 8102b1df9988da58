"""The user table in buckets, on small made-up landing lines: which files a load
or a withdrawal leaves alone, and what a withdrawal brings back."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimstream.jobs.user_table import UserTable
from dimstream.plans import users as U
from dimstream.session import unique_name
from dimstream.sources.tables import USER_TABLE_SCHEMA

LINES = "file_path string, line_no bigint, line string"


def feed(spark, path: str, *users: tuple[str, str, str]):
    """Landing lines of one file: user, day of January, country."""
    records = [json.dumps({"user_id": u, "created_at": f"2026-01-{day}T00:00:00", "country_code": c}) for u, day, c in users]
    return spark.createDataFrame([(path, n, record) for n, record in enumerate(records, 1)], LINES)


def countries(table: UserTable) -> Counter:
    return Counter((r.user_id, r.country_code) for r in table.read().collect())


def files(spark, table: UserTable) -> dict[int, set[str]]:
    found: dict[int, set[str]] = {}
    for r in spark.table(table.name).select("bucket", F.input_file_name().alias("path")).distinct().collect():
        found.setdefault(r.bucket, set()).add(r.path)
    return found


@pytest.fixture
def table(spark):
    made = UserTable(spark, unique_name("users"), buckets=8)
    stored = [(f"u{i}", None, "DE", None) for i in range(40)] + [(None, None, "DE", None), (None, None, "IN", None)]
    made.start_from(spark.createDataFrame(stored, USER_TABLE_SCHEMA))
    made.load(feed(spark, "in/1/a.json", *[(f"u{i}", "01", "FR") for i in range(40, 80)]))
    return made


def test_a_load_writes_only_the_buckets_it_changes(spark, table):
    before = files(spark, table)
    assert len(before) == 8
    table.load(feed(spark, "in/2/a.json", ("u41", "02", "ES"), ("u42", "01", "ES")))
    after = files(spark, table)
    assert sum(before[b] != after[b] for b in before) == 1
    assert countries(table)["u41", "ES"] == countries(table)["u42", "FR"] == 1
    table.load(feed(spark, "in/2/a.json", ("u41", "02", "ES")))
    assert files(spark, table) == after


def test_a_purge_reaches_rows_without_an_id_and_users_outside_the_load(spark, table):
    assert countries(table)[None, "IN"] == 0 and countries(table)[None, "DE"] == 1
    table.load(feed(spark, "in/2/a.json", ("u41", "02", "IN")))
    assert countries(table)["u41", "IN"] == 1
    table.load(feed(spark, "in/3/a.json", ("new", "02", "ES")))
    assert countries(table)["u41", "IN"] == 0 and countries(table)["new", "ES"] == 1


def test_a_withdrawn_delivery_leaves_no_trace(spark, table):
    wrong = feed(spark, "in/2/wrong.json", ("u41", "09", "XX"), ("only", "09", "XX"))
    right = feed(spark, "in/3/a.json", ("u41", "05", "ES"), ("u43", "05", "ES"))
    table.load(wrong)
    table.load(right)
    assert countries(table)["u41", "XX"] == 1
    before = files(spark, table)

    changed = table.withdraw("in/2/")
    # The older version of the later file had lost to the wrong one.
    assert countries(table)["u41", "ES"] == countries(table)["u43", "ES"] == 1
    assert not [user for user, country in countries(table) if country == "XX"]
    after = files(spark, table)
    assert 1 <= len(changed) <= 2 and {b for b in before if before[b] != after.get(b)} == changed

    assert table.withdraw("in/2/") == set()
    table.load(wrong)
    assert files(spark, table) == after


def test_withdrawing_what_never_came_changes_nothing(spark, table):
    before = files(spark, table)
    assert table.withdraw("in/none/") == set()
    assert files(spark, table) == before


def test_forgetting_earlier_loads_keeps_the_users(spark, table):
    users = countries(table)
    table.start_from(table.read())
    assert countries(table) == users
    assert table.withdraw("in/1/") == set()
    assert countries(UserTable(spark, table.name)) == users
    assert UserTable(spark, table.name).buckets == 8


def test_types_of_nested_fields(spark):
    line = '{"a": {"b": [1, 2.0, {"c": null}], "b.x": 1e3}, "": true, "n": 12345678901234567890, "n": "last"}'
    rows = [("in/2026-01-05/a.json", n, text) for n, text in enumerate([line, line, "[1]", "{} x", "{}"], 1)]
    found = {tuple(r) for r in U.field_types(spark.createDataFrame(rows, LINES)).drop("landing_date").collect()}
    assert found == {
        ("a", "object", 2), ("a.b", "array", 2), ("a.b[]", "integer", 2), ("a.b[]", "fraction", 2), ("a.b[]", "object", 2),
        ("a.b[].c", "null", 2), ("a.b.x", "fraction", 2), ("", "boolean", 2), ("n", "string", 2),
    }

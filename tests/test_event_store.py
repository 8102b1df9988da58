"""The event store on small made-up events: batches stored once, users
erased, small files merged, each with the ingestion going on afterwards."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimstream.jobs.activity import ActivityCounts
from dimstream.jobs.erasure import ErasedUsers
from dimstream.jobs.loads import seed_table
from dimstream.session import unique_name
from dimstream.sources.tables import USER_TABLE_SCHEMA
from dimstream.streaming.event_store import EventStore

EVENT = "event_id string, user_id string, event_type string, event_timestamp timestamp, date date"
DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]


def batch(number: int) -> list[tuple]:
    """Three events for each day, one of them without a user."""
    return [(f"{number}-{day}-{user}", user, "view", None, day) for day in DAYS for user in ("a", "b", None)]


@pytest.fixture
def store(spark):
    made = EventStore(spark, unique_name("events"))
    for number in range(3):
        made.append(spark.createDataFrame(batch(number), EVENT), number)
    return made


def rows(store) -> Counter:
    return Counter(tuple(r) for r in store.read().collect())


def expected(*numbers: int, without: str = "") -> Counter:
    return Counter(r for n in numbers for r in batch(n) if r[1] is None or r[1] not in without)


def paths(store) -> dict[tuple, set]:
    found: dict[tuple, set] = {}
    for r in store.files().collect():
        found.setdefault((r.date, r.first_batch), set()).add(r.path)
    return found


def test_a_replayed_batch_is_stored_once(spark, store):
    store.append(spark.createDataFrame(batch(2), EVENT), 2)
    assert rows(store) == expected(0, 1, 2)
    assert rows(EventStore(spark, store.name)) == expected(0, 1, 2)


def test_reading_newer_batches_only(store):
    assert Counter(tuple(r) for r in store.read(after_batch=0).collect()) == expected(1, 2)


def test_audit_counts_come_from_the_write(spark, store):
    audit = {"all": F.count(F.lit(1)), "dated": F.count("date")}
    assert store.append(spark.createDataFrame(batch(3), EVENT), 3, audit) == {"all": 9, "dated": 6}


def test_erasing_users(spark, store):
    store.append(spark.createDataFrame([("x", "b", "view", None, DAYS[0]), ("y", "c", None, None, dt.date(2026, 1, 9))], EVENT), 3)
    before, users = paths(store), spark.createDataFrame([("a",), ("c",), (None,)], "user_id string")
    touched = store.erase_users(users)
    assert rows(store) == expected(0, 1, 2, without="ac") + Counter([("x", "b", "view", None, DAYS[0])])
    assert len(touched) == 10
    # The partition without such users keeps its files; the day of "c" is gone.
    after = paths(store)
    assert after[DAYS[0], 3] == before[DAYS[0], 3]
    assert dt.date(2026, 1, 9) not in {s for s, _ in after}
    assert store.erase_users(users) == [] and paths(store) == after
    # Replaying the last batch brings nothing back, and new ones are stored.
    store.append(spark.createDataFrame(batch(3), EVENT), 3)
    store.append(spark.createDataFrame(batch(4), EVENT), 4)
    assert rows(store) == expected(0, 1, 2, without="a") + expected(4) + Counter([("x", "b", "view", None, DAYS[0])])


def test_a_batch_whose_users_are_all_erased_is_not_stored_again(spark):
    store = EventStore(spark, unique_name("events"))
    only = spark.createDataFrame([("x", "a", "view", None, DAYS[0])], EVENT)
    store.append(only, 0)
    store.erase_users(spark.createDataFrame([("a",)], "user_id string"))
    store.append(only, 0)
    assert rows(store) == Counter()


def test_merging_small_files(spark, store):
    assert store.compact() == 3
    assert rows(store) == expected(0, 1, 2)
    assert [len(p) for p in paths(store).values()] == [1, 1, 1]
    assert store.compact() == 0
    store.append(spark.createDataFrame(batch(2), EVENT), 2)
    store.append(spark.createDataFrame(batch(3), EVENT), 3)
    store.erase_users(spark.createDataFrame([("a",)], "user_id string"))
    assert rows(store) == expected(0, 1, 2, 3, without="a")
    assert store.compact(through_batch=2) == 0 and store.compact() == 3
    assert rows(store) == expected(0, 1, 2, 3, without="a")


def test_files_of_full_size_are_left_alone(store):
    before = paths(store)
    assert store.compact(file_bytes=1) == 0
    assert paths(store) == before


def test_readers_skip_partitions_that_were_merged(store, monkeypatch):
    # The merge is cut short before the old partitions go.
    monkeypatch.setattr(store, "_drop", lambda slices: None)
    store.compact()
    assert len(store.slices()) == 12
    assert rows(store) == expected(0, 1, 2)
    monkeypatch.undo()
    assert store.compact() == 0 and len(store.slices()) == 3
    assert rows(store) == expected(0, 1, 2)


def test_erased_users_stay_away(spark, store, tmp_path):
    table = unique_name("users")
    users = spark.createDataFrame([("a", None, "IN", None), ("b", None, "DE", None), (None, None, "IN", None)], USER_TABLE_SCHEMA)
    seed_table(spark, table, USER_TABLE_SCHEMA, users)
    erased = ErasedUsers(spark, str(tmp_path / "erased"))
    assert erased.left_out_of(users).count() == 3
    erased.erase(users.where("country_code = 'IN'"), table, store)
    assert {r.user_id for r in spark.table(table).collect()} == {"b", None}
    assert rows(store) == expected(0, 1, 2, without="a")
    assert Counter(tuple(r) for r in erased.left_out_of(spark.createDataFrame(batch(3), EVENT)).select(*store.read().columns).collect()) == expected(3, without="a")


def test_counts_are_kept_from_new_batches_only(spark, store):
    counts = ActivityCounts(spark, unique_name("counts"), store)
    users = spark.createDataFrame([("a", None, "DE", None)], USER_TABLE_SCHEMA)
    countries = spark.createDataFrame([("DE", "Here")], "country_code string, country_name string")
    counts.refresh()
    counts.refresh()
    store.append(spark.createDataFrame(batch(3)[:3], EVENT), 3)
    newer = store.read(after_batch=counts.counted_through())
    assert newer.inputFiles() and all("first_batch=3" in f for f in newer.inputFiles())
    counts.refresh()
    got = {(r.user_id, r.country_name, r.date): r.event_count for r in counts.report(users, countries).collect()}
    assert got == {(u, "Here" if u == "a" else None, d): 4 if d == DAYS[0] else 3 for u in ("a", "b", None) for d in DAYS[:2]}


def test_only_report_days_with_new_counts_are_written(spark, store, tmp_path):
    counts, path = ActivityCounts(spark, unique_name("counts"), store), tmp_path / "report"
    users = spark.createDataFrame([("a", None, "DE", None)], USER_TABLE_SCHEMA)
    countries = spark.createDataFrame([("DE", "Here")], "country_code string, country_name string")

    def files() -> dict[str, set[str]]:
        return {day.name: {f.name for f in day.glob("*.parquet")} for day in path.glob("date=*")}

    counts.refresh()
    counts.write_report(users, countries, str(path))
    before, counted = files(), counts.counted_through()
    store.append(spark.createDataFrame(batch(3)[:3], EVENT), 3)
    counts.refresh()
    counts.write_report(users, countries, str(path), after_batch=counted)
    after = files()
    assert [day for day in sorted(before) if after[day] != before[day]] == ["date=2026-01-01"]
    columns = ["user_id", "country_name", "event_count", "date"]
    whole = counts.report(users, countries).select(*columns).collect()
    assert Counter(map(tuple, spark.read.parquet(str(path)).select(*columns).collect())) == Counter(map(tuple, whole))


def test_row_groups_without_a_user_are_skipped(spark):
    # "user_m" lies between the users of the file, so only the Bloom filter rules it out.
    store = EventStore(spark, unique_name("events"))
    events = spark.range(2000).selectExpr("'e' as event_id", "concat('user_', if(id % 2 = 0, 'a', 'z'), id) as user_id", "'view' as event_type", "timestamp'2026-01-01' as event_timestamp", "date'2026-01-01' as date")
    store.append(events.coalesce(1), 0)

    def rows_scanned(user: str) -> int:
        found = store.read().where(F.col("user_id") == user)
        plan = found._jdf.queryExecution().executedPlan()
        found._jdf.queryExecution().toRdd().count()
        scan = plan.collectLeaves().apply(0)
        return scan.metrics().apply("numOutputRows").value()

    assert rows_scanned("user_a2") == 2000
    assert rows_scanned("user_m") == 0

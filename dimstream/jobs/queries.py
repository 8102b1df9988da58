"""Runnable jobs over a data folder.

Each function takes ``(spark, root)``, where ``root`` is a folder holding
the input tables as ``<name>.parquet`` (``user_feed``, ``country_feed``,
``user_dim``, ``country_dim``, ``event_messages``), and returns the job's
result as a DataFrame.  Jobs that write (tables, reports, stored events)
write below the shared folder of ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstream.functions.messages import decode_messages, encode_events, message_rejects, repair_day_first
from dimstream.jobs.loads import (
    ingest_topic_file,
    load_countries_into,
    load_users_into,
    seed_table,
    stored_events,
)
from dimstream.jobs.user_table import UserTable
from dimstream.operators import merge
from dimstream.plans import behaviour as B
from dimstream.plans import countries as C
from dimstream.plans import dimensions as D
from dimstream.plans import events as E
from dimstream.plans import history as H
from dimstream.plans import records
from dimstream.plans import report as R
from dimstream.plans import users as U
from dimstream.session import new_folder, unique_name
from dimstream.sinks.tables import commit_table, create_report_table, replace_day, stage, write_days
from dimstream.sources import tables as T
from dimstream.sources.landing import select_files
from dimstream.streaming.counts import daily_type_counts_stream, latest_counts, record_count_changes
from dimstream.streaming.event_store import EventStore
from dimstream.streaming.ingest import run_until_done
from dimstream.streaming.sources import file_messages

REPORT_DAY = "2026-01-14"
PURGE_CODE = "IN"
RERUN_CUTOFF = "2026-01-21 00:00:00"
REPORT_COLUMNS = list(R.REPORT_COLUMNS)
#: Users who asked for their data.
ASKING_USERS = ("user_1000", "user_1022", "user_3840")
#: The delivery of user files that proved wrong.
WRONG_DELIVERY = "landing/user/2026-01-10/"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(T.event_messages(spark, root))


# ---------------------------------------------------------------- users


def parse_user_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed, permissive parse of the '.json' landing lines; failures keep their text in corrupt_record."""
    return U.parse_user_feed(T.user_feed(spark, root))


def user_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row: total, parsed, corrupt and keyless parsed user landing lines."""
    return U.user_feed_audit(T.user_feed(spark, root))


def user_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """User landing lines that cannot be loaded, with reason 'corrupt' or 'missing_key'."""
    return U.user_feed_rejects(T.user_feed(spark, root))


def user_feed_field_census(spark: SparkSession, root: str) -> DataFrame:
    """Top-level field names of the user landing objects: how many objects hold each, and how many non-null."""
    return U.field_census(T.user_feed(spark, root))


def select_user_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The '.json' user landing files a load reads, with their line counts."""
    return select_files(T.user_feed(spark, root), U.USER_SUFFIX)


def latest_user_versions(spark: SparkSession, root: str) -> DataFrame:
    """The user batch: newest clean version per user, missing country marked UNKNOWN."""
    return U.latest_user_versions(T.user_feed(spark, root))


def purge_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The user table without rows whose country code is exactly 'IN'."""
    return U.purge_country(T.user_dim(spark, root), PURGE_CODE)


def upsert_users_if_newer(spark: SparkSession, root: str) -> DataFrame:
    """The user table merged with the batch: inserts, and replacements by strictly newer versions."""
    return U.upsert_users(T.user_dim(spark, root), latest_user_versions(spark, root))


def upsert_users_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """As upsert_users_if_newer, with an unknown stored time ranking as oldest."""
    return U.upsert_users(T.user_dim(spark, root), latest_user_versions(spark, root), null_safe=True)


def _load_users(spark: SparkSession, root: str):
    name = unique_name("user_table")
    seed_table(spark, name, T.USER_TABLE_SCHEMA, T.user_dim(spark, root))
    return load_users_into(spark, T.user_feed(spark, root), name, PURGE_CODE)


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table after a full load (purge 'IN', merge the batch), committed as a new table version."""
    return _load_users(spark, root).table


def user_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per user id: inserted, deleted, updated or unchanged by load_users."""
    parsed = stage(U.parse_user_feed(T.user_feed(spark, root), keep_line=True), new_folder(spark, "staged", "user_feed"))
    return U.plan_user_load(parsed, T.user_dim(spark, root), PURGE_CODE).changes


def skipped_user_versions(spark: SparkSession, root: str) -> DataFrame:
    """Batch versions that matched a stored user but were not applied, with the reason."""
    return U.skipped_versions(T.user_dim(spark, root), latest_user_versions(spark, root), PURGE_CODE)


def user_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines that a user load set aside, read back."""
    return spark.read.parquet(_load_users(spark, root).rejects_path)


def load_users_keeping_table_format(spark: SparkSession, root: str) -> DataFrame:
    """A full user load into a table stored as ORC, which it stays."""
    name = unique_name("user_table_orc")
    seed_table(spark, name, T.USER_TABLE_SCHEMA, T.user_dim(spark, root), provider="orc")
    load_users_into(spark, T.user_feed(spark, root), name, PURGE_CODE)
    return spark.table(name)


def user_feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: user files, versions, the newest version and how many days it lags behind."""
    return U.feed_freshness(T.user_feed(spark, root))


def user_feed_types_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: each field of the user records, the types its values had, and in how many lines."""
    return U.field_types(T.user_feed(spark, root))


def withdraw_user_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The user table after one wrong delivery of files, loaded with the others, was undone."""
    table = UserTable(spark, unique_name("user_table"), PURGE_CODE)
    table.start_from(T.user_dim(spark, root))
    table.load(T.user_feed(spark, root))
    table.withdraw(WRONG_DELIVERY)
    return table.read()


def repair_user_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """The loaded user table after country codes in another case or with outer spaces were corrected."""
    name = unique_name("user_table")
    seed_table(spark, name, T.USER_TABLE_SCHEMA, T.user_dim(spark, root))
    loaded = load_users_into(spark, T.user_feed(spark, root), name, PURGE_CODE).table
    repaired = D.repair_country_codes(loaded, T.country_dim(spark, root))
    return commit_table(spark, name, repaired, new_folder(spark, "tables", name))


def user_country_history(spark: SparkSession, root: str) -> DataFrame:
    """The country of each user over time, as periods without gaps or overlaps."""
    return H.user_country_history(T.user_feed(spark, root), T.user_dim(spark, root))


# ---------------------------------------------------------------- countries


def country_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """The line counts that a country load reports, also when conflicting names then stop it."""
    name = unique_name("country_table")
    seed_table(spark, name, T.COUNTRY_TABLE_SCHEMA, T.country_dim(spark, root))
    reported: list[dict[str, int]] = []
    try:
        load_countries_into(spark, T.country_feed(spark, root), name, on_audit=reported.append)
    except merge.DuplicateKeyError:
        pass  # the counts were reported before the load stopped
    counts = [(reported[0]["total_rows"], reported[0]["parsed_rows"])]
    return spark.createDataFrame(counts, "total_rows bigint, parsed_rows bigint")


def country_feed_raw_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty '.csv' landing line split into its fields, header included."""
    return C.raw_fields(T.country_feed(spark, root))


def parse_country_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed, permissive parse of the '.csv' data lines into code and name."""
    return C.parse_country_feed(T.country_feed(spark, root))


def country_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row: total, parsed, corrupt and keyless parsed country landing lines."""
    return C.country_feed_audit(T.country_feed(spark, root))


def country_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Country landing lines that cannot be loaded, with reason 'corrupt' or 'missing_key'."""
    return C.country_feed_rejects(T.country_feed(spark, root))


def select_country_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The '.csv' country landing files a load reads, with their line counts."""
    return select_files(T.country_feed(spark, root), C.COUNTRY_SUFFIX)


def prepared_country_batch(spark: SparkSession, root: str) -> DataFrame:
    """The country batch: clean rows with a code, identical rows collapsed."""
    return C.prepared_country_batch(T.country_feed(spark, root))


def country_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes carrying different names across all landing files, backups included."""
    return C.key_conflicts(T.country_feed(spark, root))


def upsert_countries_if_changed(spark: SparkSession, root: str) -> DataFrame:
    """The country table merged with the batch: inserts, and names replaced when both known and different."""
    return C.upsert_countries(T.country_dim(spark, root), prepared_country_batch(spark, root))


def upsert_countries_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """As upsert_countries_if_changed, comparing names with NULL as a value."""
    return C.upsert_countries(T.country_dim(spark, root), prepared_country_batch(spark, root), null_safe=True)


def _load_countries(spark: SparkSession, root: str):
    name = unique_name("country_table")
    seed_table(spark, name, T.COUNTRY_TABLE_SCHEMA, T.country_dim(spark, root))
    return load_countries_into(spark, T.country_feed(spark, root), name)


def load_countries(spark: SparkSession, root: str) -> DataFrame:
    """The country table after a full load, committed as a new table version."""
    return _load_countries(spark, root).table


def country_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per country code: inserted, updated or unchanged by load_countries."""
    parsed = stage(C.parse_country_feed(T.country_feed(spark, root), keep_line=True), new_folder(spark, "staged", "country_feed"))
    return C.plan_country_load(parsed, T.country_dim(spark, root)).changes


def country_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Names a country load would replace: code, old name, new name."""
    return C.name_changes(T.country_dim(spark, root), prepared_country_batch(spark, root))


def rejects_per_landing_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landing lines per feed, file and reason."""
    users = U.user_feed_rejects(T.user_feed(spark, root)).withColumn("feed", F.lit("user"))
    countries = C.country_feed_rejects(T.country_feed(spark, root)).withColumn("feed", F.lit("country"))
    return (
        users.unionByName(countries)
        .groupBy("feed", "file_path", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# ---------------------------------------------------------------- dimensions


def user_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every stored user row with its country name, UNKNOWN when missing or unmatched."""
    return D.user_countries(T.user_dim(spark, root), T.country_dim(spark, root))


def users_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Stored user rows and distinct users per country name."""
    return D.users_per_country(T.user_dim(spark, root), T.country_dim(spark, root))


def orphan_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country codes used by stored users that the country table lacks."""
    return D.orphan_country_codes(T.user_dim(spark, root), T.country_dim(spark, root))


def dimension_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys in the user and country tables."""
    return D.dimension_key_violations(T.user_dim(spark, root), T.country_dim(spark, root))


def device_os_mix(spark: SparkSession, root: str) -> DataFrame:
    """Stored user rows per device operating system and version."""
    return D.device_os_mix(T.user_dim(spark, root))


def preview_user_table(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty user rows by user id, then creation time."""
    return D.preview_users(T.user_dim(spark, root))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    """Stored user ids with no message on the report day."""
    return D.inactive_users(T.user_dim(spark, root), E.events_for_day(_events(spark, root), REPORT_DAY))


# ---------------------------------------------------------------- events


def decode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message decoded into typed event columns and a UTC date (all NULL when undecodable)."""
    return _events(spark, root)


def event_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded, with reason 'null_value' or 'malformed'."""
    return message_rejects(T.event_messages(spark, root))


def encode_events_as_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events serialised back into key/value messages."""
    decoded = decode_messages(T.event_messages(spark, root), with_status=True)
    return encode_events(decoded.where("decoded"))


def events_for_day(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events of the report day."""
    return E.events_for_day(_events(spark, root), REPORT_DAY)


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, from its earliest delivery."""
    return E.distinct_events(_events(spark, root))


def duplicate_event_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once, with delivery count and arrival range."""
    return E.duplicate_deliveries(_events(spark, root))


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: messages, those arriving over ten minutes late, and the worst lateness."""
    return E.late_arrivals(_events(spark, root))


def _stale_days(messages: DataFrame, cutoff: str) -> DataFrame:
    # The cutoff applies to the messages themselves, so the scan skips old ones.
    late = messages.where(F.col("timestamp") > E.utc_instant(cutoff))
    return E.days_needing_rerun(decode_messages(late), cutoff)


def days_needing_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Report days before the cutoff that received messages after it."""
    return _stale_days(T.event_messages(spark, root), RERUN_CUTOFF)


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: message count, offset range and arrival range."""
    return E.partition_offsets(T.event_messages(spark, root))


def repair_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages rejected only for a time written day first, decoded after all."""
    return repair_day_first(T.event_messages(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each user, ended by more than 30 minutes without an event."""
    return B.user_sessions(E.distinct_events(_events(spark, root)))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the greatest number of visits open at the same moment, and when that was."""
    return B.peak_concurrent_sessions(stage(user_sessions(spark, root), new_folder(spark, "staged", "sessions")))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per day and number of days later: how many of the users first seen that day were active."""
    return B.user_retention(_events(spark, root))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day: users who viewed, then clicked, then purchased."""
    steps = E.distinct_events(_events(spark, root)).select("date", "user_id", "event_type", "event_timestamp")
    return B.purchase_funnel(stage(steps, new_folder(spark, "staged", "distinct_events")))


def activity_by_country_at_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per day and the country that the user had at the time."""
    history = stage(user_country_history(spark, root), new_folder(spark, "staged", "country_history"))
    return H.activity_by_country_at_event_time(_events(spark, root), history)


def event_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw event type spellings per normalised type, with message counts."""
    return E.event_type_variants(_events(spark, root))


def daily_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and event type: messages and distinct event ids."""
    return E.daily_event_type_counts(_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct active users per day."""
    return E.daily_active_users(_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate (HyperLogLog++) distinct active users per day."""
    return E.approx_daily_active_users(_events(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: event count, first and last event time, distinct event types."""
    return E.user_activity_summary(_events(spark, root))


def top_users_by_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten users sending the most messages."""
    return E.top_users(_events(spark, root))


def user_day_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per user and day, without lookups."""
    return E.user_day_event_counts(_events(spark, root))


def unknown_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Messages and events per user and day for users missing from the user table."""
    return E.unknown_user_events(_events(spark, root), T.user_dim(spark, root))


# ---------------------------------------------------------------- reports


def _dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return T.user_dim(spark, root), T.country_dim(spark, root)


def _write_day(spark: SparkSession, report: DataFrame, day: str) -> DataFrame:
    """Replace the day's partition of a fresh report table; return it."""
    name = unique_name("daily_report")
    create_report_table(spark, name, new_folder(spark, "reports", name))
    replace_day(spark, name, report, E.parse_day(day))
    return spark.table(name).where(F.col("date") == F.lit(E.parse_day(day))).select(*REPORT_COLUMNS)


def _read_days(spark: SparkSession, path: str) -> DataFrame:
    schema = "user_id string, country_name string, event_count bigint, date date"
    return spark.read.schema(schema).parquet(path).select(*REPORT_COLUMNS)


def _write_days(spark: SparkSession, report: DataFrame) -> DataFrame:
    path = new_folder(spark, "reports", "by_day")
    write_days(report, path)
    return _read_days(spark, path)


def daily_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """The daily report for the report day, written as that day's partition of a report table."""
    users, countries = _dims(spark, root)
    return _write_day(spark, R.daily_user_activity(_events(spark, root), users, countries, REPORT_DAY), REPORT_DAY)


def daily_user_activity_all(spark: SparkSession, root: str) -> DataFrame:
    """The report with the day test in the join condition: all events kept, only the day gets attributes."""
    users, countries = _dims(spark, root)
    return _write_days(spark, R.daily_user_activity_all(_events(spark, root), users, countries, REPORT_DAY))


def daily_user_activity_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The daily report counting each event id once (earliest delivery)."""
    users, countries = _dims(spark, root)
    events = E.distinct_events(_events(spark, root))
    return _write_day(spark, R.daily_user_activity(events, users, countries, REPORT_DAY), REPORT_DAY)


def activity_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The daily report for every day present, one partition per day."""
    users, countries = _dims(spark, root)
    return _write_days(spark, R.activity_backfill(_events(spark, root), users, countries))


def refresh_report(
    messages: DataFrame, users: DataFrame, countries: DataFrame, path: str, cutoff: str = RERUN_CUTOFF
) -> DataFrame:
    """Rebuild the days of the report at ``path`` that received messages after
    the cutoff, leave its other days as they are, and return the rebuilt days."""
    spark = messages.sparkSession
    stale = stage(_stale_days(messages, cutoff).select("date"), new_folder(spark, "stale_days"))
    write_days(R.activity_on(decode_messages(messages), users, countries, stale), path)
    return _read_days(spark, path).join(F.broadcast(stale), "date", "left_semi").select(*REPORT_COLUMNS)


def refresh_stale_report_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily report as it stood at the cutoff, with the days rebuilt that
    received messages after it; returns those days."""
    users, countries = _dims(spark, root)
    messages = T.event_messages(spark, root)
    path = new_folder(spark, "reports", "by_day")
    before = messages.where(F.col("timestamp") <= E.utc_instant(RERUN_CUTOFF))
    write_days(R.activity_backfill(decode_messages(before), users, countries), path)
    return refresh_report(messages, users, countries, path)


def country_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per country name and day."""
    users, countries = _dims(spark, root)
    return R.country_daily_activity(_events(spark, root), users, countries)


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded message with its user's country code and name."""
    users, countries = _dims(spark, root)
    return R.enriched_events(_events(spark, root), users, countries)


# ---------------------------------------------------------------- streams


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """The topic streamed into date-partitioned Parquet (with a preview stream), read back."""
    return stored_events(spark, ingest_topic_file(spark, T.table_path(root, "event_messages")))


def ingest_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The event ingestion with redelivered event ids dropped inside a
    10-minute event-time watermark; messages without an id are all kept.

    The whole topic is one batch here.  Over several batches, messages that
    arrive later than the watermark allows would be dropped too."""
    run = ingest_topic_file(spark, T.table_path(root, "event_messages"), dedup_delay="10 minutes")
    return stored_events(spark, run)


def stored_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored by the event ingestion."""
    return ingest_events(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def event_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per date partition of the event folder."""
    return ingest_events(spark, root).groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))


def streaming_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final state of a stateful stream counting messages per day and event type."""
    base = new_folder(spark, "streams", "daily_type_counts")
    counts = daily_type_counts_stream(file_messages(spark, T.table_path(root, "event_messages")))
    query = record_count_changes(counts, f"{base}/changes", f"{base}/checkpoint", trigger={"availableNow": True})
    run_until_done([query])
    return latest_counts(spark, f"{base}/changes")


def _event_store(spark: SparkSession, root: str) -> EventStore:
    """The topic, ingested into an event store."""
    store = EventStore(spark, unique_name("event_store"))
    topic = file_messages(spark, T.table_path(root, "event_messages")).repartition(spark.sparkContext.defaultParallelism)
    run_until_done([store.ingest(decode_messages(topic), new_folder(spark, "streams", "event_store"))])
    return store


def erase_users_from_stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events after those of all users of the purged country were deleted."""
    store = _event_store(spark, root)
    store.erase_users(T.user_dim(spark, root).where(F.col("country_code") == PURGE_CODE))
    return store.read()


def export_user_data(spark: SparkSession, root: str) -> DataFrame:
    """All that the user table, the landing files and the stored events hold about three users."""
    events = _event_store(spark, root).read()
    return records.user_records(ASKING_USERS, T.user_dim(spark, root), T.user_feed(spark, root), events)


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load countries, then users, then ingest events, then report the day
    from the freshly loaded tables and the stored events."""
    countries = unique_name("country_table")
    seed_table(spark, countries, T.COUNTRY_TABLE_SCHEMA, T.country_dim(spark, root))
    load_countries_into(spark, T.country_feed(spark, root), countries)
    users = unique_name("user_table")
    seed_table(spark, users, T.USER_TABLE_SCHEMA, T.user_dim(spark, root))
    load_users_into(spark, T.user_feed(spark, root), users, PURGE_CODE)
    events = stored_events(spark, ingest_topic_file(spark, T.table_path(root, "event_messages")))
    report = R.daily_user_activity(events, spark.table(users), spark.table(countries), REPORT_DAY)
    return _write_day(spark, report, REPORT_DAY)

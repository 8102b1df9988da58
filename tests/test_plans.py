"""Plan shapes that matter at scale, and the approximate count's accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimstream.functions.messages import decode_messages
from dimstream.jobs import queries as Q
from dimstream.operators.dedup import latest_per_key
from dimstream.plans import events as E
from dimstream.plans import report as R
from dimstream.sinks.tables import write_days
from dimstream.sources import tables as T
from dimstream.streaming.ingest import read_stored_events

from .conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_newest_per_key_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    text = latest_per_key(df, ["k"], "v")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_report_day_filter_prunes_stored_partitions(spark, tmp_path):
    path = str(tmp_path / "events")
    schema = "event_id string, user_id string, event_type string, event_timestamp timestamp, date date"
    rows = [("e1", "u1", "view", None, dt.date(2026, 1, 13)), ("e2", "u1", "view", None, dt.date(2026, 1, 14))]
    spark.createDataFrame(rows, schema).write.partitionBy("date").parquet(path)
    events = read_stored_events(spark, path)
    users = spark.createDataFrame([("u1", "US")], "user_id string, country_code string")
    countries = spark.createDataFrame([("US", "X")], "country_code string, country_name string")
    report = R.daily_user_activity(events, users, countries, "2026-01-14")
    scan = [line for line in physical(report).splitlines() if "FileScan parquet" in line]
    assert scan and all("PartitionFilters: [isnotnull(date" in line and "2026-01-14" in line for line in scan)


def test_decoded_filters_stay_above_the_decode(spark):
    events = decode_messages(T.event_messages(spark, data_dir("sf0.01")))
    plan = optimized(E.daily_active_users(events))
    # The parse is printed as VariantExpressionEvalUtils.parseJson.
    assert plan.count("parseJson") == 1, plan


def test_report_counts_before_joining(spark):
    root = data_dir("sf0.01")
    plan = optimized(R.daily_user_activity(decode_messages(T.event_messages(spark, root)),
                                           T.user_dim(spark, root), T.country_dim(spark, root), "2026-01-14"))
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
    first_agg_below = [i for i, line in enumerate(lines) if "Aggregate [user_id" in line and i > join]
    assert first_agg_below, "events must be aggregated per user and day below the join"


def test_no_python_in_job_plans(spark):
    root = data_dir("sf0.001")
    lazy_jobs = [
        Q.decode_event_messages, Q.event_message_rejects, Q.encode_events_as_messages, Q.distinct_events,
        Q.parse_user_feed, Q.user_feed_field_census, Q.parse_country_feed, Q.country_feed_raw_fields,
        Q.latest_user_versions, Q.upsert_users_if_newer, Q.upsert_countries_if_changed, Q.user_countries,
        Q.country_daily_activity, Q.enriched_events, Q.top_users_by_events, Q.approx_daily_active_users,
        Q.user_feed_audit, Q.user_feed_rejects, Q.select_user_landing_files, Q.purge_users_by_country,
        Q.upsert_users_null_safe, Q.skipped_user_versions, Q.country_feed_audit, Q.country_feed_rejects,
        Q.select_country_landing_files, Q.prepared_country_batch, Q.country_key_conflicts,
        Q.upsert_countries_null_safe, Q.country_name_changes, Q.rejects_per_landing_file, Q.users_per_country,
        Q.orphan_country_codes, Q.dimension_key_violations, Q.device_os_mix, Q.preview_user_table,
        Q.inactive_users, Q.events_for_day, Q.duplicate_event_deliveries, Q.late_event_arrivals,
        Q.days_needing_rerun, Q.topic_partition_offsets, Q.event_type_variants, Q.daily_event_type_counts,
        Q.daily_active_users, Q.user_activity_summary, Q.user_day_event_counts, Q.unknown_user_events,
    ]
    for job in lazy_jobs:
        text = physical(job(spark, root))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert node not in text, f"{job.__name__} runs Python: {node}"


def test_approximate_active_users_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {r.date: r.active_users for r in Q.daily_active_users(spark, root).collect()}
    approx = {r.date: r.active_users for r in Q.approx_daily_active_users(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, n, approx[day])


def test_merge_broadcasts_a_small_batch_instead_of_shuffling_the_table(spark):
    root = data_dir("sf0.01")
    plan = physical(Q.upsert_countries_if_changed(spark, root))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan and "FullOuter" not in plan


def test_cutoff_reaches_the_scan(spark):
    plan = physical(Q.days_needing_rerun(spark, data_dir("sf0.01")))
    assert "GreaterThan(timestamp" in plan, plan


def test_refresh_replaces_stale_days_only(spark, tmp_path):
    root, path = data_dir("sf0.01"), str(tmp_path / "report")
    stale = min(r.date for r in Q.days_needing_rerun(spark, root).collect())
    # A made-up report: one day without late messages, one that is stale.
    old = [("nobody", "Nowhere", 7, dt.date(2001, 1, 1)), ("nobody", "Nowhere", 7, stale)]
    write_days(spark.createDataFrame(old, "user_id string, country_name string, event_count long, date date"), path)
    dims = T.user_dim(spark, root), T.country_dim(spark, root)
    rebuilt = Q.refresh_report(T.event_messages(spark, root), *dims, path)
    assert rebuilt.where(F.col("date") == F.lit(stale)).count() > 0
    left = spark.read.parquet(path).where("user_id = 'nobody'").select("date").collect()
    assert [r.date for r in left] == [dt.date(2001, 1, 1)]

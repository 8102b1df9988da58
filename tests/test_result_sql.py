"""Every job with result SQL must return exactly the SQL's rows (as a
multiset, with the same column names) on the shared test tables and on the
small table copy full of NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from dimstream.jobs import queries as Q
from dimstream.plans import countries_sql as CS
from dimstream.plans import events_sql as ES
from dimstream.plans import report_sql as RS
from dimstream.plans import users_sql as US

from .conftest import assert_same_rows, data_dir

CASES = {
    "decode_event_messages": (Q.decode_event_messages, ES.DECODE_EVENT_MESSAGES_SQL),
    "event_message_rejects": (Q.event_message_rejects, ES.EVENT_MESSAGE_REJECTS_SQL),
    "events_for_day": (Q.events_for_day, ES.EVENTS_FOR_DAY_SQL),
    "distinct_events": (Q.distinct_events, ES.DISTINCT_EVENTS_SQL),
    "duplicate_event_deliveries": (Q.duplicate_event_deliveries, ES.DUPLICATE_EVENT_DELIVERIES_SQL),
    "late_event_arrivals": (Q.late_event_arrivals, ES.LATE_EVENT_ARRIVALS_SQL),
    "days_needing_rerun": (Q.days_needing_rerun, ES.DAYS_NEEDING_RERUN_SQL),
    "topic_partition_offsets": (Q.topic_partition_offsets, ES.TOPIC_PARTITION_OFFSETS_SQL),
    "ingest_events": (Q.ingest_events, ES.STORED_EVENTS_SQL),
    "stored_event_count": (Q.stored_event_count, ES.STORED_EVENT_COUNT_SQL),
    "erase_users_from_stored_events": (Q.erase_users_from_stored_events, ES.ERASED_STORED_EVENTS_SQL),
    "export_user_data": (Q.export_user_data, RS.USER_RECORDS_SQL),
    "ingest_events_dedup": (Q.ingest_events_dedup, ES.STORED_EVENTS_DEDUP_SQL),
    "event_partition_counts": (Q.event_partition_counts, ES.EVENT_PARTITION_COUNTS_SQL),
    "streaming_daily_counts": (Q.streaming_daily_counts, ES.STREAMING_DAILY_COUNTS_SQL),
    "daily_event_type_counts": (Q.daily_event_type_counts, ES.DAILY_EVENT_TYPE_COUNTS_SQL),
    "daily_active_users": (Q.daily_active_users, ES.DAILY_ACTIVE_USERS_SQL),
    "user_activity_summary": (Q.user_activity_summary, ES.USER_ACTIVITY_SUMMARY_SQL),
    "top_users_by_events": (Q.top_users_by_events, ES.TOP_USERS_BY_EVENTS_SQL),
    "user_day_event_counts": (Q.user_day_event_counts, ES.USER_DAY_EVENT_COUNTS_SQL),
    "unknown_user_events": (Q.unknown_user_events, ES.UNKNOWN_USER_EVENTS_SQL),
    "inactive_users": (Q.inactive_users, ES.INACTIVE_USERS_SQL),
    "parse_user_feed": (Q.parse_user_feed, US.PARSE_USER_FEED_SQL),
    "user_feed_audit": (Q.user_feed_audit, US.USER_FEED_AUDIT_SQL),
    "user_feed_rejects": (Q.user_feed_rejects, US.USER_FEED_REJECTS_SQL),
    "user_feed_field_census": (Q.user_feed_field_census, US.USER_FEED_FIELD_CENSUS_SQL),
    "select_user_landing_files": (Q.select_user_landing_files, US.SELECT_USER_LANDING_FILES_SQL),
    "latest_user_versions": (Q.latest_user_versions, US.LATEST_USER_VERSIONS_SQL),
    "purge_users_by_country": (Q.purge_users_by_country, US.PURGE_USERS_BY_COUNTRY_SQL),
    "upsert_users_if_newer": (Q.upsert_users_if_newer, US.UPSERT_USERS_IF_NEWER_SQL),
    "upsert_users_null_safe": (Q.upsert_users_null_safe, US.UPSERT_USERS_NULL_SAFE_SQL),
    "load_users": (Q.load_users, US.LOAD_USERS_SQL),
    "user_load_changes": (Q.user_load_changes, US.USER_LOAD_CHANGES_SQL),
    "skipped_user_versions": (Q.skipped_user_versions, US.SKIPPED_USER_VERSIONS_SQL),
    "country_feed_raw_fields": (Q.country_feed_raw_fields, CS.COUNTRY_FEED_RAW_FIELDS_SQL),
    "parse_country_feed": (Q.parse_country_feed, CS.PARSE_COUNTRY_FEED_SQL),
    "country_feed_audit": (Q.country_feed_audit, CS.COUNTRY_FEED_AUDIT_SQL),
    "country_feed_rejects": (Q.country_feed_rejects, CS.COUNTRY_FEED_REJECTS_SQL),
    "select_country_landing_files": (Q.select_country_landing_files, CS.SELECT_COUNTRY_LANDING_FILES_SQL),
    "prepared_country_batch": (Q.prepared_country_batch, CS.PREPARED_COUNTRY_BATCH_SQL),
    "country_key_conflicts": (Q.country_key_conflicts, CS.COUNTRY_KEY_CONFLICTS_SQL),
    "upsert_countries_if_changed": (Q.upsert_countries_if_changed, CS.UPSERT_COUNTRIES_IF_CHANGED_SQL),
    "upsert_countries_null_safe": (Q.upsert_countries_null_safe, CS.UPSERT_COUNTRIES_NULL_SAFE_SQL),
    "load_countries": (Q.load_countries, CS.LOAD_COUNTRIES_SQL),
    "country_load_changes": (Q.country_load_changes, CS.COUNTRY_LOAD_CHANGES_SQL),
    "user_countries": (Q.user_countries, RS.USER_COUNTRIES_SQL),
    "users_per_country": (Q.users_per_country, RS.USERS_PER_COUNTRY_SQL),
    "orphan_country_codes": (Q.orphan_country_codes, RS.ORPHAN_COUNTRY_CODES_SQL),
    "dimension_key_violations": (Q.dimension_key_violations, RS.DIMENSION_KEY_VIOLATIONS_SQL),
    "device_os_mix": (Q.device_os_mix, RS.DEVICE_OS_MIX_SQL),
    "preview_user_table": (Q.preview_user_table, RS.PREVIEW_USER_TABLE_SQL),
    "daily_user_activity": (Q.daily_user_activity, RS.DAILY_USER_ACTIVITY_SQL),
    "daily_user_activity_all": (Q.daily_user_activity_all, RS.DAILY_USER_ACTIVITY_ALL_SQL),
    "daily_user_activity_distinct": (Q.daily_user_activity_distinct, RS.DAILY_USER_ACTIVITY_DISTINCT_SQL),
    "activity_report_backfill": (Q.activity_report_backfill, RS.ACTIVITY_REPORT_BACKFILL_SQL),
    "refresh_stale_report_days": (Q.refresh_stale_report_days, RS.REFRESH_STALE_REPORT_DAYS_SQL),
    "country_daily_activity": (Q.country_daily_activity, RS.COUNTRY_DAILY_ACTIVITY_SQL),
    "enriched_events": (Q.enriched_events, RS.ENRICHED_EVENTS_SQL),
    "nightly_refresh": (Q.nightly_refresh, RS.NIGHTLY_REFRESH_SQL),
    "country_name_changes": (Q.country_name_changes, CS.COUNTRY_NAME_CHANGES_SQL),
    "rejects_per_landing_file": (Q.rejects_per_landing_file, RS.REJECTS_PER_LANDING_FILE_SQL),
    "event_type_variants": (Q.event_type_variants, RS.EVENT_TYPE_VARIANTS_SQL),
    "user_load_rejects": (Q.user_load_rejects, US.USER_FEED_REJECTS_SQL),
    "load_users_keeping_table_format": (Q.load_users_keeping_table_format, US.LOAD_USERS_SQL),
    "user_feed_freshness": (Q.user_feed_freshness, US.USER_FEED_FRESHNESS_SQL),
    "user_country_history": (Q.user_country_history, US.USER_COUNTRY_HISTORY_SQL),
    "country_load_audit": (Q.country_load_audit, CS.COUNTRY_LOAD_AUDIT_SQL),
    "repair_rejected_messages": (Q.repair_rejected_messages, ES.REPAIR_REJECTED_MESSAGES_SQL),
    "user_sessions": (Q.user_sessions, ES.USER_SESSIONS_SQL),
    "purchase_funnel": (Q.purchase_funnel, ES.PURCHASE_FUNNEL_SQL),
    "peak_concurrent_sessions": (Q.peak_concurrent_sessions, ES.PEAK_CONCURRENT_SESSIONS_SQL),
    "user_retention": (Q.user_retention, ES.USER_RETENTION_SQL),
    "user_feed_types_by_day": (Q.user_feed_types_by_day, US.USER_FEED_TYPES_BY_DAY_SQL),
    "withdraw_user_delivery": (Q.withdraw_user_delivery, US.WITHDRAWN_USER_DELIVERY_SQL),
    "repair_user_country_codes": (Q.repair_user_country_codes, US.REPAIRED_COUNTRY_CODES_SQL),
    "activity_by_country_at_event_time": (Q.activity_by_country_at_event_time, RS.ACTIVITY_BY_COUNTRY_AT_EVENT_TIME_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, duck_for, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), duck_for(folder), sql)

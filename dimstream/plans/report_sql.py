"""Result SQL (DuckDB dialect) for the dimension lookups and the daily
activity report, compared by the test suite with ``dimstream.plans.report``
and ``dimstream.plans.dimensions``."""

from dimstream.plans.countries_sql import LOADED_COUNTRIES, PARSED
from dimstream.plans.events_sql import DECODED_EVENTS
from dimstream.plans.users_sql import COUNTRY_PERIODS, LOADED_USERS, PARSED_USERS, USER_COLS


def user_rows_cte(users: str = "user_dim", countries: str = "country_dim") -> str:
    return f"""user_rows AS (
  SELECT u.user_id, u.country_code, coalesce(c.country_name, 'UNKNOWN') AS country_name
  FROM {users} u LEFT JOIN {countries} c ON u.country_code = c.country_code
)"""


USER_ROWS = user_rows_cte()

USER_COUNTRIES_SQL = f"WITH {USER_ROWS} SELECT user_id, country_code, country_name FROM user_rows"

USERS_PER_COUNTRY_SQL = f"""WITH {USER_ROWS}
SELECT country_name, count(*) AS user_rows, count(DISTINCT user_id) AS users FROM user_rows GROUP BY country_name"""

ORPHAN_COUNTRY_CODES_SQL = """
SELECT country_code, count(*) AS user_rows FROM user_dim
WHERE country_code IS NOT NULL
  AND country_code NOT IN (SELECT country_code FROM country_dim WHERE country_code IS NOT NULL)
GROUP BY country_code"""

DIMENSION_KEY_VIOLATIONS_SQL = """
SELECT 'user' AS dimension, user_id AS key_value, count(*) AS row_count FROM user_dim
GROUP BY user_id HAVING user_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'country', country_code, count(*) FROM country_dim
GROUP BY country_code HAVING country_code IS NULL OR count(*) >= 2"""

DEVICE_OS_MIX_SQL = """
SELECT device.os AS os, device.version AS version, count(*) AS user_rows FROM user_dim GROUP BY ALL"""

PREVIEW_USER_TABLE_SQL = f"""
SELECT {USER_COLS} FROM user_dim ORDER BY user_id ASC NULLS LAST, created_at ASC NULLS LAST LIMIT 20"""

REPORT_DAY = "DATE '2026-01-14'"


def report_sql(events: str, where: str, user_rows: str = "user_rows") -> str:
    """The report over ``events`` restricted by ``where``."""
    return f"""SELECT e.user_id, r.country_name, e."date", count(e.event_id) AS event_count
FROM {events} e LEFT JOIN {user_rows} r ON e.user_id = r.user_id
WHERE {where}
GROUP BY e.user_id, r.country_name, e."date\""""


DAILY_USER_ACTIVITY_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}
{report_sql('decoded', f'e."date" = {REPORT_DAY}')}"""

DAILY_USER_ACTIVITY_ALL_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}
SELECT e.user_id, r.country_name, e."date", count(e.event_id) AS event_count
FROM decoded e LEFT JOIN user_rows r ON e.user_id = r.user_id AND e."date" = {REPORT_DAY}
GROUP BY e.user_id, r.country_name, e."date\""""

DAILY_USER_ACTIVITY_DISTINCT_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}, first_delivery AS (
  SELECT * FROM decoded WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, "partition", "offset") = 1
)
{report_sql('first_delivery', f'e."date" = {REPORT_DAY}')}"""

ACTIVITY_REPORT_BACKFILL_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}
{report_sql('decoded', 'e."date" IS NOT NULL')}"""

REFRESH_STALE_REPORT_DAYS_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}, stale AS (
  SELECT DISTINCT "date" FROM decoded
  WHERE "date" < DATE '2026-01-21' AND arrived_at > TIMESTAMPTZ '2026-01-21 00:00:00+00:00'
)
{report_sql('decoded', 'e."date" IN (SELECT "date" FROM stale)')}"""

COUNTRY_DAILY_ACTIVITY_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}
SELECT e."date", r.country_name, count(e.event_id) AS event_count, count(DISTINCT e.user_id) AS users
FROM decoded e LEFT JOIN user_rows r ON e.user_id = r.user_id
GROUP BY e."date", r.country_name"""

ENRICHED_EVENTS_SQL = f"""WITH {DECODED_EVENTS}, {USER_ROWS}
SELECT e."partition", e."offset", e.event_id, e.user_id, e.event_type, e.event_timestamp, e."date",
       r.country_code, r.country_name
FROM decoded e LEFT JOIN user_rows r ON e.user_id = r.user_id"""

NIGHTLY_REFRESH_SQL = f"""WITH {DECODED_EVENTS}, {LOADED_COUNTRIES}, {LOADED_USERS},
{user_rows_cte('loaded_users', 'loaded_countries')}
{report_sql('decoded', f'e."date" = {REPORT_DAY}')}"""

REJECTS_PER_LANDING_FILE_SQL = f"""WITH {PARSED_USERS}, {PARSED}, rejected AS (
  SELECT 'user' AS feed, file_path,
         CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt' ELSE 'missing_key' END AS reason
  FROM parsed_users WHERE corrupt_record IS NOT NULL OR user_id IS NULL
  UNION ALL
  SELECT 'country', file_path,
         CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt' ELSE 'missing_key' END
  FROM parsed_countries WHERE corrupt_record IS NOT NULL OR country_code IS NULL
)
SELECT feed, file_path, reason, count(*) AS lines FROM rejected GROUP BY feed, file_path, reason"""

EVENT_TYPE_VARIANTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT lower(trim(event_type)) AS normalized_type, event_type, count(*) AS messages
FROM decoded GROUP BY lower(trim(event_type)), event_type"""


ACTIVITY_BY_COUNTRY_AT_EVENT_TIME_SQL = f"""WITH {DECODED_EVENTS}, {COUNTRY_PERIODS}
SELECT e."date", p.country_code, count(e.event_id) AS event_count, count(DISTINCT e.user_id) AS users
FROM decoded e LEFT JOIN country_periods p
  ON e.user_id = p.user_id AND p.valid_from <= e.event_timestamp
 AND (p.valid_to IS NULL OR p.valid_to > e.event_timestamp)
GROUP BY e."date", p.country_code"""

USER_RECORDS_SQL = f"""WITH {DECODED_EVENTS}, {PARSED_USERS}, records AS (
  SELECT 'table' AS source, user_id, created_at AS recorded_at, country_code, device,
         CAST(NULL AS VARCHAR) AS event_id, CAST(NULL AS VARCHAR) AS event_type
  FROM user_dim
  UNION ALL
  SELECT 'landing', user_id, created_at, country_code, device, NULL, NULL
  FROM parsed_users WHERE corrupt_record IS NULL
  UNION ALL
  SELECT 'event', user_id, event_timestamp, NULL, NULL, event_id, event_type FROM decoded
)
SELECT * FROM records WHERE user_id IN ('user_1000', 'user_1022', 'user_3840')"""

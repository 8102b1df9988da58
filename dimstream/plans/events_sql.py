"""Result SQL (DuckDB dialect) for the event queries.

Each constant states, in plain SQL over the input tables, what the matching
function in ``dimstream.plans.events`` / ``dimstream.plans.report`` returns;
the test suite runs both and compares the results.  ``DECODED_EVENTS`` is
the shared first step: one row per message with the strict decoding rules.
"""

# ISO-8601 timestamps accepted in messages and landing records.
ISO_TIMESTAMP_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"

# A JSON field read as text: strings as is, numbers as their JSON text,
# NULL when absent or null; other JSON types make the record undecodable.
TEXT_KINDS = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"


def text_ok(kind: str) -> str:
    return f"({kind} IS NULL OR {kind} = 'NULL' OR {kind} IN {TEXT_KINDS})"


def iso_value(kind: str, text: str) -> str:
    """Typed value of an ISO timestamp field (zone-less text is UTC)."""
    return (
        f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{ISO_TIMESTAMP_RE}') "
        f"THEN try_cast(CASE WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {text} "
        f"ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"
    )


def ts_ok(kind: str, value: str) -> str:
    return f"({kind} IS NULL OR {kind} = 'NULL' OR ({kind} = 'VARCHAR' AND {value} IS NOT NULL))"


DECODED_EVENTS = f"""
msg AS (
  SELECT "partition", "offset", "timestamp" AS arrived_at, "value" IS NULL AS null_value,
         try(decode("value")) AS txt
  FROM event_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS o FROM msg
), kinds AS (
  SELECT *, json_type(o, '$.event_id') AS k_id, json_type(o, '$.user_id') AS k_user,
         json_type(o, '$.event_type') AS k_type, json_type(o, '$.event_timestamp') AS k_ts,
         json_extract_string(o, '$.event_timestamp') AS ts_text
  FROM obj
), typed AS (
  SELECT *, {iso_value('k_ts', 'ts_text')} AS ts_val FROM kinds
), checked AS (
  SELECT *, (o IS NOT NULL AND {text_ok('k_id')} AND {text_ok('k_user')} AND {text_ok('k_type')}
             AND {ts_ok('k_ts', 'ts_val')}) AS good
  FROM typed
), decoded AS (
  SELECT "partition", "offset", arrived_at, txt, null_value, good,
         CASE WHEN good THEN json_extract_string(o, '$.event_id') END AS event_id,
         CASE WHEN good THEN json_extract_string(o, '$.user_id') END AS user_id,
         CASE WHEN good THEN json_extract_string(o, '$.event_type') END AS event_type,
         CASE WHEN good THEN ts_val END AS event_timestamp,
         CAST(timezone('UTC', CASE WHEN good THEN ts_val END) AS DATE) AS "date"
  FROM checked
)"""

EVENT_COLS = '"partition", "offset", arrived_at, event_id, user_id, event_type, event_timestamp, "date"'

DECODE_EVENT_MESSAGES_SQL = f"WITH {DECODED_EVENTS} SELECT {EVENT_COLS} FROM decoded"

EVENT_MESSAGE_REJECTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT "partition", "offset", arrived_at, txt AS value_text,
       CASE WHEN null_value THEN 'null_value' ELSE 'malformed' END AS reason
FROM decoded WHERE NOT good"""

EVENTS_FOR_DAY_SQL = f"""WITH {DECODED_EVENTS}
SELECT {EVENT_COLS} FROM decoded WHERE "date" = DATE '2026-01-14'"""

DISTINCT_EVENTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT {EVENT_COLS} FROM decoded WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, "partition", "offset") = 1"""

DUPLICATE_EVENT_DELIVERIES_SQL = f"""WITH {DECODED_EVENTS}
SELECT event_id, count(*) AS deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2"""

LATE_EVENT_ARRIVALS_SQL = f"""WITH {DECODED_EVENTS}
SELECT "date", count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_timestamp) > 600000000) AS late_messages,
       max(epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1000000.0 AS max_lateness_seconds
FROM decoded WHERE event_timestamp IS NOT NULL GROUP BY "date\""""

DAYS_NEEDING_RERUN_SQL = f"""WITH {DECODED_EVENTS}
SELECT "date", count(*) AS messages_after_cutoff FROM decoded
WHERE "date" < DATE '2026-01-21' AND arrived_at > TIMESTAMPTZ '2026-01-21 00:00:00+00:00'
GROUP BY "date\""""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM event_messages GROUP BY "partition\""""

STORED_EVENTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT event_id, user_id, event_type, event_timestamp, "date" FROM decoded"""

# One run over the whole topic is one micro-batch, so the watermark drops
# nothing and every repeated event id keeps one row (redeliveries are
# identical); rows without an id are all kept.
STORED_EVENTS_DEDUP_SQL = f"""WITH {DECODED_EVENTS}, first_delivery AS (
  SELECT * FROM decoded WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, "partition", "offset") = 1
)
SELECT event_id, user_id, event_type, event_timestamp, "date" FROM decoded WHERE event_id IS NULL
UNION ALL
SELECT event_id, user_id, event_type, event_timestamp, "date" FROM first_delivery"""

# The stored events without those of the users whose country is purged.
ERASED_STORED_EVENTS_SQL = f"""{STORED_EVENTS_SQL}
WHERE user_id IS NULL
   OR user_id NOT IN (SELECT user_id FROM user_dim WHERE country_code = 'IN' AND user_id IS NOT NULL)"""

STORED_EVENT_COUNT_SQL = "SELECT count(*) AS row_count FROM event_messages"

EVENT_PARTITION_COUNTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT "date", count(*) AS row_count FROM decoded GROUP BY "date\""""

STREAMING_DAILY_COUNTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT "date", event_type, count(*) AS messages FROM decoded WHERE "date" IS NOT NULL
GROUP BY "date", event_type"""

DAILY_EVENT_TYPE_COUNTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT "date", event_type, count(*) AS messages, count(DISTINCT event_id) AS events
FROM decoded GROUP BY "date", event_type"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {DECODED_EVENTS}
SELECT "date", count(DISTINCT user_id) AS active_users FROM decoded WHERE "date" IS NOT NULL GROUP BY "date\""""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {DECODED_EVENTS}
SELECT user_id, count(event_id) AS event_count, min(event_timestamp) AS first_event_at,
       max(event_timestamp) AS last_event_at, count(DISTINCT event_type) AS event_types
FROM decoded WHERE user_id IS NOT NULL GROUP BY user_id"""

TOP_USERS_BY_EVENTS_SQL = f"""WITH {DECODED_EVENTS}, counts AS (
  SELECT user_id, count(*) AS messages FROM decoded WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id) AS INTEGER) AS "rank", user_id, messages
FROM counts ORDER BY messages DESC, user_id LIMIT 10"""

USER_DAY_EVENT_COUNTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT user_id, "date", count(event_id) AS event_count FROM decoded GROUP BY user_id, "date\""""

UNKNOWN_USER_EVENTS_SQL = f"""WITH {DECODED_EVENTS}
SELECT user_id, "date", count(*) AS messages, count(event_id) AS events FROM decoded
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_dim WHERE user_id IS NOT NULL)
GROUP BY user_id, "date\""""

INACTIVE_USERS_SQL = f"""WITH {DECODED_EVENTS}
SELECT DISTINCT user_id FROM user_dim WHERE user_id IS NOT NULL
AND user_id NOT IN (SELECT user_id FROM decoded WHERE "date" = DATE '2026-01-14' AND user_id IS NOT NULL)"""

_FIRST_DELIVERIES = f"""{DECODED_EVENTS}, first_deliveries AS (
  SELECT * FROM decoded WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, "partition", "offset") = 1
)"""

USER_SESSIONS_SQL = f"""WITH {_FIRST_DELIVERIES}, timed AS (
  SELECT user_id, event_id, event_type, event_timestamp,
         epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER (
           PARTITION BY user_id ORDER BY event_timestamp, event_id)) AS pause
  FROM first_deliveries WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800000000) OVER (
           PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM timed
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit"""

PURCHASE_FUNNEL_SQL = f"""WITH {_FIRST_DELIVERIES}, d AS (
  SELECT "date" AS day, user_id AS who, event_type AS kind, event_timestamp AS moment FROM first_deliveries
  WHERE "date" IS NOT NULL
), v AS (
  SELECT day, who, min(moment) AS moment FROM d WHERE kind = 'view' AND who IS NOT NULL GROUP BY day, who
), c AS (
  SELECT day, who, min(d.moment) AS moment FROM d JOIN v USING (day, who) WHERE kind = 'click' AND d.moment > v.moment GROUP BY day, who
), p AS (
  SELECT DISTINCT day, who FROM d JOIN c USING (day, who) WHERE kind = 'purchase' AND d.moment > c.moment
)
SELECT day AS "date", (SELECT count(*) FROM v WHERE v.day = days.day) AS viewed,
       (SELECT count(*) FROM c WHERE c.day = days.day) AS clicked,
       (SELECT count(*) FROM p WHERE p.day = days.day) AS purchased
FROM (SELECT DISTINCT day FROM d) days"""

REPAIR_REJECTED_MESSAGES_SQL = f"""WITH {DECODED_EVENTS}, day_first AS (
  SELECT *, try_cast(regexp_replace(ts_text, '(..)/(..)/(....) (.*)', '\\3-\\2-\\1T\\4Z') AS TIMESTAMPTZ) AS repaired
  FROM checked
  WHERE NOT good AND o IS NOT NULL AND {text_ok('k_id')} AND {text_ok('k_user')} AND {text_ok('k_type')}
    AND k_ts = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)
SELECT "partition", "offset", arrived_at, json_extract_string(o, '$.event_id') AS event_id,
       json_extract_string(o, '$.user_id') AS user_id, json_extract_string(o, '$.event_type') AS event_type,
       repaired AS event_timestamp, CAST(timezone('UTC', repaired) AS DATE) AS "date"
FROM day_first WHERE repaired IS NOT NULL"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""WITH visits AS ({USER_SESSIONS_SQL}), spans AS (
  SELECT epoch_us(session_start) AS opened, epoch_us(session_end) AS closed FROM visits
), by_day AS (
  SELECT unnest(range(opened // 86400000000, closed // 86400000000 + 1)) AS day, opened, closed FROM spans
), clipped AS (
  SELECT day, greatest(opened, day * 86400000000) AS opened, closed FROM by_day
), counted AS (
  SELECT day, opened AS moment,
         (SELECT count(*) FROM clipped c WHERE c.day = o.day AND c.opened <= o.opened AND c.closed >= o.opened) AS n
  FROM (SELECT DISTINCT day, opened FROM clipped) o
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS "date", n AS peak_sessions, make_timestamptz(moment) AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1"""

USER_RETENTION_SQL = f"""WITH {DECODED_EVENTS}, active AS (
  SELECT DISTINCT user_id, "date" AS day FROM decoded WHERE user_id IS NOT NULL AND "date" IS NOT NULL
), firsts AS (SELECT user_id, min(day) AS first_date FROM active GROUP BY user_id)
SELECT first_date, CAST(day - first_date AS INTEGER) AS days_later,
       (SELECT count(*) FROM firsts f WHERE f.first_date = firsts.first_date) AS new_users, count(*) AS active_users
FROM active JOIN firsts USING (user_id) GROUP BY first_date, day"""

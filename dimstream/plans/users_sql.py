"""Result SQL (DuckDB dialect) for the user-dimension queries.

``PARSED_USERS`` states the landing-line parse; the other constants build
on it.  The test suite compares each with the matching function in
``dimstream.plans.users``.
"""

from dimstream.plans.events_sql import iso_value, text_ok, ts_ok

PARSED_USERS = f"""
u_lines AS (
  SELECT file_path, line_no, line FROM user_feed
  WHERE suffix(file_path, '.json') AND NOT regexp_full_match(line, '\\s*')
), u_obj AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS o FROM u_lines
), u_kinds AS (
  SELECT *, json_type(o, '$.user_id') AS k_user, json_type(o, '$.country_code') AS k_country,
         json_type(o, '$.created_at') AS k_created, json_extract_string(o, '$.created_at') AS created_text,
         json_type(o, '$.device') AS k_dev, json_type(o, '$.device.os') AS k_os,
         json_type(o, '$.device.version') AS k_ver
  FROM u_obj
), u_typed AS (
  SELECT *, {iso_value('k_created', 'created_text')} AS created_val,
         CASE WHEN k_ver IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(o, '$.device.version') AS INTEGER) END
           AS ver_val
  FROM u_kinds
), u_checked AS (
  SELECT *, (o IS NOT NULL AND {text_ok('k_user')} AND {text_ok('k_country')}
             AND {ts_ok('k_created', 'created_val')}
             AND (k_dev IS NULL OR k_dev = 'NULL' OR (k_dev = 'OBJECT'
                  AND (k_os IS NULL OR k_os IN ('NULL', 'VARCHAR'))
                  AND (k_ver IS NULL OR k_ver = 'NULL' OR ver_val IS NOT NULL)))) AS good
  FROM u_typed
), parsed_users AS (
  SELECT file_path, line_no, line,
         CASE WHEN good THEN json_extract_string(o, '$.user_id') END AS user_id,
         CASE WHEN good THEN created_val END AS created_at,
         CASE WHEN good THEN json_extract_string(o, '$.country_code') END AS country_code,
         CASE WHEN good AND k_dev = 'OBJECT'
              THEN struct_pack(os := json_extract_string(o, '$.device.os'), version := ver_val) END AS device,
         CASE WHEN NOT good THEN line END AS corrupt_record
  FROM u_checked
)"""

BATCH_USERS = f"""{PARSED_USERS}, batch_users AS (
  SELECT user_id, created_at, coalesce(country_code, 'UNKNOWN') AS country_code, device
  FROM parsed_users WHERE corrupt_record IS NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY created_at DESC NULLS LAST, file_path DESC, line_no DESC) = 1
)"""

USER_COLS = "user_id, created_at, country_code, device"

PARSE_USER_FEED_SQL = f"""WITH {PARSED_USERS}
SELECT file_path, line_no, user_id, created_at, country_code, device, corrupt_record FROM parsed_users"""

USER_FEED_AUDIT_SQL = f"""WITH {PARSED_USERS}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE corrupt_record IS NULL) AS parsed_rows,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS corrupt_rows,
       count(*) FILTER (WHERE corrupt_record IS NULL AND user_id IS NULL) AS missing_key_rows
FROM parsed_users"""

USER_FEED_REJECTS_SQL = f"""WITH {PARSED_USERS}
SELECT file_path, line_no, line, CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt' ELSE 'missing_key' END AS reason
FROM parsed_users WHERE corrupt_record IS NOT NULL OR user_id IS NULL"""

USER_FEED_FIELD_CENSUS_SQL = """
WITH objs AS (
  SELECT line FROM user_feed
  WHERE suffix(file_path, '.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
), fields AS (SELECT line, unnest(json_keys(line)) AS field_name FROM objs)
SELECT field_name, count(*) AS lines_present,
       count(*) FILTER (WHERE json_type(line, '$."' || field_name || '"') <> 'NULL') AS lines_non_null
FROM fields GROUP BY field_name"""

SELECT_USER_LANDING_FILES_SQL = """
SELECT file_path, count(*) AS line_count FROM user_feed WHERE suffix(file_path, '.json') GROUP BY file_path"""

LATEST_USER_VERSIONS_SQL = f"WITH {BATCH_USERS} SELECT {USER_COLS} FROM batch_users"

PURGE_USERS_BY_COUNTRY_SQL = f"""
SELECT {USER_COLS} FROM user_dim WHERE NOT coalesce(country_code = 'IN', false)"""


def merge_users_sql(target: str, replace: str) -> str:
    """The merge of ``batch_users`` into ``target`` (a CTE or table name);
    ``replace`` is the update condition over ``t`` and ``s``."""
    pick = f"(t.t_present IS NULL OR (s.s_present AND coalesce({replace}, false)))"
    cols = ", ".join(f"CASE WHEN {pick} THEN s.{c} ELSE t.{c} END AS {c}" for c in USER_COLS.split(", "))
    return f"""SELECT {cols}
FROM (SELECT {USER_COLS}, true AS t_present FROM {target}) t
FULL OUTER JOIN (SELECT {USER_COLS}, true AS s_present FROM batch_users) s ON t.user_id = s.user_id"""


NEWER = "s.created_at > t.created_at"
NEWER_NULL_SAFE = "s.created_at IS NOT NULL AND (t.created_at IS NULL OR s.created_at > t.created_at)"

UPSERT_USERS_IF_NEWER_SQL = f"WITH {BATCH_USERS} {merge_users_sql('user_dim', NEWER)}"

UPSERT_USERS_NULL_SAFE_SQL = f"WITH {BATCH_USERS} {merge_users_sql('user_dim', NEWER_NULL_SAFE)}"

LOADED_USERS = f"""{BATCH_USERS}, purged_users AS (
  SELECT {USER_COLS} FROM user_dim WHERE NOT coalesce(country_code = 'IN', false)
), loaded_users AS ({merge_users_sql('purged_users', NEWER)})"""

LOAD_USERS_SQL = f"WITH {LOADED_USERS} SELECT {USER_COLS} FROM loaded_users"


def change_log_sql(before: str, after: str, key: str, cols: str) -> str:
    """Per key: inserted, deleted, unchanged or updated (rows compared as
    multisets, NULL equal to NULL)."""
    return f"""b AS (SELECT {cols} FROM {before} WHERE {key} IS NOT NULL),
a AS (SELECT {cols} FROM {after} WHERE {key} IS NOT NULL),
chg AS (
  SELECT DISTINCT {key} FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
  UNION SELECT DISTINCT {key} FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
), kb AS (SELECT DISTINCT {key} FROM b), ka AS (SELECT DISTINCT {key} FROM a)
SELECT coalesce(kb.{key}, ka.{key}) AS {key},
       CASE WHEN kb.{key} IS NULL THEN 'inserted' WHEN ka.{key} IS NULL THEN 'deleted'
            WHEN chg.{key} IS NULL THEN 'unchanged' ELSE 'updated' END AS change
FROM kb FULL OUTER JOIN ka ON kb.{key} = ka.{key}
LEFT JOIN chg ON chg.{key} = coalesce(kb.{key}, ka.{key})"""


USER_LOAD_CHANGES_SQL = f"WITH {LOADED_USERS}, {change_log_sql('user_dim', 'loaded_users', 'user_id', USER_COLS)}"

SKIPPED_USER_VERSIONS_SQL = f"""WITH {BATCH_USERS}, purged_users AS (
  SELECT {USER_COLS} FROM user_dim WHERE NOT coalesce(country_code = 'IN', false)
), kept AS (
  SELECT s.user_id, s.created_at AS source_created_at, t.created_at AS target_created_at
  FROM batch_users s JOIN purged_users t ON s.user_id = t.user_id
  WHERE NOT coalesce(s.created_at > t.created_at, false)
)
SELECT user_id, source_created_at, target_created_at,
       CASE WHEN source_created_at IS NULL OR target_created_at IS NULL THEN 'null_time'
            WHEN source_created_at = target_created_at THEN 'equal' ELSE 'older' END AS reason
FROM kept
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY target_created_at ASC NULLS FIRST) = 1"""

USER_FEED_FRESHNESS_SQL = f"""WITH {PARSED_USERS}, landed AS (
  SELECT *, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS folder
  FROM parsed_users WHERE corrupt_record IS NULL AND user_id IS NOT NULL
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(folder, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(folder AS DATE) END
    AS landing_date
  FROM landed
), days AS (
  SELECT landing_date, count(DISTINCT file_path) AS files, count(*) AS versions, max(created_at) AS newest_version
  FROM dated GROUP BY landing_date
)
SELECT *, CAST(landing_date - CAST(timezone('UTC', newest_version) AS DATE) AS INTEGER) AS days_behind FROM days"""

COUNTRY_PERIODS = f"""{PARSED_USERS}, known_versions AS (
  SELECT user_id, created_at, coalesce(country_code, 'UNKNOWN') AS country_code, 0 AS stored, file_path, line_no
  FROM parsed_users WHERE corrupt_record IS NULL
  UNION ALL
  SELECT user_id, created_at, coalesce(country_code, 'UNKNOWN'), 1, '', 0 FROM user_dim
), one_per_time AS (
  SELECT * FROM known_versions WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, created_at
    ORDER BY stored DESC, file_path DESC, line_no DESC, country_code DESC) = 1
), country_periods AS (
  SELECT user_id, country_code, created_at AS valid_from,
         lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS valid_to
  FROM one_per_time
)"""

USER_COUNTRY_HISTORY_SQL = f"WITH {COUNTRY_PERIODS} SELECT * FROM country_periods"

# Holds for field names without dots, brackets and quotes that occur once in their object.
USER_FEED_TYPES_BY_DAY_SQL = """
WITH objects AS (
  SELECT file_path, line_no, line, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS folder FROM user_feed
  WHERE suffix(file_path, '.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
), fields AS (
  SELECT DISTINCT file_path, line_no, folder, regexp_replace(fullkey[3:], '\\[[0-9]+\\]', '[]', 'g') AS field,
         CASE "type" WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction' ELSE lower("type") END AS "type"
  FROM objects, json_tree(objects.line) WHERE fullkey <> '$'
)
SELECT CASE WHEN regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(folder AS DATE) END AS landing_date,
       field, "type", count(*) AS lines
FROM fields GROUP BY ALL"""

WITHDRAWN_USER_DELIVERY_SQL = f"""WITH user_feed AS (
  SELECT * FROM main.user_feed WHERE NOT starts_with(file_path, 'landing/user/2026-01-10/')
), {LOADED_USERS} SELECT {USER_COLS} FROM loaded_users"""

REPAIRED_COUNTRY_CODES_SQL = f"""WITH {LOADED_USERS}, plain_codes AS (
  SELECT upper(trim(country_code, ' ')) AS plain, min(country_code) AS known FROM country_dim
  WHERE country_code IS NOT NULL GROUP BY plain HAVING count(DISTINCT country_code) = 1
)
SELECT user_id, created_at, coalesce(known, country_code) AS country_code, device
FROM loaded_users LEFT JOIN plain_codes ON upper(trim(country_code, ' ')) = plain"""

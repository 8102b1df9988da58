"""Result SQL (DuckDB dialect) for the country-dimension queries.

``csv_lines`` states the CSV field grammar with regular expressions: a
field is wholly quoted (commas allowed, ``""`` for a quote) or unquoted text
without commas or quotes; an empty unquoted field is NULL.
"""

from dimstream.plans.users_sql import change_log_sql

_QUOTED = '"(?:[^"]|"")*"'
_PLAIN = '[^,"]*'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED = f"{_FIELD}(?:,{_FIELD})*"


def csv_lines(where: str) -> str:
    """CTE ``c_fields``: feed lines selected by ``where`` with their fields
    (NULL for a malformed line)."""
    return f"""c_lines AS (
  SELECT file_path, line_no, line FROM country_feed WHERE {where}
), c_fields AS (
  SELECT file_path, line_no, line,
         CASE WHEN regexp_full_match(line, '{WELL_FORMED}') THEN
           list_transform(regexp_extract_all(',' || line, ',({_QUOTED}|{_PLAIN})', 1),
             lambda x: CASE WHEN x[1:1] = '"' THEN replace(x[2:-2], '""', '"') WHEN x = '' THEN NULL ELSE x END)
         END AS fields
  FROM c_lines
)"""


NOT_BLANK = "NOT regexp_full_match(line, '\\s*')"


def parsed_countries(where: str) -> str:
    return f"""{csv_lines(where)}, parsed_countries AS (
  SELECT file_path, line_no, line,
         CASE WHEN len(fields) = 2 THEN fields[1] END AS country_code,
         CASE WHEN len(fields) = 2 THEN fields[2] END AS country_name,
         CASE WHEN fields IS NULL OR len(fields) <> 2 THEN line END AS corrupt_record
  FROM c_fields
)"""


CSV_DATA_LINES = f"suffix(file_path, '.csv') AND line_no > 1 AND {NOT_BLANK}"
PARSED = parsed_countries(CSV_DATA_LINES)

COUNTRY_FEED_RAW_FIELDS_SQL = f"""WITH {csv_lines("suffix(file_path, '.csv') AND " + NOT_BLANK)}
SELECT file_path, line_no, fields, CAST(len(fields) AS INTEGER) AS field_count FROM c_fields"""

PARSE_COUNTRY_FEED_SQL = f"""WITH {PARSED}
SELECT file_path, line_no, country_code, country_name, corrupt_record FROM parsed_countries"""

COUNTRY_FEED_AUDIT_SQL = f"""WITH {PARSED}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE corrupt_record IS NULL) AS parsed_rows,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS corrupt_rows,
       count(*) FILTER (WHERE corrupt_record IS NULL AND country_code IS NULL) AS missing_key_rows
FROM parsed_countries"""

COUNTRY_FEED_REJECTS_SQL = f"""WITH {PARSED}
SELECT file_path, line_no, line,
       CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt' ELSE 'missing_key' END AS reason
FROM parsed_countries WHERE corrupt_record IS NOT NULL OR country_code IS NULL"""

SELECT_COUNTRY_LANDING_FILES_SQL = """
SELECT file_path, count(*) AS line_count FROM country_feed WHERE suffix(file_path, '.csv') GROUP BY file_path"""

BATCH_COUNTRIES = f"""{PARSED}, batch_countries AS (
  SELECT DISTINCT country_code, country_name FROM parsed_countries
  WHERE corrupt_record IS NULL AND country_code IS NOT NULL
)"""

PREPARED_COUNTRY_BATCH_SQL = f"WITH {BATCH_COUNTRIES} SELECT country_code, country_name FROM batch_countries"

COUNTRY_KEY_CONFLICTS_SQL = f"""WITH {parsed_countries("line_no > 1 AND " + NOT_BLANK)}
SELECT country_code,
       count(DISTINCT country_name) + max(CASE WHEN country_name IS NULL THEN 1 ELSE 0 END) AS name_count,
       count(DISTINCT file_path) AS file_count
FROM parsed_countries WHERE corrupt_record IS NULL AND country_code IS NOT NULL
GROUP BY country_code
HAVING count(DISTINCT country_name) + max(CASE WHEN country_name IS NULL THEN 1 ELSE 0 END) >= 2"""


def merge_countries_sql(target: str, replace: str) -> str:
    pick = f"(t.t_present IS NULL OR (s.s_present AND coalesce({replace}, false)))"
    return f"""SELECT CASE WHEN {pick} THEN s.country_code ELSE t.country_code END AS country_code,
       CASE WHEN {pick} THEN s.country_name ELSE t.country_name END AS country_name
FROM (SELECT country_code, country_name, true AS t_present FROM {target}) t
FULL OUTER JOIN (SELECT country_code, country_name, true AS s_present FROM batch_countries) s
  ON t.country_code = s.country_code"""


CHANGED = "s.country_name <> t.country_name"
CHANGED_NULL_SAFE = "s.country_name IS DISTINCT FROM t.country_name"

UPSERT_COUNTRIES_IF_CHANGED_SQL = f"WITH {BATCH_COUNTRIES} {merge_countries_sql('country_dim', CHANGED)}"

UPSERT_COUNTRIES_NULL_SAFE_SQL = f"WITH {BATCH_COUNTRIES} {merge_countries_sql('country_dim', CHANGED_NULL_SAFE)}"

LOADED_COUNTRIES = f"{BATCH_COUNTRIES}, loaded_countries AS ({merge_countries_sql('country_dim', CHANGED)})"

LOAD_COUNTRIES_SQL = f"WITH {LOADED_COUNTRIES} SELECT country_code, country_name FROM loaded_countries"

COUNTRY_LOAD_CHANGES_SQL = (
    f"WITH {LOADED_COUNTRIES}, "
    f"{change_log_sql('country_dim', 'loaded_countries', 'country_code', 'country_code, country_name')}"
)

COUNTRY_NAME_CHANGES_SQL = f"""WITH {BATCH_COUNTRIES}
SELECT t.country_code, t.country_name AS old_name, s.country_name AS new_name
FROM country_dim t JOIN batch_countries s ON t.country_code = s.country_code
WHERE t.country_name <> s.country_name"""


COUNTRY_LOAD_AUDIT_SQL = f"SELECT total_rows, parsed_rows FROM ({COUNTRY_FEED_AUDIT_SQL})"

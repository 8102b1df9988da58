"""The user dimension: parsing landing records, preparing a batch, loading.

Landing lines are JSON objects ``{user_id, created_at, country_code,
device{os, version}}``.  The parse is strict and permissive at once: every
non-blank line yields a row, and a line that is not exactly one object or
holds a mistyped field keeps its raw text in ``corrupt_record`` with all
typed columns NULL.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.functions import json_text as J
from dimstream.functions.messages import utc_date
from dimstream.operators import dedup, merge, quality
from dimstream.operators.lookup import fill_unknown
from dimstream.sources.landing import landing_lines
from dimstream.sources.tables import USER_COLUMNS

USER_SUFFIX = ".json"
KEY = "user_id"

#: Names of the JSON types, by what Python reads them as.
JSON_TYPES = {
    dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "fraction"
}

USER_FIELDS = (
    J.JsonField("user_id", "$.user_id", "text"),
    J.JsonField("created_at", "$.created_at", "timestamp"),
    J.JsonField("country_code", "$.country_code", "text"),
    J.JsonField("__device", "$.device", "object"),
    J.JsonField("__os", "$.device.os", "string"),
    J.JsonField("__version", "$.device.version", "int"),
)


def parse_user_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed rows ``(file_path, line_no, user_id, created_at, country_code,
    device, corrupt_record)`` for already selected, non-blank lines; with
    ``keep_line`` the raw ``line`` is kept as well."""
    parsed = J.read_json_fields(lines.select("file_path", "line_no", "line"), "line", USER_FIELDS, ok="__ok")
    device = F.when(F.col("__device"), F.struct(F.col("__os").alias("os"), F.col("__version").alias("version")))
    return parsed.select(
        "file_path",
        "line_no",
        "user_id",
        "created_at",
        "country_code",
        device.alias("device"),
        F.when(~F.col("__ok"), F.col("line")).alias("corrupt_record"),
        *(["line"] if keep_line else []),
    )


def parse_user_feed(feed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Permissive typed read of the ``.json`` landing lines of a feed."""
    return parse_user_lines(landing_lines(feed, USER_SUFFIX), keep_line)


def user_feed_rejects(feed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the reason ``corrupt`` or
    ``missing_key``; together with the clean rows they are the parse."""
    return quality.reject_reasons(parse_user_feed(feed, keep_line=True), [KEY])


def user_feed_audit(feed: DataFrame) -> DataFrame:
    return quality.load_audit(parse_user_feed(feed), [KEY])


def field_census(feed: DataFrame) -> DataFrame:
    """Which top-level fields occur in the landing objects and how often,
    before any schema is applied.  Only lines that are exactly one JSON
    object count; names are compared exactly."""
    objects = J.read_json_fields(landing_lines(feed, USER_SUFFIX), "line", [], ok="__ok").where("__ok")
    fields = F.from_json(J.strip_blank(F.col("line")), "map<string,string>")
    entries = objects.select(F.explode(fields).alias("field_name", "value"))
    return entries.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.count("value").alias("lines_non_null"),
    )


def _landing_date() -> Column:
    """The day named by the folder that holds a landing file, else NULL."""
    return J.iso_date(F.regexp_extract("file_path", r"([^/]*)/[^/]*\z", 1))


def _value_types(body: str) -> set[tuple[str, str]]:
    """Each field of a JSON object, nested ones included, with the type of its value."""
    found = set()
    # Numbers need not be read, only told apart by the way they are written.
    open_values = [(None, json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.5))]
    while open_values:
        path, value = open_values.pop()
        if path is not None:
            found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", v) for v in value]
    return found


def field_types(feed: DataFrame) -> DataFrame:
    """Per landing day: the fields of the landing objects, the types that their
    values had, and the number of lines with each.

    Names in nested objects follow their parent's and a dot, and elements of
    arrays have the array's name and ``[]``.  Spark's own JSON types don't tell
    ``2.0`` from ``2``, so the lines are read in Python, and counted there before
    anything is shuffled."""
    objects = J.read_json_fields(landing_lines(feed, USER_SUFFIX), "line", [], ok="__ok").where("__ok")
    lines = objects.select(_landing_date().alias("landing_date"), J.strip_blank(F.col("line")).alias("line"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for day, line in zip(batch.column("landing_date"), batch.column("line")):
                counts.update((day.as_py(), *field) for field in _value_types(line.as_py()))
            rows = [(day, name.encode("utf-8", "replace").decode(), kind, n) for (day, name, kind), n in counts.items()]
            columns = zip(*rows) if rows else [[], [], [], []]
            types = [pa.date32(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["landing_date", "field", "type", "lines"])

    counted = lines.mapInArrow(count, "landing_date date, field string, type string, lines bigint")
    return counted.groupBy("landing_date", "field", "type").agg(F.sum("lines").alias("lines"))


def feed_freshness(feed: DataFrame) -> DataFrame:
    """Per landing day, named by the folder that holds the file: files,
    versions, the newest version and its age in days at landing.  Files in
    folders that name no day share the NULL day."""
    clean, _ = quality.split_corrupt(parse_user_feed(feed), [KEY])
    return (
        clean.groupBy(_landing_date().alias("landing_date"))
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count(F.lit(1)).alias("versions"),
            F.max("created_at").alias("newest_version"),
        )
        .withColumn("days_behind", F.date_diff("landing_date", utc_date(F.col("newest_version"))))
    )


def latest_user_versions(feed: DataFrame) -> DataFrame:
    """The user batch: the newest clean version of each user, NULL country
    marked ``UNKNOWN``.  Ties go to the later file, then the later line."""
    clean, _ = quality.split_corrupt(parse_user_feed(feed), [KEY])
    clean = fill_unknown(clean, ["country_code"])
    newest = dedup.latest_per_key(clean, [KEY], "created_at", ["file_path", "line_no"])
    return newest.select(*USER_COLUMNS)


def purge_country(table: DataFrame, code: str) -> DataFrame:
    """Delete users whose country code equals ``code`` exactly; NULL codes
    stay."""
    return merge.delete_where(table, F.col("country_code") == F.lit(code))


def upsert_users(table: DataFrame, batch: DataFrame, null_safe: bool = False) -> DataFrame:
    return merge.upsert_if_newer(table.select(*USER_COLUMNS), batch.select(*USER_COLUMNS), [KEY], "created_at", null_safe, check_keys=False)


@dataclass
class UserLoad:
    """The pieces of one user load, all lazy DataFrames.  ``changes`` says per
    user what the merge that makes ``table`` does."""

    parsed: DataFrame
    batch: DataFrame
    rejects: DataFrame
    audit: DataFrame
    table: DataFrame
    changes: DataFrame


def plan_user_load(
    feed: DataFrame, table: DataFrame, purge_code: str | None = "IN", admit: Callable[[DataFrame], DataFrame] | None = None
) -> UserLoad:
    """Plan a load of landing lines into the user table: purge one country,
    then merge each user's newest clean version, replacing a stored row only
    with a strictly newer one.  ``feed`` may be raw landing lines or a staged
    result of ``parse_user_feed(lines, keep_line=True)``.  ``admit`` selects
    the clean versions that take part."""
    parsed = feed if "corrupt_record" in feed.columns else parse_user_feed(feed, keep_line=True)
    clean, _ = quality.split_corrupt(parsed, [KEY])
    if admit is not None:
        clean = admit(clean)
    batch = dedup.latest_per_key(fill_unknown(clean, ["country_code"]), [KEY], "created_at", ["file_path", "line_no"])
    batch = batch.select(*USER_COLUMNS)
    stored = target = table.select(*USER_COLUMNS)
    if purge_code is not None:
        target = purge_country(stored, purge_code)
    merged = merge.merged_rows(target, batch, [KEY], merge.when_newer("created_at"))
    purged = None if purge_code is None else stored.where(F.col("country_code") == F.lit(purge_code))
    return UserLoad(
        parsed=parsed,
        batch=batch,
        rejects=quality.reject_reasons(parsed, [KEY]),
        audit=quality.load_audit(parsed, [KEY]),
        table=merged.select("after.*"),
        changes=merge.merge_log(merged, KEY, purged),
    )


def skipped_versions(table: DataFrame, batch: DataFrame, purge_code: str | None = "IN") -> DataFrame:
    """Batch versions that matched a stored user but were not applied, with
    the reason ``null_time``, ``equal`` or ``older``."""
    target = table.select(*USER_COLUMNS)
    if purge_code is not None:
        target = purge_country(target, purge_code)
    t = target.select(F.col(KEY).alias("_tk"), F.col("created_at").alias("target_created_at"))
    s = batch.select(KEY, F.col("created_at").alias("source_created_at"))
    matched = s.join(t, s[KEY] == t["_tk"], "inner")
    applied = F.coalesce(F.col("source_created_at") > F.col("target_created_at"), F.lit(False))
    kept = matched.where(~applied)
    first = dedup.first_per_key(kept, [KEY], [F.col("target_created_at").asc_nulls_first()])
    reason = (
        F.when(F.col("source_created_at").isNull() | F.col("target_created_at").isNull(), F.lit("null_time"))
        .when(F.col("source_created_at") == F.col("target_created_at"), F.lit("equal"))
        .otherwise(F.lit("older"))
    )
    return first.select(KEY, "source_created_at", "target_created_at", reason.alias("reason"))

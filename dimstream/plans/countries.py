"""The country dimension: parsing landing CSV lines, preparing a batch,
loading with change detection.

Landing files are CSV with a header line ``country_code,country_name``.  A
line parses when its quoting is well formed and it has exactly two fields;
otherwise its raw text is kept in ``corrupt_record``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.functions.csv_text import csv_fields, field_count, typed_csv
from dimstream.operators import merge, quality
from dimstream.sources.landing import landing_lines
from dimstream.sources.tables import COUNTRY_COLUMNS

COUNTRY_SUFFIX = ".csv"
KEY = "country_code"


def raw_fields(feed: DataFrame) -> DataFrame:
    """Untyped preview: every non-empty line of ``.csv`` files, header
    included, split into its fields."""
    lines = landing_lines(feed, COUNTRY_SUFFIX, keep_spaces=True)
    fields = csv_fields(F.col("line"))
    return lines.select("file_path", "line_no", fields.alias("fields")).select(
        "file_path", "line_no", "fields", field_count(F.col("fields")).alias("field_count")
    )


def parse_country_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed rows ``(file_path, line_no, country_code, country_name,
    corrupt_record)`` for already selected data lines."""
    parsed = typed_csv(lines.select("file_path", "line_no", "line"), list(COUNTRY_COLUMNS))
    extra = ["line"] if keep_line else []
    return parsed.select("file_path", "line_no", *COUNTRY_COLUMNS, "corrupt_record", *extra)


def parse_country_feed(feed: DataFrame, suffix: str | None = COUNTRY_SUFFIX, keep_line: bool = False) -> DataFrame:
    """Permissive typed read of the data lines (header skipped) of files
    ending in ``suffix``; ``None`` reads every file."""
    return parse_country_lines(landing_lines(feed, suffix, skip_header=True, keep_spaces=True), keep_line)


def country_feed_rejects(feed: DataFrame) -> DataFrame:
    return quality.reject_reasons(parse_country_feed(feed, keep_line=True), [KEY])


def country_feed_audit(feed: DataFrame) -> DataFrame:
    return quality.load_audit(parse_country_feed(feed), [KEY])


def prepare_batch(parsed: DataFrame) -> DataFrame:
    """Clean rows with a code, identical (code, name) rows collapsed to one;
    NULL names count as equal."""
    clean, _ = quality.split_corrupt(parsed, [KEY])
    return clean.select(*COUNTRY_COLUMNS).distinct()


def prepared_country_batch(feed: DataFrame) -> DataFrame:
    return prepare_batch(parse_country_feed(feed))


def key_conflicts(feed: DataFrame) -> DataFrame:
    """Codes carrying different names across all landing files, backups
    included: the number of distinct names (NULL counting as one) and of
    files holding the code."""
    clean, _ = quality.split_corrupt(parse_country_feed(feed, suffix=None), [KEY])
    per_code = clean.groupBy(KEY).agg(
        (
            F.count_distinct("country_name") + F.max(F.col("country_name").isNull().cast("int"))
        ).alias("name_count"),
        F.count_distinct("file_path").alias("file_count"),
    )
    return per_code.where(F.col("name_count") >= 2).select(
        KEY, F.col("name_count").cast("bigint"), F.col("file_count").cast("bigint")
    )


def upsert_countries(table: DataFrame, batch: DataFrame, null_safe: bool = False) -> DataFrame:
    """Merge a batch after checking that it has one row per code."""
    return merge.upsert_if_changed(
        table.select(*COUNTRY_COLUMNS), batch.select(*COUNTRY_COLUMNS), [KEY], ["country_name"], null_safe
    )


def name_changes(table: DataFrame, batch: DataFrame) -> DataFrame:
    """For each stored row whose name a load replaces (both names known and
    different), the code with the name before and after."""
    t = table.where(F.col(KEY).isNotNull()).select(KEY, F.col("country_name").alias("old_name"))
    s = batch.select(F.col(KEY).alias("_code"), F.col("country_name").alias("new_name"))
    joined = t.join(s, t[KEY] == s["_code"], "inner")
    return joined.where(F.col("old_name") != F.col("new_name")).select(KEY, "old_name", "new_name")


@dataclass
class CountryLoad:
    parsed: DataFrame
    batch: DataFrame
    rejects: DataFrame
    audit: DataFrame
    table: DataFrame
    changes: DataFrame


def plan_country_load(feed: DataFrame, table: DataFrame) -> CountryLoad:
    """Plan a load of landing lines into the country table: insert new
    codes, replace a name only when both names are known and differ.
    Raises :class:`dimstream.operators.merge.DuplicateKeyError` when the
    batch holds one code with two names.  ``feed`` may be raw landing lines
    or a staged result of ``parse_country_feed(lines, keep_line=True)``."""
    parsed = feed if "corrupt_record" in feed.columns else parse_country_feed(feed, keep_line=True)
    batch = prepare_batch(parsed)
    merge.assert_unique_keys(batch, [KEY])
    merged = merge.merged_rows(table.select(*COUNTRY_COLUMNS), batch, [KEY], merge.when_changed(["country_name"]))
    return CountryLoad(
        parsed=parsed,
        batch=batch,
        rejects=quality.reject_reasons(parsed, [KEY]),
        audit=quality.load_audit(parsed, [KEY]),
        table=merged.select("after.*"),
        changes=merge.merge_log(merged, KEY),
    )

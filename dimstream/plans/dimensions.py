"""Queries over the user and country dimensions as they are stored."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.operators.lookup import fill_unknown, left_lookup


def user_countries(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Every user row with the name of its country; a missing, unmatched or
    NULL name becomes ``UNKNOWN``.  A code held by two country rows gives
    two rows."""
    joined = left_lookup(users.select("user_id", "country_code"), countries, ["country_code"], ["country_name"])
    return fill_unknown(joined, ["country_name"]).select("user_id", "country_code", "country_name")


def users_per_country(users: DataFrame, countries: DataFrame) -> DataFrame:
    return (
        user_countries(users, countries)
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("user_rows"), F.count_distinct("user_id").alias("users"))
    )


def orphan_country_codes(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Country codes used by stored users that no country row has."""
    used = users.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("user_rows")
    )
    known = countries.where(F.col("country_code").isNotNull()).select("country_code").distinct()
    return used.join(known, "country_code", "left_anti")


def key_violations(table: DataFrame, key: str, dimension: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows."""
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") >= 2))
    return bad.select(F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("key_value"), "row_count")


def dimension_key_violations(users: DataFrame, countries: DataFrame) -> DataFrame:
    return key_violations(users, "user_id", "user").unionByName(key_violations(countries, "country_code", "country"))


def device_os_mix(users: DataFrame) -> DataFrame:
    return users.groupBy(F.col("device.os").alias("os"), F.col("device.version").alias("version")).agg(
        F.count(F.lit(1)).alias("user_rows")
    )


def preview_users(users: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by user id, then creation time, NULL last."""
    return users.orderBy(F.col("user_id").asc_nulls_last(), F.col("created_at").asc_nulls_last()).limit(n)


def inactive_users(users: DataFrame, day_events: DataFrame) -> DataFrame:
    """Distinct stored user ids with no decoded message in ``day_events``."""
    stored = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    active = day_events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return stored.join(active, "user_id", "left_anti")


def _plain_code(code: Column) -> Column:
    """A country code without outer spaces and with A-Z as capitals."""
    return F.translate(F.btrim(code, F.lit(" ")), string.ascii_lowercase, string.ascii_uppercase)


def repair_country_codes(users: DataFrame, countries: DataFrame) -> DataFrame:
    """The user rows, their country codes spelt as in the country table.

    A code is replaced if it differs only in outer spaces or the case of A-Z from
    exactly one known code; a code that fits several stays, as do NULLs and
    unknown codes."""
    known = countries.where(F.col("country_code").isNotNull()).groupBy(_plain_code(F.col("country_code")).alias("_plain"))
    spelt = known.agg(F.min("country_code").alias("_known"), F.max("country_code").alias("_other"))
    spelt = spelt.where("_known = _other").drop("_other")
    repaired = users.join(spelt, _plain_code(users["country_code"]) == spelt["_plain"], "left")
    repaired = repaired.withColumn("country_code", F.coalesce("_known", "country_code"))
    return repaired.select(*users.columns)

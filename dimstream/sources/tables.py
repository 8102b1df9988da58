"""Named input tables of a data folder, and the fixed schemas of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_TABLE_SCHEMA = (
    "user_id string, created_at timestamp, country_code string, device struct<os: string, version: int>"
)
COUNTRY_TABLE_SCHEMA = "country_code string, country_name string"
USER_COLUMNS = ("user_id", "created_at", "country_code", "device")
COUNTRY_COLUMNS = ("country_code", "country_name")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task
    slots, before CPU-heavy parsing.

    A table stored as a few large row groups is read by a few tasks however
    many cores there are.  Round-robin repartitioning then costs one shuffle
    of the raw rows and lets every core parse.  Large inputs already scan
    into more partitions than task slots and are left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def user_feed(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_scan(read_table(spark, root, "user_feed"))


def country_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_feed")


def user_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_dim").select(*USER_COLUMNS)


def country_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_dim").select(*COUNTRY_COLUMNS)


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_scan(read_table(spark, root, "event_messages"))

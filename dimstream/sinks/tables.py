"""Writing dimensions, staged results and reports.

Dimensions are catalog tables.  A load never overwrites the files it reads:
for a table of plain files it writes the new version of the whole table, in
the table's own format, to a fresh folder and then points the table at it with
``ALTER TABLE ... SET LOCATION``, a single catalog change.  Table formats with
versions of their own replace their rows themselves.  Reports are Parquet folders
partitioned by date where a run replaces only the days it computed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and read it back.

    Cuts the lineage of an expensive intermediate (such as a parse) that
    several actions reuse; unlike a cache, the files survive the loss of an
    executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_counted(df: DataFrame, path: str, counts: Sequence[Column]) -> tuple[DataFrame, dict[str, int]]:
    """As :func:`stage`, with named aggregates over ``df`` that are taken
    while it is written, so that nothing is read again for them."""
    observed = Observation()
    rows = stage(df.observe(observed, *counts), path)
    return rows, observed.get


def quote_name(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_table_if_absent(spark: SparkSession, name: str, schema: str, location: str, provider: str = "parquet") -> bool:
    """Create an empty typed table unless it exists; True when created."""
    if spark.catalog.tableExists(name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema}) USING {provider} LOCATION '{location}'")
    return True


#: Formats whose tables are folders of files that a table can be pointed at.
FILE_FORMATS = ("parquet", "orc")


def table_format(spark: SparkSession, name: str) -> str:
    """The format that a catalog table is stored in, in lower case."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}")
    return details.where(F.col("col_name") == "Provider").collect()[0]["data_type"].lower()


def commit_table(spark: SparkSession, name: str, new_version: DataFrame, location: str) -> DataFrame:
    """Make ``new_version`` the table's contents.  Readers see either the old
    or the new version.

    A table of plain files gets them in the fresh folder ``location``.  Other
    tables, such as Iceberg's, must support an atomic overwrite; Spark raises
    an error for those that do not, and the table stays as it is.
    """
    rows = new_version.select(*spark.table(name).columns)
    stored_as = table_format(spark, name)
    if stored_as not in FILE_FORMATS:
        rows.writeTo(quote_name(name)).overwrite(F.lit(True))
        return spark.table(name)
    rows.write.mode("errorifexists").format(stored_as).save(location)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_days(report: DataFrame, path: str, partition_col: str = "date") -> None:
    """Write a report partitioned by date, replacing the partitions of the
    days present in ``report`` and leaving every other day untouched.  Each
    day's rows are gathered first, so a day gets few files; a very large day
    is still written by several tasks."""
    (
        report.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def create_report_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the daily report table (partitioned by ``date``) if absent."""
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {quote_name(name)} (user_id STRING, country_name STRING, event_count BIGINT, `date` DATE) "
            f"USING parquet PARTITIONED BY (`date`) LOCATION '{location}'"
        )


def replace_day(spark: SparkSession, table: str, report: DataFrame, day: dt.date) -> None:
    """Replace one day's partition of a report table with ``report``.

    A static partition overwrite clears the day even when ``report`` is
    empty, which a dynamic overwrite would not do.
    """
    rows = report.where(F.col("date") == F.lit(day)).select("user_id", "country_name", "event_count")
    spark.sql(
        f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION (`date` = DATE'{day.isoformat()}') "
        "SELECT user_id, country_name, event_count FROM {rows}",
        rows=rows,
    )

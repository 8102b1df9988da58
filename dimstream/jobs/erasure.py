"""Erasing users for good: from what is stored, and from what arrives later.

The ids of erased users are kept in a folder of their own.  Later loads and
ingestion runs leave out whoever is listed there, so neither a new landing file
nor a message sent again brings an erased user back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstream.session import new_folder
from dimstream.sinks.tables import commit_table
from dimstream.streaming.event_store import EventStore


class ErasedUsers:
    """The list of erased users in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        spark.createDataFrame([], "user_id string").write.mode("append").parquet(path)

    def ids(self) -> DataFrame:
        """The ids of all erased users, as ``user_id``."""
        return self.spark.read.schema("user_id string").parquet(self.path)

    def left_out_of(self, rows: DataFrame) -> DataFrame:
        """The rows, in a table or a stream, that belong to no erased user.
        Rows without a ``user_id`` stay."""
        return rows.join(self.ids().distinct(), "user_id", "left_anti").select(*rows.columns)

    def erase(self, users: DataFrame, table: str, store: EventStore) -> None:
        """List users, given by ``user_id``, and delete their rows from the
        user table and the stored events.

        They are listed first: after a failure, or for rows that arrived
        meanwhile, erase the same users again."""
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct().write.mode("append").parquet(self.path)
        commit_table(self.spark, table, self.left_out_of(self.spark.table(table)), new_folder(self.spark, "tables", table))
        store.erase_users(self.ids())

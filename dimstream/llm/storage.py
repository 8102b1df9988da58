"""Results of one step, written to the cluster's shared folder and read back.

A step that is stored is not computed again when an executor is lost, and
its shuffle files are dropped as soon as it is written, so a job of several
steps never holds the shuffles of all of them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimstream.session import new_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = new_folder(spark, "llm", name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name

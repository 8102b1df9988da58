"""Streaming sources of topic messages and landing files.

Message streams have Kafka's columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``).  They come either from Kafka or,
where no broker is available, from Parquet files holding those columns --
for example an exported topic -- read as a file stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """Subscribe to one topic.  Needs the Spark Kafka connector on the
    classpath; extra ``options`` are passed to the reader unchanged (for
    example ``maxOffsetsPerTrigger``)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def file_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: str | None = None
) -> DataFrame:
    """Stream message rows from Parquet files.

    ``path`` is a folder of Parquet files or one Parquet file; a file
    stream watches a folder, so a single file is read as its folder with a
    name filter.  Without ``schema`` it is taken from the files present
    (use :data:`MESSAGE_SCHEMA` to start on a folder that is still empty).
    """
    folder, glob = path, None
    if "://" not in path and os.path.isfile(path):
        folder, glob = os.path.dirname(path) or ".", os.path.basename(path)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

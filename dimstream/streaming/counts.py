"""Stateful streaming aggregates and streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimstream.functions.messages import decode_messages

WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"
CHANGES_SCHEMA = "date date, event_type string, messages bigint, batch_id bigint"


def daily_type_counts_stream(messages: DataFrame, spread: int | None = None) -> DataFrame:
    """Running message counts per (date, event_type) over a message stream.

    No watermark: no late row is dropped, and state holds one counter per
    (date, event_type) -- a few per calendar day.  ``spread`` as in
    :func:`dimstream.streaming.ingest.stored_rows`.
    """
    if spread is not None:
        messages = messages.repartition(spread)
    events = decode_messages(messages).where(F.col("date").isNotNull())
    return events.groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("messages"))


def record_count_changes(
    counts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit updated counts as batches arrive: each micro-batch appends its
    changed rows, tagged with the batch id, to a Parquet change log.

    Appending by batch id keeps a replayed batch idempotent for readers of
    :func:`latest_counts`: the same batch writes the same counts.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = counts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current state from a change log: the count of each key from the
    latest batch that changed it."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(path)
    return changes.groupBy("date", "event_type").agg(
        F.max_by("messages", "batch_id").alias("messages")
    )


def dedup_within_watermark(events: DataFrame, keys: list[str], ts_col: str, delay: str = "10 minutes") -> DataFrame:
    """Drop repeated keys seen within ``delay`` of event time; state expires
    with the watermark, and rows behind the watermark are dropped.

    Rows with a NULL key are not duplicates of one another: they pass
    through untouched instead of sharing one state entry (and one task).  Their
    times count all the same if the stream is started within
    :func:`newest_watermark`.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    deduped = events.where(keyed).withWatermark(ts_col, delay).dropDuplicatesWithinWatermark(keys)
    return deduped.unionByName(events.where(~keyed).withWatermark(ts_col, delay))


@contextmanager
def newest_watermark(spark: SparkSession) -> Iterator[None]:
    """Streams started within follow the newest of their watermarks.

    Spark otherwise takes the oldest one.  A checkpoint keeps what its
    first run was started with."""
    before = spark.conf.get(WATERMARK_POLICY)
    spark.conf.set(WATERMARK_POLICY, "max")
    try:
        yield
    finally:
        spark.conf.set(WATERMARK_POLICY, before)

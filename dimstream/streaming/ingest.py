"""Streaming ingestion of topic messages into date-partitioned Parquet.

Each message becomes one stored row with the decoded event columns and its
UTC ``date``; undecodable messages become all-NULL rows under the NULL date
partition, and redeliveries stay separate rows unless deduplication is
asked for.  The Parquet file sink commits each micro-batch to its
``_spark_metadata`` log together with the source offsets in the checkpoint,
so a stopped query resumes where it ended without losing or repeating a
message.  A checkpoint belongs to exactly one output folder: to replay from
the start, use a new checkpoint *and* a new output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimstream.functions.messages import EVENT_COLUMNS, decode_messages
from dimstream.streaming.counts import dedup_within_watermark, newest_watermark

STORED_SCHEMA = "event_id string, user_id string, event_type string, event_timestamp timestamp, date date"


def stored_rows(
    messages: DataFrame, dedup_delay: str | None = None, files_per_day: int | None = None, spread: int | None = None
) -> DataFrame:
    """The rows an ingestion stores, as a (streaming or batch) DataFrame.

    ``dedup_delay`` drops redelivered event ids within that event-time
    watermark (see :func:`dimstream.streaming.counts.dedup_within_watermark`).  ``files_per_day`` groups
    each micro-batch into that many writers per date, spreading a busy day
    over several tasks by a hash of the message position.  ``spread``
    round-robins each micro-batch over that many tasks before decoding, for
    sources that deliver a batch in fewer tasks than there are cores (a
    Kafka source can instead split offset ranges with ``minPartitions``).
    """
    if spread is not None:
        messages = messages.repartition(spread)
    events = decode_messages(messages)
    if dedup_delay is not None:
        events = dedup_within_watermark(events, ["event_id"], "event_timestamp", dedup_delay)
    if files_per_day is not None:
        bucket = F.pmod(F.xxhash64("partition", "offset"), F.lit(files_per_day))
        events = events.repartition(F.col("date"), bucket)
    return events.select(*EVENT_COLUMNS, "date")


def stream_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = ("date",),
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to Parquet partitioned by ``partition_by``."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def stream_preview(
    df: DataFrame, checkpoint: str, rows: int = 20, sink: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """A preview of each micro-batch with its own progress: at most ``rows``
    rows per batch reach ``sink(batch_rows, batch_id)``, which defaults to
    printing them untruncated.  Only those rows travel to the driver."""

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows)
        if sink is None:
            head.show(rows, truncate=False)
        else:
            sink(head, batch_id)

    writer = df.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest_events(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedup_delay: str | None = None,
    files_per_day: int | None = None,
    preview_checkpoint: str | None = None,
    preview_sink: Callable[[DataFrame, int], None] | None = None,
    spread: int | None = None,
) -> list[StreamingQuery]:
    """Start the ingestion (and, with ``preview_checkpoint``, a preview fed
    by the same messages with its own progress).  Returns the started
    queries, the Parquet one first.

    The preview shows decoded messages before any deduplication: it reads
    only a few rows of each batch, which a stateful operator does not allow
    (every state partition must run and commit in each batch).
    """
    rows = stored_rows(messages, dedup_delay, files_per_day, spread)
    with newest_watermark(messages.sparkSession):
        queries = [stream_to_parquet(rows, path, checkpoint, trigger=trigger)]
    if preview_checkpoint is not None:
        # No spreading here: the preview's row limit then stops the scan early.
        shown = stored_rows(messages)
        queries.append(stream_preview(shown, preview_checkpoint, sink=preview_sink, trigger=trigger))
    return queries


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish;
    re-raises a query failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def read_stored_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingestion's output folder back as a table; ``date`` comes from
    the partition folder names (NULL for the default partition)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)

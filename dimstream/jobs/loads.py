"""Dimension loads into catalog tables, and the event ingestion run.

A load parses the landing lines once into a staged Parquet folder, taking the
audit counts on the way, then derives the rejected lines and the new table
version from that folder.  The new version is written to a fresh location and the table
is pointed at it, so the files being read are never overwritten and a
failed load leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimstream.operators.quality import audit_counts
from dimstream.plans import countries as C
from dimstream.plans import users as U
from dimstream.session import new_folder
from dimstream.sinks.tables import commit_table, create_table_if_absent, stage_counted
from dimstream.sources.landing import number_lines
from dimstream.sources.tables import COUNTRY_TABLE_SCHEMA, USER_TABLE_SCHEMA
from dimstream.streaming.files_once import landing_file_stream
from dimstream.streaming.ingest import ingest_events, read_stored_events, run_until_done
from dimstream.streaming.sources import file_messages


@dataclass
class LoadReport:
    """The outcome of one load: the table after it, the audit counts
    (``total_rows``, ``parsed_rows``, ``corrupt_rows``, ``missing_key_rows``)
    and the folder holding the rejected lines with their reasons."""

    table: DataFrame
    audit: dict[str, int]
    rejects_path: str


def seed_table(spark: SparkSession, name: str, schema: str, rows: DataFrame, provider: str = "parquet") -> DataFrame:
    """Create ``name`` (if absent) and make ``rows`` its current contents."""
    create_table_if_absent(spark, name, schema, new_folder(spark, "tables", name, "empty"), provider)
    return commit_table(spark, name, rows, new_folder(spark, "tables", name))


def _finish_load(
    spark: SparkSession, name: str, plan: U.UserLoad | C.CountryLoad, audit: dict[str, int], rejects_path: str
) -> LoadReport:
    plan.rejects.write.mode("errorifexists").parquet(rejects_path)
    table = commit_table(spark, name, plan.table, new_folder(spark, "tables", name))
    return LoadReport(table=table, audit=audit, rejects_path=rejects_path)


def load_users_into(
    spark: SparkSession, feed: DataFrame, name: str, purge_code: str | None = "IN",
    admit: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadReport:
    """Load landing lines ``(file_path, line_no, line)`` into the user table
    ``name``: create it if absent, purge ``purge_code``, merge the newest
    clean version per user, set rejects aside, commit the new version.
    ``admit`` selects the versions that may be loaded, for example those of
    users who were not erased."""
    create_table_if_absent(spark, name, USER_TABLE_SCHEMA, new_folder(spark, "tables", name, "empty"))
    lines = U.parse_user_feed(feed, keep_line=True)
    parsed, audit = stage_counted(lines, new_folder(spark, "staged", "user_feed"), audit_counts([U.KEY]))
    plan = U.plan_user_load(parsed, spark.table(name), purge_code, admit)
    return _finish_load(spark, name, plan, audit, new_folder(spark, "rejects", "user_feed"))


def load_countries_into(
    spark: SparkSession, feed: DataFrame, name: str, on_audit: Callable[[dict[str, int]], None] | None = None
) -> LoadReport:
    """Load landing CSV lines into the country table ``name``.  Raises
    ``DuplicateKeyError`` before the table is changed when the batch holds
    one code with two names.  ``on_audit`` receives the audit counts before
    that check, so that they are known for a failed load too."""
    create_table_if_absent(spark, name, COUNTRY_TABLE_SCHEMA, new_folder(spark, "tables", name, "empty"))
    lines = C.parse_country_feed(feed, keep_line=True)
    parsed, audit = stage_counted(lines, new_folder(spark, "staged", "country_feed"), audit_counts([C.KEY]))
    if on_audit is not None:
        on_audit(audit)
    plan = C.plan_country_load(parsed, spark.table(name))
    return _finish_load(spark, name, plan, audit, new_folder(spark, "rejects", "country_feed"))


def _load_each_batch(
    spark: SparkSession,
    landing_dir: str,
    glob: str,
    checkpoint: str,
    archive_dir: str | None,
    trigger: dict | None,
    load: Callable[[DataFrame], LoadReport],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, landing_dir)
        load(lines if prepare is None else prepare(lines))

    stream = landing_file_stream(spark, landing_dir, glob, archive_dir)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def load_users_continuously(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    checkpoint: str,
    archive_dir: str | None = None,
    purge_code: str | None = "IN",
    trigger: dict | None = None,
    glob: str = "*.json",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Load every new ``.json`` landing file into the user table once, as
    files arrive, archiving them after they are loaded.

    Where files carry other names in the landing folder, ``glob`` selects
    them and ``prepare`` gives the numbered lines ``(file_path, line_no,
    line)`` the paths of the original ``.json`` files.

    Each micro-batch of new files is one full load (:func:`load_users_into`).
    A batch replayed after a failure loads the same files again, which
    leaves the same table: a load repeated on the same input changes nothing.
    """
    return _load_each_batch(
        spark, landing_dir, glob, checkpoint, archive_dir, trigger,
        lambda lines: load_users_into(spark, lines, name, purge_code), prepare,
    )


def load_countries_continuously(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    checkpoint: str,
    archive_dir: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load every new ``.csv`` landing file into the country table once; see
    :func:`load_users_continuously`.  A batch with conflicting names for one
    code fails the query and leaves the table unchanged."""
    return _load_each_batch(
        spark, landing_dir, "*.csv", checkpoint, archive_dir, trigger,
        lambda lines: load_countries_into(spark, lines, name),
    )


@dataclass
class IngestRun:
    data: str
    checkpoint: str
    preview: str


def ingest_topic_file(
    spark: SparkSession,
    messages_path: str,
    run: IngestRun | None = None,
    dedup_delay: str | None = None,
    max_files_per_trigger: int | None = None,
    files_per_day: int | None = None,
    spread: int | None = None,
) -> IngestRun:
    """Ingest every message available in a Parquet topic export, then stop.

    Passing the ``run`` of an earlier call resumes it (same checkpoint and
    output folder); without one a new pair is created.  ``dedup_delay``
    drops redelivered event ids within that event-time watermark.
    ``max_files_per_trigger`` bounds a batch of a large export,
    ``files_per_day`` the files that a batch adds to each date; ``spread``
    deals a batch out to so many tasks, for an export of few files.
    """
    if run is None:
        base = new_folder(spark, "ingest")
        run = IngestRun(data=f"{base}/data", checkpoint=f"{base}/checkpoint", preview=f"{base}/preview")

    def keep_preview(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{run.preview}/rows")

    queries = ingest_events(
        file_messages(spark, messages_path, max_files_per_trigger=max_files_per_trigger),
        run.data,
        run.checkpoint,
        trigger={"availableNow": True},
        preview_checkpoint=f"{run.preview}/checkpoint",
        preview_sink=keep_preview,
        files_per_day=files_per_day,
        spread=spread,
        dedup_delay=dedup_delay,
    )
    run_until_done(queries)
    return run


def stored_events(spark: SparkSession, run: IngestRun) -> DataFrame:
    return read_stored_events(spark, run.data)

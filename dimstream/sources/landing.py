"""Landing files as lines.

A load reads landing files line by line.  Lines are represented as a
DataFrame of ``(file_path, line_no, line)``, which is what
:func:`read_landing_lines` produces from a directory of text files and what
the stored feed tables already hold.  File selection is a filter on the file
name, so a directory may hold files that are not to be loaded.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstream.functions.json_text import is_blank

LINE_COLUMNS = ("file_path", "line_no", "line")


def has_suffix(path: Column, suffix: str) -> Column:
    """Case-sensitive test of a file name's ending (``.json`` excludes
    ``.JSON`` and ``.json.tmp``)."""
    return path.endswith(suffix)


def select_files(lines: DataFrame, suffix: str) -> DataFrame:
    """One row per landing file ending in ``suffix``, with its line count
    (blank and header lines included)."""
    return (
        lines.where(has_suffix(F.col("file_path"), suffix))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def landing_lines(
    lines: DataFrame, suffix: str | None, skip_header: bool = False, keep_spaces: bool = False
) -> DataFrame:
    """Lines of files ending in ``suffix`` (all files when None) that are not
    blank; with ``skip_header`` the first line of each file is dropped, with
    ``keep_spaces`` only empty lines count as blank (spaces are a CSV field)."""
    out = lines.select(*LINE_COLUMNS)
    if suffix is not None:
        out = out.where(has_suffix(F.col("file_path"), suffix))
    if skip_header:
        out = out.where(F.col("line_no") > 1)
    return out.where(F.length("line") > 0 if keep_spaces else ~is_blank(F.col("line")))


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Number the lines of a splittable text read.

    ``raw`` holds ``file_path``, ``block`` (the byte offset of the split the
    line came from, ``_metadata.file_block_start``) and ``line``, in the
    reader's order.  Within a split, lines keep their order and their
    position comes from ``monotonically_increasing_id``; the lines of
    earlier splits of the same file come from one count per split.  The
    per-split table has one row per split, so it is small and joins without
    moving the lines.  ``root`` is removed from the front of each path.
    """
    tagged = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_path", "block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(splits, ["file_path", "block"])
    path = F.col("file_path")
    if root is not None:
        path = F.regexp_replace(path, _root_pattern(root), "")
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return numbered.select(path.alias("file_path"), line_no.alias("line_no"), "line")


def text_with_splits(files: DataFrame) -> DataFrame:
    """``(file_path, block, line)`` from a ``text`` read (batch or stream)."""
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def read_landing_lines(spark: SparkSession, directory: str, glob: str = "*") -> DataFrame:
    """Read a landing directory (searched recursively) into numbered lines.

    Files are read in splits like any text input, so a large file is
    spread over many tasks; see :func:`number_lines`.  ``glob`` selects file
    names, e.g. ``*.json``; a missing directory gives no lines.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    try:
        files = reader.load(directory)
    except AnalysisException as exc:  # a missing directory means nothing to load
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], "file_path string, line_no bigint, line string")
        raise
    return number_lines(text_with_splits(files), directory)


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _root_pattern(root: str) -> str:
    """Regex matching ``root`` and the slash after it at the start of a file
    URI, with or without a scheme such as ``file:`` or ``s3a://bucket``."""
    path = re.sub(_SCHEME, "", root).rstrip("/")
    return "^(" + _SCHEME[1:] + ")?" + re.escape(path) + "/"


def scan_json_inferred(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Preview read of JSON Lines with an inferred schema (a sample is read
    to infer it); malformed lines land in ``_corrupt_record``."""
    return spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").json(path)


def scan_csv_raw(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Untyped preview read of CSV files: string columns ``_c0.._cN`` with
    the header line kept as a data row."""
    return spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").csv(path)


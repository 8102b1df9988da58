"""Small general-purpose steps: flattening, projection, counting, previews
and running SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of struct column ``col`` to top-level columns,
    keeping the other columns in place."""
    out = []
    for c in df.columns:
        if c == col:
            out.append(F.col(f"`{col}`.*"))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def project(df: DataFrame, *cols: str | Column, drop: Sequence[str] = (), **derived: Column) -> DataFrame:
    """Select ``cols``, or else all columns but ``drop`` and those that are
    derived anew, and then the ``derived`` columns by name.  These may use every
    column of ``df``, also one that is left out."""
    kept = cols or [F.col(f"`{c}`") for c in df.columns if c not in drop and c not in derived]
    return df.select(*kept, *[value.alias(name) for name, value in derived.items()])


def count_by(df: DataFrame, keys: Sequence[str], col: str | None = None, alias: str = "count") -> DataFrame:
    """Rows per group (``col`` None) or non-NULL ``col`` values per group;
    NULL keys form their own groups and a group's count can be 0."""
    counted = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(counted.alias(alias))


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row holding the number of rows, computed on the cluster."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (NULL last); without an order
    any ``n`` rows.  Spark takes the top ``n`` per partition before merging."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by])
    return df.limit(n)


def sql_over(spark: SparkSession, query: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` refers to the DataFrame passed as
    ``name=...`` and ``:param`` to ``args[param]``; no temporary view
    outlives the call."""
    return spark.sql(query, args, **frames)

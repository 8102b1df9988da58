"""Dimension lookups: left equi-joins that keep every row of the fact side.

Joins are written without broadcast hints.  Spark broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(checked again at run time by adaptive execution) and otherwise falls back
to a shuffled join, where adaptive skew handling splits a hot key's
partition.  Callers that aggregate afterwards should aggregate the fact side
first (see ``dimstream.plans.report``) so that a hot key is collapsed before
it reaches the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_unknown(df: DataFrame, cols: Sequence[str], value: str = "UNKNOWN") -> DataFrame:
    """Replace NULL with a sentinel; empty strings stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def left_lookup(left: DataFrame, dim: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left join on equal ``keys`` bringing ``cols`` from ``dim``.  Every
    left row survives; a repeated dimension key repeats the left row; NULL
    keys never match."""
    right = dim.select(*[F.col(k).alias(f"_dk_{k}") for k in keys], *cols)
    cond = None
    for k in keys:
        eq = left[k] == F.col(f"_dk_{k}")
        cond = eq if cond is None else cond & eq
    out = left.join(right, cond, "left")
    return out.drop(*[f"_dk_{k}" for k in keys])


def left_lookup_gated(
    left: DataFrame, dim: DataFrame, keys: Sequence[str], cols: Sequence[str], gate: Column
) -> DataFrame:
    """As :func:`left_lookup`, with an extra left-side predicate in the join
    condition: left rows failing ``gate`` survive with NULL attributes."""
    right = dim.select(*[F.col(k).alias(f"_dk_{k}") for k in keys], *cols)
    cond = gate
    for k in keys:
        cond = cond & (left[k] == F.col(f"_dk_{k}"))
    out = left.join(right, cond, "left")
    return out.drop(*[f"_dk_{k}" for k in keys])

"""Keeping one row per key.

Both helpers use ``row_number() == 1`` over a key partition.  Spark plans
this as a window group limit that already keeps only the best row per key
within each input partition before the shuffle, so a hot key sends one row
per map task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """The newest row per key: greatest ``order_col`` with NULL ranking below
    every value, ties going to the greatest ``tie_breakers`` in turn."""
    order = [F.col(order_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_breakers]]
    return first_per_key(df, keys, order)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The earliest row per key: least ``order_cols`` in turn, NULL last."""
    return first_per_key(df, keys, [F.col(c).asc_nulls_last() for c in order_cols])

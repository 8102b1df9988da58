"""Cutting a table into shards of limited size by extendible hashing.

Every row has a code, the hash of its key.  A bucket holds the codes that
begin with the same bits.  Only buckets over the byte limit are split, on one
more bit at a time, until all fit; the others keep their shorter prefix.  As
each split bucket held more than ``max_bytes``, the directory of buckets has a
few entries for each ``max_bytes`` of data, which the driver and every task
can hold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import free_name, stored

#: Bits of a code: of the hashed key, then of the row's position.
KEY_BITS, PLACE_BITS = 40, 22
CODE_BITS = KEY_BITS + PLACE_BITS
#: Bits that one further look at overfull buckets takes in.
STEP_BITS = 4


def row_code(keys: Sequence[str]) -> Column:
    """The code of a row.  Its position matters only where one key alone
    fills more than a shard, so that such a key can be split too."""
    key = F.shiftrightunsigned(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), 64 - KEY_BITS)
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - PLACE_BITS)
    return F.shiftleft(key, PLACE_BITS).bitwiseOR(place)


def directory(sizes: DataFrame, max_bytes: int) -> pd.DataFrame:
    """The buckets that hold rows: ``start`` (first code), ``depth`` (bits of
    the prefix) and ``bytes``, in order of ``start``.

    ``sizes`` has columns ``code`` and ``bytes``.  A bucket stays over the
    limit only if it holds a single row or rows of one code."""
    total, rows = sizes.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    total, done, depth = total or 0, [], 0
    overfull = np.zeros(1, dtype=np.int64) if total > max_bytes and rows > 1 else np.zeros(0, dtype=np.int64)
    if rows and not len(overfull):
        done.append(pd.DataFrame({"start": [0], "depth": [0], "bytes": [total]}))
    step = min(CODE_BITS, max(1, int(total // max_bytes).bit_length()))
    while len(overfull):
        inside = sizes
        if depth:
            prefixes = sizes.sparkSession.createDataFrame(pd.DataFrame({"prefix": overfull}))
            prefix = F.shiftright("code", CODE_BITS - depth)
            inside = sizes.join(prefixes, prefix == F.col("prefix"), "left_semi")
        deeper = F.shiftright("code", CODE_BITS - depth - step).alias("prefix")
        # No more than 2 ** step sums for each overfull bucket.
        sums = inside.groupBy(deeper).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")).toPandas()
        for bits in range(1, step + 1):
            level = sums.groupby(sums["prefix"].to_numpy() >> (step - bits))[["bytes", "rows"]].sum()
            level = level[np.isin(level.index.to_numpy() >> 1, overfull)]
            full = (level["bytes"] > max_bytes) & (level["rows"] > 1) & (depth + bits < CODE_BITS)
            fits = level[~full]
            starts = fits.index.to_numpy() << (CODE_BITS - depth - bits)
            done.append(pd.DataFrame({"start": starts, "depth": depth + bits, "bytes": fits["bytes"].to_numpy()}))
            overfull = level.index.to_numpy()[full]
        depth += step
        step = min(STEP_BITS, CODE_BITS - depth)
    if not done:
        return pd.DataFrame({"start": np.zeros(0, np.int64), "depth": 0, "bytes": 0})
    return pd.concat(done).sort_values("start", ignore_index=True)


def sharded(
    table: DataFrame, max_bytes: int, keys: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The table with columns ``shard`` (a number from 0), ``shard_prefix``
    (the bits its codes begin with) and ``shard_bytes``.

    A row counts the UTF-8 bytes of ``text_col``, 0 for null.  Rows of one key
    share a shard unless they alone exceed ``max_bytes``; a null key is a key.
    Only a single row larger than the limit makes a shard larger than it.
    Columns of the three new names are replaced.  An empty table stays empty.

    The table is read twice and must give its rows in the same order both
    times, as stored tables do.
    """
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    buckets = directory(stored(table.select(row_code(keys).alias("code"), size.alias("bytes")), "sizes"), max_bytes)
    prefixes = [
        format(start >> (CODE_BITS - depth), f"0{depth}b") if depth else ""
        for start, depth in zip(buckets["start"].tolist(), buckets["depth"].tolist())
    ]
    spark = table.sparkSession
    shared = spark.sparkContext.broadcast((buckets["start"].to_numpy(), np.array(prefixes, dtype=object), buckets["bytes"].to_numpy()))

    @F.pandas_udf("shard long, shard_prefix string, shard_bytes long")
    def bucket_of(code: pd.Series) -> pd.DataFrame:
        starts, bits, size = shared.value
        at = np.searchsorted(starts, code.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard": at, "shard_prefix": bits[at], "shard_bytes": size[at]})

    new = ("shard", "shard_prefix", "shard_bytes")
    kept = [F.col(f"`{c}`") for c in table.columns if c not in new]
    bucket = free_name(table, "bucket")
    found = table.select(*kept, bucket_of(row_code(keys)).alias(bucket))
    return found.select(*kept, *[F.col(f"{bucket}.{c}").alias(c) for c in new])


def write_shards(table: DataFrame, path: str) -> None:
    """Write each shard of a ``sharded`` table to its own folder."""
    table.repartition("shard").write.partitionBy("shard").parquet(path)

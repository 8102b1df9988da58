"""Blocked Bloom filters, built and used with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import stored

#: A block of the filter is so many 64-bit words with one bit for each entry.
BLOCK_WORDS = 4
#: The filter has 8 entries or fewer to a block, up to so many blocks (8 MB).
#: With more entries it is less selective, never wrong.
ENTRIES_PER_BLOCK, MAX_BLOCKS = 8, 1 << 18


def _places(entry: Column, blocks: int) -> list[tuple[Column, Column]]:
    """For each word of the entry's block: its number and the entry's bit."""
    spread = F.xxhash64(entry, F.lit("bits"))
    first = F.pmod(F.xxhash64(entry), F.lit(blocks)) * BLOCK_WORDS
    bits = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BLOCK_WORDS)]
    return [(first + i, F.call_function("shiftleft", F.lit(1).cast("long"), bit)) for i, bit in enumerate(bits)]


def bloom_filter(entries: DataFrame, column: str, blocks: int) -> DataFrame:
    """One row and column, ``words``: the filter's words as an array."""
    spark = entries.sparkSession
    places = F.array(*[F.struct(w.alias("word"), b.alias("bits")) for w, b in _places(F.col(column), blocks)])
    words = entries.select(F.explode(places).alias("p")).groupBy("p.word").agg(F.bit_or("p.bits").alias("bits"))
    every = spark.range(blocks * BLOCK_WORDS).withColumnRenamed("id", "word").join(words, "word", "left")
    pairs = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(pairs.getField("bits").alias("words"))


def possible(rows: DataFrame, entries: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` may be among that of ``entries``: all that
    are, and few others.  Meant to go before a join that would shuffle all."""
    blocks = min(MAX_BLOCKS, entries.count() // ENTRIES_PER_BLOCK + 1)
    words = stored(bloom_filter(entries, column, blocks), "bloom_filter").scalar()
    for word, bit in _places(F.col(column), blocks):
        rows = rows.where(F.get(words, word.cast("int")).bitwiseAND(bit) != 0)
    return rows

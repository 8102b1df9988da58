"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of a source, in shuffled order, form a stream of words that is
cut into blocks of equal length and starts again when it ends.  The mix is a
row of slots, one block each.  Slot ``i`` goes to the source on whose share of
the unit interval the ``i``-th multiple of the golden ratio falls, so that any
stretch of the mix has the sources close to their shares.  The ``r``-th slot
of a source takes the ``r``-th block of its stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstream.llm.storage import free_name, stored
from dimstream.llm.words import word_count

#: Points of the schedule are multiples of 1 / 2**31; GOLDEN is the odd
#: number next to 2**31 divided by the golden ratio.
POINTS, GOLDEN = 1 << 31, 1327217885
#: The unit interval is looked up in so many cells.
CELLS = 4096
#: Groups in which the running sums of a source or the schedule are taken.
STREAM_PARTS, SLOT_PART = 4096, 1 << 16


class Mix(NamedTuple):
    """``documents``: id, source number, ``start`` in the source's stream,
    ``size``, ``source_size`` and ``target``.  ``pieces``: for each slot, the
    words ``first`` to ``last`` that it takes of the document at ``start``."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that the mix should take of each source.

    Sources in code point order, null last, take the weights in turn and
    divide ``share`` times all words; none gets over ``most`` times its size,
    and what it can't take is shared by the others."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    # A source is full if, when all with less room for their weight are full,
    # its share of the rest exceeds its limit.
    by_room = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", rest / others)
        .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
        .withColumn("level", level.over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target", F.round("target").cast("long").alias("take"))
    )


def _in_stream(sizes: DataFrame) -> DataFrame:
    """Adds ``start``, the words before a document in its source's stream."""
    part = F.shiftrightunsigned("order", 52)
    assert STREAM_PARTS == 1 << (64 - 52)
    rows = sizes.withColumn("part", part)
    inside = Window.partitionBy("source_no", "part").orderBy("order", "id", "size")
    earlier = Window.partitionBy("source_no").orderBy("part")
    first = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    first = first.select("source_no", "part", (F.sum("words").over(earlier) - F.col("words")).alias("part_start"))
    local = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = rows.withColumn("local", local).join(first, ["source_no", "part"])
    return placed.withColumn("start", F.col("part_start") + F.col("local")).drop("part", "local", "part_start", "order")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no`` and ``block``, the number
    of the block in the source's endless stream."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("take") / block_words)
    need = targets.where("take > 0").select("source_no", blocks.alias("blocks"))
    slots = need.agg(F.sum("blocks")).first()[0] or 0
    up_to = Window.partitionBy(F.lit(0)).orderBy("source_no")
    high = F.sum("blocks").over(up_to) / slots * POINTS
    bounds = need.select("source_no", "blocks", high.alias("high"), (high - F.col("blocks") / slots * POINTS).alias("low"))
    width = POINTS // CELLS
    cells = F.sequence(F.floor(F.col("low") / width), F.least(F.floor(F.col("high") / width), F.lit(CELLS - 1)))
    cells = bounds.withColumn("cell", F.explode(cells))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") % POINTS * GOLDEN % POINTS).alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") / width))
        .join(cells, "cell")
        .where("point >= low and point < high")
        .select("slot", "source_no", "blocks", F.floor(F.col("slot") / SLOT_PART).alias("part"))
    )
    counts = dealt.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("part")
    counts = counts.select("source_no", "part", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot")) - 1
    ranked = (
        dealt.withColumn("rank", rank)
        .join(counts, ["source_no", "part"])
        .select("slot", "source_no", (F.col("before") + F.col("rank")).alias("block"), "blocks")
    )
    # The points give each source its slots but for a few; what is over is
    # left out and what lacks comes last.
    had = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("had"))
    lacking = (
        need.join(had, "source_no", "left")
        .withColumn("had", F.coalesce("had", F.lit(0)))
        .where("had < blocks")
        .select("source_no", F.explode(F.sequence("had", F.col("blocks") - 1)).alias("block"))
        .select((F.lit(slots) + F.col("block")).alias("slot"), "source_no", "block")
    )
    return ranked.where("block < blocks").select("slot", "source_no", "block").unionByName(lacking)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Plan a mix in which each source has its target number of words.

    Null texts have no words.  A null source is a source.  Rows that repeat an
    id are documents of their own.  Documents without words are in
    ``documents`` but have no pieces; without any words there are none.
    Other columns are not read.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        ),
        "document_sizes",
    )
    targets = stored(source_targets(sizes, weights, share, most), "source_targets")
    known = sizes.withColumn("order", F.xxhash64("id", "source")).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    documents = stored(_in_stream(known.drop("of", "source")), "document_places")
    # A document comes again with each turn of its source's stream.
    turns = F.sequence(F.lit(0).cast("long"), F.floor((F.col("take") - F.col("start") - 1) / F.col("source_size")))
    at = documents.where("size > 0 and start < take").withColumn("turn", F.explode(turns))
    at = at.withColumn("from", F.col("start") + F.col("turn") * F.col("source_size"))
    blocks = F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("from") + F.col("size") - 1) / block_words))
    at = at.withColumn("block", F.explode(blocks))
    first = F.greatest(F.col("from"), F.col("block") * block_words) - F.col("from")
    end = F.least(F.col("from") + F.col("size"), (F.col("block") + 1) * block_words, F.col("take")) - F.col("from")
    pieces = (
        at.join(schedule(targets, block_words), ["source_no", "block"])
        .select("slot", "source_no", "start", "turn", "id", first.alias("first"), (end - 1).alias("last"))
        .where("first <= last")
    )
    return Mix(documents, pieces)


def words_taken(mix: Mix) -> DataFrame:
    """Every document with ``taken``, the words that the mix takes of it."""
    taken = mix.pieces.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    full = F.col("size") > 0  # an empty document starts where the next one does
    return (
        mix.documents.join(taken, ["source_no", "start"], "left")
        .withColumn("taken", F.when(full, F.coalesce("taken", F.lit(0))).otherwise(0))
        .select("id", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, mix: Mix, id_col: str = "doc_id") -> DataFrame:
    """The documents as often as the mix takes them, with whole texts.

    A turn counts if its first word is taken.  Rows that share an id come
    equally often, at least as often as the mix takes them."""
    taken = mix.pieces.where("first = 0").select("id", F.lit(1).alias("n"), F.lit(0).alias("rows"))
    given = mix.documents.where("size > 0").select("id", F.lit(0).alias("n"), F.lit(1).alias("rows"))
    times = taken.unionAll(given).groupBy("id").agg(F.ceil(F.sum("n") / F.sum("rows")).cast("int").alias("times"))
    again, same = free_name(docs, "again"), free_name(docs, "same_id")
    turns = F.sequence(F.lit(1), F.col("times")).alias(again)
    times = times.where("times > 0").select(F.col("id").alias(same), turns)
    repeated = docs.join(times, F.col(id_col).eqNullSafe(F.col(same)))
    return repeated.withColumn(again, F.explode(again)).select(*docs.columns)

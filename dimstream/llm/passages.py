"""Passages that repeat within and between documents, removed but for their
first occurrence.

A passage repeats if a run of ``window`` words occurs twice.  Every such run
holds a seed, the least hash among its shorter runs, and equal runs hold equal
seeds.  So the corpus is first searched for seeds that occur twice, which are
few; only runs around those are then compared throughout the corpus, and each
is given the document that has it first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import stored
from dimstream.llm.words import Words, in_groups, runs, words_of

#: Words of a repeated run, and of the seeds within it.
WINDOW, SEED = 20, 5


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All short runs by first word; the least of those in each window, 0 for
    windows that leave their text."""
    short = runs(words.hashes(), SEED)
    width = window - SEED + 1
    if len(short) < width:
        return short, np.zeros(0, dtype=np.uint64)
    least = _slide(short, width, np.minimum)
    last = words.splits[1:][words.text_of_word()[: len(least)]] - window
    return short, np.where(np.arange(len(least)) <= last, least, np.uint64(0))


def _seed_rows(docs: DataFrame, window: int) -> DataFrame:
    """``id`` and ``seed`` for each place of a seed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, "text"):
            words = words_of(batch.column("text"))
            short, least = _seeds(words, window)
            if not len(least):
                continue
            # A short run is a seed if it is the least of a window it is in.
            width = window - SEED + 1
            edge = np.zeros(width - 1, dtype=np.uint64)
            seeds = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == short)
            text = np.searchsorted(words.splits, seeds, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), pa.array(short[seeds].view(np.int64))], ["id", "seed"]
            )

    return docs.mapInArrow(find, "id long, seed long")


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """The windows whose seed is in column ``seeds``: ``id``, ``start`` (first
    word), ``run`` and ``check`` (hashes of the words), ``again`` (whether the
    document has had the window before)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, "text"):
            words = words_of(batch.column("text"))
            _, least = _seeds(words, window)
            known = np.unique(batch.column("seeds").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            if not len(least) or not len(known):
                continue
            at = np.minimum(np.searchsorted(known, least), len(known) - 1)
            starts = np.flatnonzero((known[at] == least) & (least != 0))
            hashes = words.hashes()
            run = runs(hashes, window)[starts]
            check = runs(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5), window)[starts].astype(np.uint32)
            text = np.searchsorted(words.splits, starts, side="right") - 1
            order = np.lexsort((starts, run, text))
            again = np.zeros(len(starts), dtype=bool)
            again[order[1:]] = (np.diff(run[order]) == 0) & (np.diff(text[order]) == 0)
            columns = [(starts - words.splits[text]).astype(np.int32), run.view(np.int64), check.view(np.int32), again]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), *map(pa.array, columns)], ["id", "start", "run", "check", "again"]
            )

    return docs.mapInArrow(find, "id long, start int, run long, check int, again boolean")


def _without_windows(docs: DataFrame, window: int) -> DataFrame:
    """The texts without the words of the windows that begin at ``starts``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, "text"):
            words = words_of(batch.column("text"))
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            starts = batch.column("starts")
            text = np.repeat(np.arange(batch.num_rows), starts.value_lengths().fill_null(0).to_numpy())
            first = starts.flatten().to_numpy(zero_copy_only=False) + words.splits[text]
            np.add.at(change, np.minimum(first, words.splits[text + 1]), 1)
            np.add.at(change, np.minimum(first + window, words.splits[text + 1]), -1)
            keep = np.cumsum(change)[:-1] == 0
            n_words = np.diff(words.splits)
            n_kept = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.splits])
            texts = [words.text(i, keep[a:b]) for i, (a, b) in enumerate(zip(words.splits, words.splits[1:]))]
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            columns = [pa.array(n_words, pa.int64()), pa.array(n_words - n_kept, pa.int64()), texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(cut, "id long, n_words long, n_removed long, text string")


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``id_col``, ``n_words``, ``n_removed`` and
    ``text``, the words that stay with one space between them.

    A word goes if it is in a run of ``window`` words that also begins earlier:
    in a document with a smaller id, or before in the same one.  Ids must be
    integers.  Null and empty texts have no words.  Equal rows that repeat an
    id lose the same words; if their texts differ, each also loses what is
    found at the places of the others' repeats.  A row without an id keeps all
    its words and is no first occurrence.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    seeds = _seed_rows(rows, window)
    twice = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    known = seeds.join(twice, "seed").groupBy("id").agg(F.collect_set("seed").alias("seeds"))
    found = stored(_window_rows(rows.join(known, "id"), window), "windows")
    firsts = found.where("not again").groupBy("run", "check").agg(F.min("id").alias("first"))
    later = found.where("not again").join(firsts, ["run", "check"]).where("id > first")
    places = later.select("id", "start").unionAll(found.where("again").select("id", "start"))
    starts = stored(places.groupBy("id").agg(F.collect_list("start").alias("starts")), "repeats")
    return _without_windows(rows.join(starts, "id", "left"), window).withColumnRenamed("id", id_col)

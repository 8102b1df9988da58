"""Documents that hold benchmark items, whole or slightly edited.

An item may be found with a fifth of its words changed.  If it is cut into one
more piece than that many edits, some piece must be in the document as it is.
All texts are searched for the pieces by hash; around each hit, Myers' bit
vectors give the edit distance between the item and the passage.

In scripts written without spaces, such as Chinese or Thai, each character
counts as a word.  Items too short for edits are found as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimstream.llm.storage import free_name, stored
from dimstream.llm.words import in_groups, runs, words_of

#: Edits (words changed, added or left out) for each word of an item.
MAX_EDITS = 0.2
#: Items with fewer words are looked for without edits; two characters of a
#: script without spaces count as one word here.
MIN_WORDS = 5
#: Of these, items under so many bytes would be found everywhere by chance and
#: are not looked for.
MIN_BYTES = 15
#: Benchmark text that one search of the documents looks for.
ITEM_BYTES = 16 << 20


def edit_budget(n_words: int, max_edits: float = MAX_EDITS) -> int:
    return int(n_words * max_edits + 1e-9)


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any stretch of ``text``,
    and where the first such stretch ends (exclusive)."""
    m, where = len(pattern), {}
    for i, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << i
    every, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = every, 0, m  # differences between the rows of a column
    best, end = m, 0
    for j, word in enumerate(text, 1):
        same = where.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right = down | ~(diagonal | up) & every
        left = up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & every, left << 1 & every
        up = left | ~(diagonal | right) & every
        down = right & diagonal
        if distance < best:
            best, end = distance, j
    return best, end


class Items:
    """Benchmark items, ready to be searched for."""

    def __init__(self, ids: list, texts: pa.Array, max_edits: float):
        words = words_of(texts, unspaced=True)
        hashes = words.hashes(plain=True)
        sizes = words.ends - words.starts
        self.ids, self.words, self.budgets = [], [], []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for i, item_id in enumerate(ids):
            own = hashes[words.splits[i] : words.splits[i + 1]]
            here = slice(words.splits[i], words.splits[i + 1])
            short = len(own) - np.count_nonzero(words.alone[here]) / 2 < MIN_WORDS
            if not len(own) or short and sizes[here].sum() < MIN_BYTES:
                continue
            budget = 0 if short else edit_budget(len(own), max_edits)
            cuts = np.linspace(0, len(own), budget + 2).astype(int)
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(int(b - a), []).append((int(runs(own[a:b], int(b - a))[0]), len(self.ids), int(a)))
            self.ids.append(item_id)
            self.words.append(own.tolist())
            self.budgets.append(budget)
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            codes = np.array([f[0] for f in found], dtype=np.uint64)
            low_bits = np.zeros(1 << 20, dtype=bool)
            low_bits[codes & np.uint64(0xFFFFF)] = True
            self.pieces[length] = (codes, low_bits, np.array([f[1:] for f in found]))

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """The piece hits in a run of words: where the item would start if
        nothing before the piece were edited, and its number."""
        for length, (codes, low_bits, pieces) in self.pieces.items():
            at_words = runs(hashes, length)
            near = np.flatnonzero(low_bits[at_words & np.uint64(0xFFFFF)])
            first = np.searchsorted(codes, at_words[near], side="left")
            last = np.searchsorted(codes, at_words[near], side="right")
            for at, a, b in zip(near[last > first].tolist(), first[last > first], last[last > first]):
                for item, offset in pieces[a:b].tolist():
                    yield at, item, offset

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """For each text and item found in it: their numbers, the distance,
        and the first and last word of the closest passage."""
        words = words_of(texts, unspaced=True)
        hashes = words.hashes(plain=True)
        starts: dict[tuple[int, int], set[int]] = {}
        for at, item, offset in self.hits(hashes):
            text = int(np.searchsorted(words.splits, at, side="right")) - 1
            starts.setdefault((text, item), set()).add(at - offset)
        for (text, item), places in sorted(starts.items()):
            low, high = int(words.splits[text]), int(words.splits[text + 1])
            pattern, budget = self.words[item], self.budgets[item]
            best, reach = None, -1
            for place in sorted(places):
                if place <= reach:
                    continue  # the stretch searched before had it inside
                reach = place + budget
                a, b = max(low, place - budget), min(high, reach + len(pattern) + budget)
                own = hashes[a:b].tolist()
                distance, end = best_match(pattern, own)
                if distance <= budget and (best is None or distance < best[0]):
                    _, length = best_match(pattern[::-1], own[:end][::-1])
                    best = (distance, a + end - length - low, a + end - 1 - low)
            if best:
                yield (text, item, *best)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each document and item that it holds: ``id_col``,
    ``item_id``, ``distance`` (in words), ``first_word`` and ``last_word`` of
    the closest passage, the first of equals.

    ``benchmark`` has columns ``item_id`` and ``text``.  Case and marks at the
    end of words don't count.  Items under five words must stand in the text
    as they are; those under 15 bytes without white space, null and empty texts
    match nothing.  Repeated rows and items are matched each for itself; other
    columns are not read.  A large benchmark is looked for in blocks.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    fields = f"id {id_type}, item_id {item_type}, distance int, first_word long, last_word long"
    schema = to_arrow_schema(StructType.fromDDL(fields))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        table = own.toArrow()
        texts = table.column("text").combine_chunks()
        items = docs.sparkSession.sparkContext.broadcast(Items(table.column("item_id").to_pylist(), texts, max_edits))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in in_groups(batches, "text"):
                hits = list(items.value.matches(batch.column("text")))
                if hits:
                    text, item, *place = zip(*hits)
                    ids = [batch.column("id").take(pa.array(text)), pa.array([items.value.ids[i] for i in item])]
                    columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in (*ids, *place)]
                    yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, schema.types)], schema=schema)

        part = rows.mapInArrow(search, fields)
        found = part if found is None else found.unionAll(part)
    return found.withColumnRenamed("id", id_col)


def without_matches(docs: DataFrame, matches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that no row of ``matches`` names.

    The ids found are stored first.  Where they are few, Spark then sees that
    and sends them to the texts instead of shuffling all texts."""
    same = free_name(docs, "same_id")
    found = stored(matches.select(F.col(id_col).alias(same)).distinct(), "matched_ids")
    return docs.join(found, F.col(id_col).eqNullSafe(F.col(same)), "left_anti")

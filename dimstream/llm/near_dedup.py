"""Near-duplicate texts by MinHash, confirmed on their whole shingle sets.

One hash function deals the shingles of a text over bins, and the least hash
of each bin is kept; empty bins borrow from others (optimal densification).
Texts that agree in a band of bins meet in a bucket, where each is tied only
to the bucket's first text, so a bucket gives as many candidate edges as it
has texts.  The texts that these stars connect form a neighbourhood.  Links
are then found on full sets inside each neighbourhood.  A large one is dealt
out in parts that also hold its most central text: what that text links needs
no further comparison, and only the remainder is compared with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.llm.bloom import possible
from dimstream.llm.components import components
from dimstream.llm.storage import free_name, stored
from dimstream.llm.words import in_groups, mixed, runs, words_of

#: Two texts at the threshold (0.8) miss each other in all bands with a
#: probability of 1 in 200,000, at 0.85 of 1 in 10 ** 8.
BANDS, BAND_BINS = 40, 6
BINS = BANDS * BAND_BINS
#: Texts and shingles that a part of a neighbourhood holds.
PART_TEXTS, PART_SHINGLES = 500, 2_000_000
#: Shingles compared at once, to bound the memory of a comparison.
SLICE = 8192
#: Rows that their id does not tell apart get numbers from here on.
FIRST_ROW_NUMBER = 1 << 62


class Rule(NamedTuple):
    """Texts are linked if the sets of their runs of ``words`` words have at
    least ``percent`` hundredths of their union in common."""

    words: int = 5
    percent: int = 80


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted set of shingles of each text, A-Z counting as a-z.  A text
    of fewer than ``k`` words is one shingle; without words it has none."""
    words = words_of(texts)
    hashes = words.hashes(lower=True)
    shingles = runs(hashes, k)
    out = []
    for a, b in zip(words.splits.tolist(), words.splits[1:].tolist()):
        if 0 < b - a < k:
            out.append(mixed(runs(hashes[a:b], b - a) + np.uint64(b - a)))
            continue
        own = np.sort(shingles[a : max(a, b - k + 1)])
        out.append(own[np.diff(own, prepend=~own[:1]) != 0])
    return out


def _donors() -> np.ndarray:
    """For each bin the order in which it asks others for their value."""
    draw = np.random.default_rng(23)
    return np.stack([draw.permutation(BINS) for _ in range(BINS)])


_DONORS = _donors()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of a non-empty set's sketch."""
    code = mixed(shingles + np.uint64(0x51ED))
    least = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, (code % np.uint64(BINS)).astype(np.int64), code)
    empty = least == np.iinfo(np.uint64).max
    if empty.any():
        asked = _DONORS[empty]
        least[empty] = least[asked[np.arange(len(asked)), np.argmax(~empty[asked], axis=1)]]
    bands = runs(least, BAND_BINS)[::BAND_BINS]
    return mixed(bands + np.arange(BANDS, dtype=np.uint64))


def sketches(rows: DataFrame, k: int) -> DataFrame:
    """For rows of ``id`` and ``text``: ``id``, ``n_shingles``, ``sum`` and
    ``mix`` (hashes that only equal sets share) and ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, "text"):
            sets = shingle_sets(batch.column("text"), k)
            columns = [
                np.array([len(s) for s in sets], dtype=np.int64),
                np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
            ]
            bands = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
            columns = [batch.column("id"), *map(pa.array, columns), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "sum", "mix", "bands"])

    return rows.mapInArrow(sketch, "id long, n_shingles long, sum long, mix long, bands array<long>")


def _links(sets: list[np.ndarray], is_query: np.ndarray, percent: int) -> np.ndarray:
    """Whether each query is linked with each set, itself left out."""
    sizes = np.array([len(s) for s in sets])
    codes = np.concatenate(sets)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], np.repeat(np.arange(len(sets)), sizes)[order]
    number = np.cumsum(np.concatenate(([True], codes[1:] != codes[:-1]))) - 1
    shared = np.bincount(number)[number] > 1  # the others can't be in common
    owner, number = owner[shared], number[shared]
    number = np.cumsum(np.diff(number, prepend=-1) > 0) - 1
    common = np.zeros((int(is_query.sum()), len(sets)), dtype=np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, SLICE):
        a, b = np.searchsorted(number, [low, low + SLICE])
        table = np.zeros((len(sets), SLICE), dtype=np.float32)
        table[owner[a:b], number[a:b] - low] = 1
        common += table[is_query] @ table.T
    union = sizes[is_query][:, None] + sizes[None, :] - common
    return 100 * common >= percent * union


def spanning_links(ids: list[int], sets: list[np.ndarray], is_query: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """As few links as connect what all links of the queries would connect."""
    links, row, out = _links(sets, is_query, percent), np.cumsum(is_query) - 1, []
    left = np.ones(len(ids), dtype=bool)
    for start in range(len(ids)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            at = queue.pop()
            near = np.zeros(len(ids), dtype=bool)
            near[is_query] = links[:, at]
            near = links[row[at]] if is_query[at] else near
            for other in np.flatnonzero(near & left).tolist():
                left[other] = False
                out.append((ids[at], ids[other]))
                queue.append(other)
    return out


def _links_in_parts(parts: DataFrame, percent: int) -> DataFrame:
    """Spanning links (``a``, ``b``) of each group of rows that share ``hood``,
    ``part`` and ``turn``, from columns ``id``, ``shingles`` and ``is_query``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            *_, ids, codes, is_query = zip(*group)
            if len(ids) > 1:
                sets = [np.frombuffer(c, dtype=np.uint64) for c in codes]
                found += spanning_links(ids, sets, np.array(is_query), percent)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    key = ["hood", "part", "turn"]
    together = parts.select(*key, "id", "shingles", "is_query").repartition(*key).sortWithinPartitions(*key)
    return together.mapInArrow(compare, "a long, b long")


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``id``, ``hood`` (the neighbourhood), its number of ``parts`` and its
    most ``central`` text, for texts that share a bucket with another."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    stars = bands.join(buckets, "band").groupBy("id", "hub").agg(F.sum("texts").alias("texts"))
    stars = stored(stars, "stars")
    hoods = components(stars.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    # The text that shares most buckets with others is the most central.
    weights = stars.groupBy("id").agg(F.sum("texts").alias("weight"))
    members = hoods.withColumnsRenamed({"node": "id", "component": "hood"}).join(weights, "id")
    members = stored(members.join(classes.select("id", "n_shingles"), "id"), "members")
    parts = F.greatest(F.count(F.lit(1)) / PART_TEXTS, F.sum("n_shingles") / PART_SHINGLES)
    hoods = members.groupBy("hood").agg(
        F.ceil(parts).cast("int").alias("parts"), F.max_by("id", F.struct("weight", "id")).alias("central")
    )
    return members.select("id", "hood").join(hoods, "hood")


def _confirmed_links(rows: DataFrame, classes: DataFrame, rule: Rule) -> DataFrame:
    """Links that connect all texts that are linked on their full sets."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), rule.words)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "shingles", pa.array(sets, pa.binary()))

    hoods = stored(_neighbourhoods(classes), "neighbourhoods")
    # Most texts have no neighbour; the filter spares them the join's shuffle.
    near = possible(rows, hoods, "id").join(hoods, "id").select("id", "hood", "parts", "central", "text")
    sets = stored(near.mapInArrow(full_sets, "id long, hood long, parts int, central long, shingles binary"), "sets")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    in_part = F.when(F.col("id") == F.col("central"), every).otherwise(F.array(part))
    dealt = sets.withColumn("part", F.explode(in_part)).withColumns({"turn": F.lit(0), "is_query": F.lit(True)})
    links = stored(_links_in_parts(dealt, rule.percent), "links")

    large = sets.where("parts > 1")
    if not large.head(1):
        return links
    # What isn't linked with the central text yet may be linked across parts.
    found = components(links)
    of_central = found.select(F.col("node").alias("central"), F.col("component").alias("main"))
    own = found.select(F.col("node").alias("id"), "component")
    rest = large.join(own, "id", "left").join(of_central, "central", "left")
    rest = rest.where("not (component <=> main) or component is null").select("id", "hood", "parts", "shingles")
    rest = stored(rest, "remainder")
    turns = rest.groupBy("hood").agg(F.ceil(F.count(F.lit(1)) / PART_TEXTS).cast("int").alias("turns"))
    turn = F.pmod(F.xxhash64("id", F.lit("turn")), F.col("turns")).cast("int")
    queries = rest.join(turns, "hood").withColumn("turn", turn).withColumn("part", F.explode(every))
    others = large.withColumn("part", part).join(turns, "hood")
    others = others.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    columns = ["hood", "part", "turn", "id", "shingles"]
    both = queries.select(*columns, F.lit(True).alias("is_query"))
    both = both.unionAll(others.select(*columns, F.lit(False).alias("is_query")))
    return links.unionAll(_links_in_parts(both, rule.percent))


def near_duplicates(docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``id_col``, ``n_shingles``, ``component_id``
    (the least id that links lead to) and ``kept`` (whether that is its own).

    Ids must be integers.  Null and empty texts have no shingles and are
    linked with nothing, as are null ids, which are kept.  Rows that repeat an
    id are judged by their own texts, and links to the id connect them all.
    Other columns are not read; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = stored(sketches(rows, rule.words), "sketches")
    # Texts with equal sets are represented by the first of them.
    full = sketched.where("n_shingles > 0 and id is not null")
    firsts = stored(full.groupBy("sum", "mix").agg(F.min("id").alias("first")), "equal_sets")
    classes = full.join(firsts, ["sum", "mix"]).where("id = first").select("id", "n_shingles", "bands")
    found = components(stored(_confirmed_links(rows, stored(classes, "classes"), rule), "all_links"))
    found = found.select(F.col("node").alias("first"), "component")
    component = F.coalesce("component", "first", "id")
    return (
        sketched.where("n_shingles > 0 and id is not null")
        .join(firsts, ["sum", "mix"])
        .join(found, "first", "left")
        .select("id", "n_shingles", component.alias("component_id"))
        .unionAll(sketched.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))
    )


def without_near_duplicates(
    docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, of each group of near-duplicates only the one with the
    least id.  All columns stay.

    Ids must be integers below 2 ** 62.  Rows without an id, or with one that
    other rows have too, are judged each by its own text.  They come after all
    others in their group, in no stated order; of those with equal id and text,
    any one stays.
    """
    row, again = free_name(docs, "row_number"), free_name(docs, "again")
    number = F.col(id_col).cast("long")
    counts = docs.select(number.alias(row)).groupBy(row).agg(F.count(F.lit(1)).alias("n"))
    shared = stored(counts.where(f"n > 1 or {row} is null").select(row), "shared_ids")
    any_shared = bool(shared.head(1))
    numbered = docs.withColumn(row, number)
    if any_shared:
        # Few ids are shared, so this join leaves the texts where they are.
        marks = shared.select(F.col(row).alias("id"), F.lit(True).alias("mark"))
        by_text = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 2) + F.lit(FIRST_ROW_NUMBER)
        docs_, marks_ = numbered.alias("docs"), marks.alias("marks")
        joined = docs_.join(marks_, F.col(f"docs.{row}").eqNullSafe(F.col("marks.id")), "left")
        numbered = joined.select("docs.*", F.col("marks.mark").alias(again))
        numbered = numbered.withColumn(row, F.when(F.col(again), by_text).otherwise(F.col(row))).drop(again)
    dropped = stored(near_duplicates(numbered, rule, row, text_col).where("not kept").select(row), "dropped")
    kept = numbered.join(dropped.distinct(), row, "left_anti")
    if any_shared:
        late = F.col(row) >= FIRST_ROW_NUMBER
        kept = kept.where(~late).unionByName(kept.where(late).dropDuplicates([row]))
    return kept.drop(row)

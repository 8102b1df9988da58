"""Spelling variants: words that differ by a single letter.

Words are counted first, so however often a word occurs it is one row from
there on.  A word is cut into thirds.  Two words that differ by one inserted,
deleted or replaced letter agree in all but one third, so each word joins one
group for every third left out, and meets its neighbours there.  Within a
group, padded matrices of code points are compared block by block: two words
differ by one edit if their common prefix and common suffix together reach the
longer word's length less one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import stored
from dimstream.llm.words import ascii_lower

#: Runs of letters, including those of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: A word is cut into so many parts, one of which is left out of a group's key.
PARTS = 3
#: Larger groups are dealt out in blocks of about so many words.
BLOCK = 1024
#: About so many letters are compared at once.
TILE_CELLS = 1 << 22


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, ``id_col`` and ``word``, for every run of letters in the whole
    texts, with A-Z in lower case.  Null and empty texts have none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def _meeting_keys(length: int, part: int) -> Column:
    """The word without one part, where ``length`` is that of the shorter of
    two neighbours: what stands before the part and after it, as a hash."""
    before = F.floor(F.col(length) * part / PARTS).cast("int")
    after = (F.col(length) - F.floor(F.col(length) * (part + 1) / PARTS)).cast("int")
    return F.xxhash64(F.left("word", before), F.lit("|"), F.right("word", after))


def _groups(words: DataFrame) -> DataFrame:
    """Each word once for every group it joins, as the shorter neighbour or
    as the longer one, and once for every pair of blocks of a large group."""
    lengths = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("length")
    rows = words.select("word", "n", lengths)
    parts = F.array(*[F.struct(F.lit(p).alias("part"), _meeting_keys("length", p).alias("key")) for p in range(PARTS)])
    rows = rows.select("word", "n", "length", F.inline(parts))
    group = ["length", "part", "key"]
    large = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK)
    large = stored(large.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size"), "large_groups")
    own = F.pmod(F.xxhash64("word", F.lit("block")), F.col("blocks")).cast("int")
    rows = rows.join(large, group, "left").fillna(1, "blocks").withColumn("block", own)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = rows.select("word", "n", *group, "block", others)
    return rows.select("word", "n", *group, "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words, one row each, from the start and from the
    end, padded with zeros, and their lengths."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    places = np.arange(lengths.max() + 1)
    forward = np.zeros((len(texts), len(places)), dtype=np.uint32)
    forward[places < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    turned = lengths[:, None] - 1 - places
    backward = np.where(turned >= 0, np.take_along_axis(forward, np.maximum(turned, 0), axis=1), 0).astype(np.uint32)
    return forward, backward, lengths


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each left row with each right row."""
    same = (left[:, :, None] == right[:, None]) & (left[:, :, None] != 0)
    return same.argmin(axis=-1)  # the last column is padding


def neighbours(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For rows of whole groups with one ``length``: how many neighbours each
    has in its group, and the row of the first one (-1: none)."""
    forward, backward, lengths = _letters(rows.column("word"))
    length = rows.column("length")[0].as_py()
    part, key, block, a, b = (rows.column(c).to_numpy() for c in ("part", "key", "block", "a", "b"))
    begins = np.concatenate(([True], np.any([c[1:] != c[:-1] for c in (part, key, a, b)], axis=0)))
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(begins)))
    counts, firsts = np.zeros(len(begins), dtype=np.int64), np.full(len(begins), -1)
    # Groups of like size are padded to the same size and compared together.
    padded = 1 << np.ceil(np.log2(sizes)).astype(int)
    for size in np.unique(padded[sizes > 1]):
        own, places = np.flatnonzero(padded == size), np.arange(size)
        height = int(max(1, min(size, TILE_CELLS // (size * forward.shape[1]))))
        together = int(max(1, TILE_CELLS // (height * size * forward.shape[1])))
        for i in range(0, len(own), together):
            tiles = own[i : i + together]
            real = places < sizes[tiles][:, None]
            right = np.where(real, starts[tiles][:, None] + places, 0)
            for top in range(0, size, height):
                left, left_real = right[:, top : top + height], real[:, top : top + height]
                prefix = _shared(forward[left], forward[right])
                suffix = _shared(backward[left], backward[right])
                one, other = lengths[left][:, :, None], lengths[right][:, None]
                longer = np.maximum(one, other)
                near = (np.minimum(one, other) == length) & (prefix < longer) & (prefix + suffix >= longer - 1)
                # Each pair counts only where the part with its first difference is left out.
                edited = np.minimum(prefix, length - 1)
                out = part[starts[tiles]][:, None, None]
                near &= (edited >= length * out // PARTS) & (edited < length * (out + 1) // PARTS)
                near &= left_real[:, :, None] & real[:, None]
                # Words of one block meet in the tile of that block with itself.
                across = (a != b)[starts[tiles]][:, None, None]
                near &= ~across | (block[left][:, :, None] != block[right][:, None])
                found = near.sum(axis=-1)
                first = np.take_along_axis(right, near.argmax(axis=-1), axis=1)
                counts[left[left_real]] = found[left_real]
                firsts[left[left_real]] = np.where(found > 0, first, -1)[left_real]
    return counts, firsts


def _in_whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that no group is cut and all rows of a
    batch have one length."""
    held: pa.Table | None = None
    for batch in batches:
        held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t is not None])
        length, key, a, b = (held.column(c).to_numpy() for c in ("length", "key", "a", "b"))
        cuts = np.flatnonzero(np.diff(length)) + 1
        last = np.flatnonzero(np.any([np.diff(c) != 0 for c in (length, key, a, b)], axis=0))
        if not len(last):
            continue
        cuts = np.unique(np.concatenate(([0], cuts, [last[-1] + 1])))
        for i, j in zip(cuts[:-1], cuts[1:]):
            yield held.slice(i, j - i).combine_chunks().to_batches()[0]
        held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held.combine_chunks().to_batches()[0]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words differ from it by one letter) and
    ``best`` (``less``, the negative ``n``, and ``word`` of the most frequent
    of them, the smallest in code-point order among equals), for each word
    that has any.  ``words`` holds each ``word`` once, with its count ``n``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_whole_groups(batches):
            counts, firsts = neighbours(rows)
            found = pa.array(np.flatnonzero(counts))
            first = pa.array(firsts[counts > 0])
            word, n = rows.column("word"), rows.column("n")
            columns = [word.take(found), pa.array(counts[counts > 0]), word.take(first), n.take(first)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near", "near_n"])

    tile = ["length", "part", "key", "a", "b"]
    groups = _groups(words).repartition(*tile).sortWithinPartitions(*tile, F.desc("n"), "word")
    pairs = groups.mapInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.

    Each round doubles the way.  A form is several times as frequent as its
    word, so there are few rounds."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").head(1):
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(runs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """One row for each distinct ``word`` of ``runs``: ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``.

    Words with fewer letters or occurrences ``n`` than asked for are left out.
    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    letter.  The most frequent of them (among equals the smallest in code-point
    order) is the word's ``form`` if it occurs at least ``times`` as often,
    ``form_n`` times; else both are null.  ``times`` must be over 1.  ``root``
    is where following forms ends, the word itself if it has none.  Nulls are no
    words; other columns are not read; an empty table gives no rows.
    """
    counted = runs.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= F.col("n") * times
    forms = near.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    found = forms.join(_roots(forms.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

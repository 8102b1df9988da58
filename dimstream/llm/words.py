"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those are single bytes in UTF-8, so the
texts of an Arrow column are cut into words as one byte array, without a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word, as a regular expression for Spark and for Python.
WORD = r"[^\x20\x09-\x0D]+"
#: Texts are taken in groups of about so many bytes, to bound memory.
GROUP_BYTES = 4 << 20

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLAIN = _LOWER.copy()
_PLAIN[list(b".,;:!?'\")]}")] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(str(base))
    if have is None or len(have) < n:
        factors = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[str(base)] = np.multiply.accumulate(factors)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts, in order.

    ``splits[i]:splits[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are their byte positions in ``data``.  ``alone`` marks words that
    are single characters of a script without spaces, if these were cut apart.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray
    alone: np.ndarray | None = None

    def hashes(self, lower: bool = False, plain: bool = False) -> np.ndarray:
        """One hash per word; with ``lower``, A-Z count as a-z; with
        ``plain``, that and marks such as a comma at its end don't count."""
        values = _PLAIN if plain else _LOWER if lower else _BYTE
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + GROUP_BYTES, side="right")))
            at = int(self.starts[i])
            block = self.data[at : self.ends[j - 1]]
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(values[block] * _power(_BASE, len(block)), out=sums[1:])
            first, last = self.starts[i:j] - at, self.ends[i:j] - at
            out[i:j] = (sums[last] - sums[first]) * _power(_BASE_INVERSE, len(block))[first]
            i = j
        return mixed(out)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.splits) - 1), np.diff(self.splits))

    def text(self, i: int, keep: np.ndarray) -> bytes:
        """The words of text ``i`` where ``keep`` is true, one space between."""
        a, b = self.splits[i], self.splits[i + 1]
        data = self.data
        return b" ".join(data[s:e].tobytes() for s, e in zip(self.starts[a:b][keep], self.ends[a:b][keep]))


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` words, by its first word (``len - k + 1``).

    Runs that leave a text must be left out by the caller."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out *= _BASE
        out += hashes[i : i + n]
    return mixed(out)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of each text; null
    counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


#: Code points, first and last, of scripts written without spaces: Thai to Lao,
#: Burmese, Khmer, Japanese syllables, and Chinese characters.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF))
#: The same for their punctuation marks, including full-width forms of ours.
UNSPACED_MARKS = ((0x3000, 0x303F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20))


def _within(codes: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.any([(codes >= first) & (codes <= last) for first, last in ranges], axis=0)


def words_of(texts: pa.Array, unspaced: bool = False) -> Words:
    """Cut every text of an Arrow column into words.

    With ``unspaced``, each character of a script without spaces is a word, and
    the marks of these scripts stand between words."""
    data, bounds = bytes_of(texts)
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True  # a word never runs from one text into the next
    alone = np.zeros(len(data), dtype=bool)
    if unspaced:
        # All of them take three bytes, of which the first is 0xE0 to 0xEF.
        at = np.flatnonzero((data & 0xF0) == 0xE0)
        code = np.zeros(len(at), dtype=np.int64)
        for i, bits in enumerate((0x0F, 0x3F, 0x3F)):
            code = code << 6 | data[at + i] & bits
        alone[at[_within(code, UNSPACED)]] = True
        edge[np.flatnonzero(alone)] = edge[np.flatnonzero(alone) + 3] = True
        marks = at[_within(code, UNSPACED_MARKS)]
        inside[marks] = inside[marks + 1] = inside[marks + 2] = False
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(data) else inside
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), alone[starts] if unspaced else None)


def in_groups(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``GROUP_BYTES`` of text, or one
    longer text."""
    for batch in batches:
        _, bounds = bytes_of(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + GROUP_BYTES, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j

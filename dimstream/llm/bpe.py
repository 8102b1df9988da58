"""Byte-pair encoding of texts, and the way back, in batches of many words.

Reads tokenizer files that split a normalised text into words and mark the end
of each word.  The distinct words of a batch lie in one flat array of symbols.
Each round finds the pair of lowest rank in every word by binary search over
the sorted keys of all known pairs, and merges it wherever it stands in that
word; words without a known pair are done and leave the array.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Texts are taken in groups of about so many characters, to bound memory;
#: a longer text is cut at white space.
GROUP_CHARS = 1 << 20
WORD_END = "</w>"
NO_RANK = np.iinfo(np.int64).max

SPACE, LETTER, NUMBER, SIGN = range(4)
#: What may follow an apostrophe as one word with it, by number of letters.
ENDINGS = {1: ("s", "t", "m", "d"), 2: ("re", "ve", "ll")}
#: How a tokenizer file must split texts; the endings above are part of it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@cache
def _kinds() -> np.ndarray:
    """Kind of each code point: white space, letter, number or other sign."""
    by_category = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    kinds = np.array([by_category.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[[*range(0x09, 0x0E), 0x85]] = SPACE
    return kinds


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a tokenizer file: printable
    Latin-1 characters for themselves, the others for letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _word_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """True where a word begins; ``codes`` may hold white space."""
    starts = np.ones(len(codes), dtype=bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    starts &= kinds != SPACE
    # An apostrophe that begins a word takes a known ending with it.
    padded = np.concatenate([codes, np.zeros(3, dtype=codes.dtype)])
    marks = np.flatnonzero(starts & (codes == ord("'")))
    for n, endings in ENDINGS.items():
        found = np.zeros(len(marks), dtype=bool)
        for ending in endings:
            found |= np.all([padded[marks + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)
        after = marks[found] + 1 + n
        starts[marks[found] + 1] = False
        after = after[after < len(codes)]
        starts[after] = kinds[after] != SPACE
    return starts


class WordBpe:
    """The tables of one tokenizer file, given as its content."""

    def __init__(self, content: str) -> None:
        file = json.loads(content)
        model = file["model"]
        vocabulary = model["vocab"]
        split = next((p["pattern"].get("Regex") for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"), None)
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END or split != SPLIT or file["decoder"]:
            raise ValueError("the tokenizer file has another kind of word than this encoder knows")
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = np.empty(max([*vocabulary.values(), *self.special.values()]) + 1, dtype=object)
        for token, number in (vocabulary | self.special).items():
            self.tokens[number] = token
        letters = _byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocabulary[c + WORD_END] for c in letters], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([self._key(vocabulary[a], vocabulary[b]) for a, b in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        # Merging all places of a pair at once is right if whatever a merge
        # makes has only pairs of higher rank; else they are merged one by one.
        made = {a + b: rank for rank, (a, b) in reversed([*enumerate(pairs)])}
        once = len(made) == len(pairs)
        self.all_at_once = once and all(max(made.get(a, -1), made.get(b, -1)) < r for r, (a, b) in enumerate(pairs))

    def _key(self, left, right):
        return left * len(self.tokens) + right

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that begin at the given places."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = self._key(symbols[at], symbols[after])
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (word[at] == word[after]) & (at != after)
        return np.where(known, self.ranks[found], NO_RANK)

    def merge(self, symbols: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words until no known pair is left.

        ``splits[i]:splits[i + 1]`` are the symbols of word ``i``, at least
        one; returns both for the merged words."""
        word = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
        done_symbols, done_words = [], []
        ranks = self._pair_ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            done = lowest == NO_RANK
            done_symbols.append(symbols[done])
            done_words.append(word[done])
            at = np.flatnonzero((ranks == lowest) & ~done)
            # Of overlapping places (a a a), every other one is merged.
            begins = np.concatenate(([True], np.diff(at) != 1))[: len(at)]
            run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not self.all_at_once:
                at = at[np.concatenate(([True], np.diff(word[at]) != 0))[: len(at)]]
            symbols[at] = self.merged[ranks[at]]
            keep = ~done
            keep[at + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            # Only pairs with a merged symbol have another rank now.
            at = np.cumsum(keep)[at] - 1
            at = np.concatenate([at, at[at > 0] - 1])
            ranks[at] = self._pair_ranks(symbols, word, at)
        flat, words = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        return flat[np.argsort(words, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(words, minlength=len(splits) - 1))))

    def _encode_group(self, pieces: list[str]) -> list[bytes]:
        lengths = np.array([len(p) + 1 for p in pieces])
        codes = np.frombuffer("".join(f"{p}\n" for p in pieces).encode("utf-32-le"), dtype=np.uint32)
        kinds = _kinds()[codes]
        inside = kinds != SPACE
        starts = _word_starts(codes, kinds)
        words_before = np.concatenate(([0], np.cumsum(starts)))[np.concatenate(([0], np.cumsum(lengths)))]
        # Without white space, one word follows the other.
        codes, starts = codes[inside], np.flatnonzero(starts[inside])
        data = codes.tobytes().decode("utf-32-le").encode()
        places = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))
        offsets = pa.py_buffer(np.append(places[starts], len(data)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        distinct, word = words.dictionary, words.indices.to_numpy()
        if not len(word):
            return [b""] * len(pieces)
        _, offsets, data = distinct.buffers()
        splits = np.frombuffer(offsets, dtype=np.int64)[: len(distinct) + 1]
        symbol_bytes = np.frombuffer(data, dtype=np.uint8)[: splits[-1]]
        symbols = self.inner[symbol_bytes]
        symbols[splits[1:] - 1] = self.last[symbol_bytes[splits[1:] - 1]]
        tokens, splits = self.merge(symbols, splits)
        sizes = np.diff(splits)[word]
        ends = np.cumsum(sizes)
        flat = tokens[np.arange(ends[-1]) + np.repeat(splits[:-1][word] - ends + sizes, sizes)].astype("<u4")
        bounds = np.concatenate(([0], ends))[words_before]
        return [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    def _pieces(self, text: str) -> Iterator[str | bytes]:
        """A text in normalised pieces; special tokens as their number."""
        parts = self.special_pattern.split(text) if self.special else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            at = 0
            while at < len(part):
                space = re.compile(r"\s").search(part, at + GROUP_CHARS) if len(part) - at > GROUP_CHARS else None
                end = space.start() if space else len(part)
                piece = unicodedata.normalize("NFC", part[at:end])
                yield piece.replace("Σ", "σ").lower()  # no other form of sigma at a word's end
                at = end

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The tokens of each text, as little-endian 32-bit numbers; null
        counts as empty."""
        held: list[list[str | bytes]] = []
        chars = 0
        for text in texts:
            held.append([])
            for piece in self._pieces(text or ""):
                held[-1].append(piece)
                chars += len(piece)
                if chars > GROUP_CHARS:
                    self._encode_held(held)
                    yield from (b"".join(p) for p in held[:-1])
                    held, chars = held[-1:], 0
        self._encode_held(held)
        yield from (b"".join(p) for p in held)

    def _encode_held(self, held: list[list[str | bytes]]) -> None:
        """Put tokens in place of the pieces that are still text."""
        at = [(own, i) for own in held for i, piece in enumerate(own) if isinstance(piece, str)]
        for (own, i), tokens in zip(at, self._encode_group([own[i] for own, i in at]) if at else ()):
            own[i] = tokens

    def decode(self, tokens: bytes) -> str:
        """The tokens' own strings, one space between."""
        return " ".join(self.tokens[np.frombuffer(tokens, dtype="<u4")])


@cache
def _tables(content: str) -> WordBpe:
    return WordBpe(content)


class TextCodec:
    """Encodes and decodes columns with the tokenizer file at ``path``.

    The session's own process reads the file, of a few megabytes, and hands it
    to all others, so only that process needs to see the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self._shared = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """The tokens of a text as a binary column of little-endian 32-bit
        numbers.  Null and empty texts have none.  Strings of special tokens
        within a text become these tokens."""
        shared = self._shared

        @F.arrow_udf("binary")
        def tokens_of(texts: pa.Array) -> pa.Array:
            return pa.array(_tables(shared.value).encode(t.as_py() for t in texts), pa.binary())

        return tokens_of(text)

    def decode(self, tokens: Column) -> Column:
        """The text that tokens stand for; null counts as no tokens."""
        shared = self._shared

        @F.arrow_udf("string")
        def text_of(tokens: pa.Array) -> pa.Array:
            table = _tables(shared.value)
            return pa.array((table.decode(t.as_py() or b"") for t in tokens), pa.string())

        return text_of(tokens)


def token_count(tokens: Column) -> Column:
    """Number of tokens in an encoded text."""
    return (F.octet_length(tokens) / 4).cast("long")

"""Exact duplicates, found by exchanging compressed fingerprints.

Each task sorts the fingerprints of the texts that it reads and sends them,
Golomb-Rice coded, to the owners of the fingerprint ranges.  An owner answers each message with a bitmap of the fingerprints that
others hold too.  Only texts marked so, the suspects, are shuffled and
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import stored
from dimstream.llm.words import ascii_lower

#: Bits of a fingerprint; texts that share one by chance are told apart later.
PRINT_BITS = 48
#: Fingerprints that one owner looks after, on average.
OWNER_ROWS = 1 << 16
#: Fingerprints that a task gathers, at least, before it sends them.
SENDER_ROWS = 1 << 20


def rice_encode(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
    """Code sorted distinct integers as gaps: all high parts in unary, then
    all low parts of ``shift`` bits each."""
    gaps = np.diff(values, prepend=0)
    stops = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(stops[-1]) if len(stops) else 0, dtype=bool)
    unary[stops - 1] = True
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(bool)).tobytes()


def rice_decode(unary: bytes, low: bytes, n: int, shift: int) -> np.ndarray:
    """The ``n`` integers that ``rice_encode`` coded."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:n]
    high = np.diff(stops, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, dtype=np.uint8))[: n * shift].reshape(n, shift)
    return np.cumsum((high.astype(np.int64) << shift) + bits.astype(np.int64) @ (1 << np.arange(shift, dtype=np.int64)))


def _shift(n: int, span: int) -> int:
    """The number of low bits that codes ``n`` values below ``span`` best."""
    return max(0, int(span // max(n, 1)).bit_length() - 1)


def shared_prints(prints: DataFrame, owners: int) -> DataFrame:
    """The values of column ``print`` that several rows hold, some repeated.

    Each task codes the values that it reads and sends one message to each
    owner.  The answers are joined to the messages, so nothing but coded values,
    bitmaps and the shared values themselves are shuffled."""
    span = (1 << PRINT_BITS) // owners + 1

    def coded(values: list[np.ndarray]) -> pd.DataFrame:
        held, counts = np.unique(np.concatenate(values), return_counts=True)
        out = []
        cuts = np.flatnonzero(np.diff(held // span, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(held)]):
            owner = int(held[a] // span)
            unary, low = rice_encode(held[a:b] - owner * span, _shift(b - a, span))
            out.append((owner, b - a, unary, low, np.packbits(counts[a:b] > 1).tobytes()))
        return pd.DataFrame(out, columns=["owner", "n", "unary", "low", "twice"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(batch["print"].to_numpy())
            if sum(map(len, waiting)) >= SENDER_ROWS:
                yield coded(waiting)
                waiting = []
        if waiting:
            yield coded(waiting)

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        sent = [rice_decode(m.unary, m.low, m.n, _shift(m.n, span)) for m in messages.itertuples()]
        twice = [np.unpackbits(np.frombuffer(m.twice, dtype=np.uint8))[: m.n] for m in messages.itertuples()]
        _, at = np.unique(np.concatenate(sent), return_inverse=True)
        shared = np.bincount(at, weights=1 + np.concatenate(twice))[at] > 1
        bitmaps = np.split(shared, np.cumsum(messages["n"].to_numpy())[:-1])
        return messages[["message"]].assign(shared=[np.packbits(b).tobytes() for b in bitmaps])

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                held = rice_decode(m.unary, m.low, m.n, _shift(m.n, span)) + m.owner * span
                shared = np.unpackbits(np.frombuffer(m.shared, dtype=np.uint8))[: m.n].astype(bool)
                yield pd.DataFrame({"print": held[shared]})

    sent = prints.select("print").mapInPandas(send, "owner long, n long, unary binary, low binary, twice binary")
    messages = stored(sent.withColumn("message", F.monotonically_increasing_id()), "messages")
    answers = messages.groupBy("owner").applyInPandas(answer, "message long, shared binary")
    return messages.join(answers, "message").mapInPandas(mark, "print long")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_rows: int = OWNER_ROWS
) -> DataFrame:
    """Which texts are equal when A-Z count as a-z, and which row stays.

    Returns one row for each input row: ``id_col``, ``keep_id`` (the largest
    id of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    lower-cased text).  A null text counts as empty, so null and empty texts
    are one group.  Rows that repeat an id count as copies, and all rows with
    the group's largest id are kept; null ids are kept only where a group has
    no other.  Other columns are not read.  An empty table gives no rows.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    print_of = F.shiftrightunsigned(F.xxhash64("text"), 64 - PRINT_BITS)
    prints = stored(
        rows.select("id", F.unhex(F.sha2("text", 256)).alias("sha"), print_of.alias("print")), "prints"
    )
    owners = prints.count() // owner_rows + 1
    shared = stored(shared_prints(prints, owners).distinct(), "shared_prints")
    suspects = rows.withColumn("print", print_of).join(shared, "print", "left_semi")
    groups = (
        suspects.groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    )
    return (
        prints.join(stored(groups, "equal_texts"), "sha", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .select(id_col, "keep_id", "group_size", "kept", "text_sha256")
    )

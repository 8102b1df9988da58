from __future__ import annotations

import random

from dimstream.llm.passages import without_repeats

SCHEMA = "doc_id long, text string, n_words string"


def expected(rows, window):
    """Visit all windows in order and remember which have been seen."""
    seen, out = set(), {}
    for doc_id, text, _ in sorted(r for r in rows if r[0] is not None):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_later_occurrences_go(spark):
    # Made-up texts: shared passages of all lengths, cut and joined at random, and constant words.
    rng = random.Random(9)
    passages = [[f"p{i}w{rng.randrange(40)}" for _ in range(rng.randrange(15, 60))] for i in range(12)]
    rows = [(0, None, "x"), (1, "", "x"), (2, "same " * 300, "x"), (3, "same " * 19, "x"), (4, "Same " * 20, "x")]
    for i in range(5, 200):
        words = [f"u{rng.randrange(5)}" for _ in range(rng.randrange(25))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            a = rng.randrange(10)
            words += passage[a : len(passage) - rng.randrange(10)] + [f"d{i}"] * rng.randrange(3)
        rows.append((i, " ".join(words), "x"))
    rows += [(300, " ".join(f"w{rng.randrange(3000)}" for _ in range(60_000)), "x"), (301, rows[-1][1], "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for window in (20, 8):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(docs, window).collect()}
        assert got == expected(rows, window)


def test_repeated_and_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, None), (1, text, None), (2, text + " end", None), (None, text, None)]
    got = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0

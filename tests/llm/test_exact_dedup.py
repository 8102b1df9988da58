from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dimstream.llm.exact_dedup import PRINT_BITS, exact_duplicates, rice_decode, rice_encode, shared_prints

SCHEMA = "doc_id long, text string, kept string, sha int"


@given(st.sets(st.integers(0, 2**20), min_size=1), st.integers(0, 12))
def test_golomb_code_round_trip(values, shift):
    values = np.array(sorted(values), dtype=np.int64)
    assert (rice_decode(*rice_encode(values, shift), len(values), shift) == values).all()


def test_shared_prints_within_and_between_tasks(spark):
    top = (1 << PRINT_BITS) - 1
    values = [0, 0, 5, 6, 7, 7, 7, top, top, top - 1, *range(1000, 1200), 1100]
    prints = spark.createDataFrame([(v,) for v in values], "print long").repartition(4)
    for owners in (1, 9):
        assert {r["print"] for r in shared_prints(prints, owners).collect()} == {0, 7, 1100, top}


def expected(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    norm = [(i, (t or "").translate(lower)) for i, t, *_ in rows]
    groups = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    return sorted(
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm
    )


def test_every_row_gets_its_group(spark):
    # Made-up texts: null and empty, letters that only A-Z folding joins, a long text, many copies.
    texts = [None, "", " ", "Abc", "aBC", "É", "é", "x" * 300_000, "X" * 300_000, *["copy"] * 50, *map(str, range(40))]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for owner_rows in (7, 1 << 16):
        got = exact_duplicates(docs, owner_rows=owner_rows)
        assert sorted(map(tuple, got.collect())) == expected(rows)


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(1, "a", None, 0), (1, "a", None, 0), (None, "a", None, 0), (None, "b", None, 0)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimstream.llm.mixing import mix_sources, mixed_documents, schedule, words_taken

SCHEMA = "doc_id long, text string, source string, size int, taken int"


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight, again and again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents: one large source, small ones, a null source, empty and null texts.
    rows = [(i, "w " * (i % 90), "big" if i % 3 else f"s{i % 7}", 1, 2) for i in range(900)]
    rows += [(2000, None, "s1", 1, 2), (2001, "", None, 1, 2), (2002, "one\ttwo", None, 1, 2), (2003, "a b", "Z", 1, 2)]
    rows += [(2004, "again " * 30, "é", 1, 2)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_get_their_targets(spark, docs):
    mix = mix_sources(docs, block_words=50)
    rows = words_taken(mix).join(docs.select(F.col("doc_id").alias("id"), "source").distinct(), "id").collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = sorted(map(tuple, words_taken(mix_sources(docs.repartition(7), block_words=50)).collect()))
    assert again == sorted(tuple(r)[:5] for r in rows)


def test_any_stretch_of_the_schedule_has_the_shares(spark):
    plan = spark.createDataFrame([(0, 50_000), (1, 30_000), (2, 20_000), (3, 0)], "source_no int, take long")
    slots = sorted(map(tuple, schedule(plan, 10).collect()))
    assert Counter(s for _, s, _ in slots) == {0: 5000, 1: 3000, 2: 2000}
    for source, share in ((0, 0.5), (1, 0.3), (2, 0.2)):
        own = [b for _, s, b in slots if s == source]
        assert own == list(range(len(own)))
        for at in range(0, 9000, 1000):
            assert abs(sum(s == source for _, s, _ in slots[at : at + 1000]) - 1000 * share) < 15


def test_mixed_documents_repeat_whole_texts(spark, docs):
    mix = mix_sources(docs, block_words=50)
    got = mixed_documents(docs, mix)
    assert got.columns == docs.columns
    times = Counter(r.doc_id for r in got.collect())
    assert times.pop(2004) == 4 and times[2003] == 2
    assert set(times.values()) == {1, 2}


def test_no_words(spark):
    for rows in ([], [(1, None, None, 0, 0), (2, " ", "a", 0, 0)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert [r.taken for r in words_taken(mix_sources(docs)).collect()] == [0] * len(rows)

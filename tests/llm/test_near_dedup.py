from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dimstream.llm import near_dedup
from dimstream.llm.components import components
from dimstream.llm.near_dedup import Rule, near_duplicates, shingle_sets, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def least_reachable(nodes, edges):
    near = {n: {n} for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        queue = [] if start in out else [start]
        while queue:
            at = queue.pop()
            if at not in out:
                out[at] = start
                queue += near[at]
    return out


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 400)
    edges = list(zip(names[:150], names[1:151])) + [(names[200], n) for n in names[201:260]]
    edges += [(rng.choice(names[260:]), rng.choice(names[260:])) for _ in range(90)]
    got = components(spark.createDataFrame([*edges, (None, 5)], "a long, b long").repartition(3)).collect()
    want = least_reachable({n for e in edges if e[0] != e[1] for n in e}, [e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def sets_by_hand(text, k):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_shingle_sets():
    texts = [None, "", "a", "A b", "a b c", "b c a b c a", "x " * 50]
    sets = shingle_sets(pa.array(texts), 3)
    assert [len(s) for s in sets] == [len(sets_by_hand(t, 3)) for t in texts]
    assert sets[4][0] in sets[5] and sets[2][0] != sets[3][0]
    assert all((np.diff(s.astype(object)) > 0).all() for s in sets)


@pytest.mark.parametrize("part_texts", [7, 500])
def test_links_match_brute_force(spark, monkeypatch, part_texts):
    # Made-up texts: copies of copies with a few words changed, so that links form chains.
    monkeypatch.setattr(near_dedup, "PART_TEXTS", part_texts)
    rng = random.Random(part_texts)
    rows, texts = [(0, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, "one two", "x"), (4, "One two", "x")], []
    for i in range(5, 230):
        words = list(rng.choice(texts)) if texts and rng.random() < 0.8 else [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(500)}"
        texts.append(words)
        rows.append((i, " ".join(words), "x"))
    rng.shuffle(rows)
    rule = Rule(words=3, percent=85)
    sets = {i: sets_by_hand(t, 3) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    want = least_reachable(sets, links)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), rule).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(2, "a b c d e f", None), (2, "a b c d e f", None), (3, "a b c d e f", None), (None, "a b c d e f", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_of_each_group_stays_also_where_ids_repeat(spark):
    one, two, three = ("one two three four five six", "red green blue grey pink black", "a b c d e f g")
    rows = [(1, one, "x"), (4, one, "x"), (5, one, "x"), (5, two, "x"), (6, three, "x"), (6, three, "y"), (None, two, "x")]
    rows += [(None, "alone in the whole wide world", "x"), (7, None, "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, again string")
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    got = [(r.doc_id, r.text) for r in got.collect()]
    assert sorted(t for _, t in got if t) == sorted([one, two, three, "alone in the whole wide world"])
    assert (1, one) in got and (6, three) in got and (7, None) in got and (8, "") in got and len(got) == 6
    plain = without_near_duplicates(docs.where("doc_id < 5 or doc_id > 6"))
    assert sorted(r.doc_id for r in plain.collect()) == [1, 7, 8]
    assert without_near_duplicates(docs.limit(0)).count() == 0

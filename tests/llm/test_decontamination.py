from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from dimstream.llm import decontamination as D

WORDS = st.lists(st.integers(0, 3), max_size=12)


def distances(pattern, text):
    """Edit distance of the pattern to the closest stretch ending at each place."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (p != t)))
        row = new
    return row


@given(WORDS.filter(bool), WORDS)
def test_bit_vectors_give_the_edit_distance(pattern, text):
    all_ends = distances(pattern, text)
    distance, end = D.best_match(pattern, text)
    assert distance == min(all_ends)
    assert all_ends.index(distance) == end


def plain(text):
    return [w.rstrip(".,;:!?'\")]}").lower() for w in (text or "").split()]


def test_finds_every_item_within_its_budget(spark):
    # Made-up documents: items edited a little, too much, cut off, repeated.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([4, 5, 9, 14, 30, 61])]
    items += [(6, None), (7, ""), (None, items[3][1]), (3, items[3][1])]
    docs = [(0, None, "x"), (1, "", "x"), (2, " ".join(rng.choices(vocabulary, k=80_000)), "x")]
    for i in range(150):
        words = (items[i % 6][1] or "").upper().split()
        for _ in range(rng.randrange(0, len(words) // 3 + 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
            words = words or ["w1"]
        before, after = (rng.choices(vocabulary, k=rng.randrange(20)) for _ in range(2))
        docs.append((10 + i // 2, " ".join(before + words) + ", " + " ".join(after), "x"))
    got = D.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    want = []
    for doc_id, text, _ in docs:
        own = plain(text)
        for item_id, item in items:
            pattern = plain(item)
            if len(pattern) >= D.MIN_WORDS and own:
                distance = min(distances(pattern, own))
                if distance <= D.edit_budget(len(pattern)):
                    want.append((doc_id, item_id, distance))
    rows = got.collect()
    assert sorted([(r.doc_id, r.item_id, r.distance) for r in rows], key=str) == sorted(want, key=str)
    texts = {}
    for doc_id, text, _ in docs:
        texts.setdefault(doc_id, []).append(plain(text))
    for r in rows:
        pattern = plain(dict(items)[r.item_id])
        spans = [distances(pattern, t[r.first_word : r.last_word + 1])[-1] for t in texts[r.doc_id]]
        assert r.distance in spans


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions: short ones must stand as they are, longer ones may be edited.
    chinese = "法国的首都是哪一座城市？请写出它的名字和人口。"
    items = [(1, "What is the capital?"), (2, chinese), (3, "Who was Napoleon?"), (4, "Yes, it is"), (5, "水的沸点是多少"), (6, "ประเทศไทยมีกี่จังหวัด")]
    docs = [
        (1, "So, what is the capital? Nobody knew."), (2, "问题：" + chinese + "答案是巴黎。"), (3, "who was  napoleon"),
        (4, "yes, it is so. What is this capital?"), (5, chinese.replace("一座", "个").replace("请", "")), (6, "请问水的沸点是多少？一百度"),
        (7, "水的熔点是多少"), (8, "ถามว่าประเทศไทยมีกี่จังหวัดครับ"), (9, "这座城市的人口很多，它的名字很长。"),
    ]
    got = D.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    found = {(r.doc_id, r.item_id): r.distance for r in got.collect()}
    assert found == {(1, 1): 0, (2, 2): 0, (3, 3): 0, (5, 2): 3, (6, 5): 0, (8, 6): 0}


def test_matched_documents_go(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "doc_id long, same_id string")
    matches = spark.createDataFrame([(1, 5), (1, 6), (None, 5)], "doc_id long, item_id long")
    assert [r.doc_id for r in D.without_matches(docs, matches).collect()] == [2]
    empty = spark.createDataFrame([], "item_id long, text string")
    docs = docs.withColumnRenamed("same_id", "text")
    assert D.benchmark_matches(docs, empty).count() == 0
    assert D.benchmark_matches(docs.limit(0), empty).count() == 0

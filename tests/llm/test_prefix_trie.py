from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from dimstream.llm import prefix_trie
from dimstream.llm.prefix_trie import ZFastTrie, fattest, prefix_nodes

COLUMNS = "conv_id long, turn int, role string, text string, hash int"


def expected(conversations: dict[int, tuple]) -> list[tuple]:
    """Every node from the conversations' turns, ``(role, text)``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    sums, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves = sum(sums[c][0] for c in children[node]) or 1
        saved = sum(sums[c][1] for c in children[node]) + (len(members[node]) - 1) * words
        sums[node] = leaves, saved
        ends = ",".join(str(c) for c in members[node] if conversations[c] == node)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=repr)


def made_up(n: int, most_turns: int) -> dict[int, tuple]:
    """Conversations of few different turns, many of them alike."""
    turns = [("user", "a b c"), ("user", ""), ("assistant", "a"), ("", "user")]
    made = {}
    for i in random.sample(range(3 * n), n):
        base = random.choice(list(made.values())) if made else ()
        own = tuple(random.choices(turns, weights=[9, 3, 1, 1], k=random.randint(0, most_turns)))
        made[i] = (base[: random.randint(0, len(base))] + own)[:most_turns]
    return made


@pytest.mark.parametrize("trie_turns", [5, 1 << 18])
def test_equals_brute_force(spark, monkeypatch, trie_turns):
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", trie_turns)
    random.seed(5)
    conversations = made_up(200, 12)
    rows = [(c, i, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_nodes(spark.createDataFrame(rows, COLUMNS), ids)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(conversations)


def test_long_conversations_in_one_trie():
    random.seed(6)
    conversations = made_up(150, 300)
    trie, seen = ZFastTrie(), defaultdict(list)
    for conv_id, turns in conversations.items():
        names = [bytes(16), *(hashlib.md5(repr(turns[: i + 1]).encode()).digest() for i in range(len(turns)))]
        trie.insert(conv_id, names, [0] * len(names))
        for name in names:
            seen[name].append(conv_id)
    assert {n[0]: (n[4], n[5]) for n in trie.nodes()} == {h: (len(c), min(c)) for h, c in seen.items()}


def test_fattest_depth():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda d: d & -d)


def test_odd_rows(spark):
    # Ties, a repeated row, null turns and a conversation without an id.
    rows = [(1, 1, "user", "b", 0), (1, 1, "user", "a", 1), (1, None, "user", "c", 2), (1, None, "user", "c", 2), (None, 0, "x", "y", 3)]
    got = prefix_nodes(spark.createDataFrame(rows, COLUMNS)).orderBy("depth").collect()
    turns = (("user", "c"), ("user", "c"), ("user", "a"), ("user", "b"))
    assert sorted((tuple(r) for r in got), key=repr) == expected({1: turns})
    assert prefix_nodes(spark.createDataFrame([], COLUMNS)).collect() == []

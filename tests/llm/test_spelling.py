from __future__ import annotations

import random
from collections import Counter

from dimstream.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(n: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= times * n[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def check(spark, counts: dict[str, int], least_letters: int = 1) -> None:
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    runs = rows.selectExpr("explode(array_repeat(word, times)) as word")
    got = spelling.spelling_variants(runs, least_letters=least_letters, least_count=2, times=3)
    known = {w: n for w, n in counts.items() if n >= 2 and len(w) >= least_letters}
    assert {tuple(r) for r in got.collect()} == expected(known, 3)
    assert got.count() == len(known)


def test_equals_brute_force(spark, monkeypatch):
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randint(1, 9))) for _ in range(700)} | {"a" * 300, "a" * 299 + "b", "a" * 301}
    counts = {w: random.choice([1, 2, 3, 8, 30, 90]) for w in sorted(words)}
    check(spark, counts)
    # Groups in several blocks, compared in small tiles.
    monkeypatch.setattr(spelling, "BLOCK", 3)
    monkeypatch.setattr(spelling, "TILE_CELLS", 40)
    check(spark, counts, least_letters=4)


def test_forms_lead_to_the_most_frequent_spelling(spark):
    # Made-up misspellings, each a letter further from the right word.
    check(spark, {"necessary": 100, "neccessary": 20, "neccesssary": 5, "unrelated": 4, "rare": 1})


def test_letter_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN don't x1Y"), (2, None), (None, ""), (3, "×÷")], "doc_id int, text string")
    got = Counter((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect())
    assert got == Counter([(1, "Élan"), (1, "Élan"), (1, "don"), (1, "t"), (1, "x"), (1, "y"), (3, "×÷")])


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []

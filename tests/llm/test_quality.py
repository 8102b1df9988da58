from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dimstream.llm import quality
from dimstream.llm.quality import STATISTICS, fit_quality, good_documents, isotonic, score_quality, statistics_of


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=30))
def test_isotonic_is_monotone_and_keeps_the_mean(rows):
    values, weights = (np.array(c, dtype=float) for c in zip(*rows))
    out = isotonic(values, weights)
    assert (np.diff(out) >= -1e-12).all()
    assert np.isclose((out * weights).sum(), (values * weights).sum())


def test_statistics_by_hand():
    texts = ["Ab 9!\n", None, "x x x y", "", "z" * 100]
    rows = [dict(zip(STATISTICS, r)) for r in statistics_of(pa.array(texts, pa.string()))]
    assert np.isclose(rows[0]["upper"], 1 / 6) and np.isclose(rows[0]["line"], 1 / 6)
    assert np.isclose(rows[0]["sign_ends"], 1 / 2) and np.isclose(rows[0]["word_length"], 2)
    assert set(rows[1].values()) == set(rows[3].values()) == {0}
    assert np.isclose(rows[2]["repeats"], 2 / 4)
    assert rows[4]["long_words"] == 1


def test_a_text_is_measured_alike_whatever_stands_before_it():
    # Made-up junk within prose, after texts of different lengths.
    text = "word " * 70 + "#! " * 60 + "word " * 33
    alone = statistics_of(pa.array([text]))[0]
    for n in (1, 7, 49, 120):
        assert (statistics_of(pa.array(["x y " * n, None, text]))[2] == alone).all()
    assert dict(zip(STATISTICS, alone))["worst_signs"] == 1


def test_learns_from_rows_that_are_not_held_out(spark):
    # Made-up texts: plain prose is good, shouting and repeated words are bad.
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 80))]
        good = rng.random() < 0.7
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else words[:1] * len(words)
        docs.append((i, " ".join(words), "clash"))
        held = zlib.crc32(str(i).encode()) % 5 == 0
        labels.append((i, int(good != held), i))  # held-out labels are wrong on purpose
    docs += [(1000, None, ""), (1001, "", ""), (None, "text", ""), (1002, "word " * 50_000, "")]
    got = score_quality(
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    assert len(got) == len(docs)
    score = {r.doc_id: r.score for r in got}
    assert all(0 <= s <= 1 for s in score.values()) and np.isclose(score[1000], score[1001])
    assert all(r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held if r.doc_id < 600} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    right = [r.predicted != labels[r.doc_id][1] for r in held if r.doc_id < 600]
    assert sum(right) / len(right) > 0.95


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    for rows, want in (([], 0.5), ([(i, 1) for i in range(1, 4)], 1.0), ([(1, None)], 0.5)):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert {r.score for r in score_quality(docs, labels).collect()} == {want}
    assert score_quality(docs.limit(0), labels).count() == 0
    assert fit_quality(spark.createDataFrame([], "stats array<float>, label int")).score(np.zeros((1, len(STATISTICS)))) == 0.5


def test_good_documents_are_those_predicted(spark):
    texts = [None, "", *["plain words here"] * 20, *["BAD!! BAD!! BAD!!"] * 20]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, stats string")
    labels = spark.createDataFrame([(i, int(i < 22)) for i in range(2, 42)], "doc_id long, quality int")
    good = {r.doc_id for r in score_quality(docs, labels).collect() if r.predicted}
    got = good_documents(docs, labels)
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == good and set(range(2, 22)) <= good and not good & set(range(22, 42))
    assert good_documents(docs.limit(0), labels).count() == 0


def test_good_documents_shuffle_no_texts_with_many_labels(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "plain words" if i % 2 else "BAD!! BAD!!") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)], "doc_id int, quality int")
    plans, rows, stored = [], [], quality.stored

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        rows.append(stored(df, name))
        return rows[-1]

    monkeypatch.setattr(quality, "stored", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with labels too many to send to every task
    try:
        assert {r.doc_id for r in good_documents(docs, labels).collect()} == set(range(1, 60, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    learnt_from = {i for i in range(0, 60, 3) if zlib.crc32(str(i).encode()) % 5}
    assert {r.id for r in rows[0].collect()} >= learnt_from

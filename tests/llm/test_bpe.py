from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimstream.llm import bpe
from dimstream.llm.jobs import TOKENIZER_FILE, document_tokens
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ours():
    with open(PATH, encoding="utf-8") as file:
        return bpe.WordBpe(file.read())


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(PATH)


def assert_same(ours, theirs, texts):
    for text, expected, tokens in zip(texts, theirs.encode_batch(texts, add_special_tokens=False), ours.encode(texts)):
        assert np.frombuffer(tokens, "<u4").tolist() == expected.ids, text[:80]
        assert ours.decode(tokens) == theirs.decode(expected.ids, skip_special_tokens=False)


def test_same_tokens_as_the_tokenizers_library(ours, theirs):
    # Made-up texts: endings after apostrophes, special tokens, other scripts.
    odd = [
        "", " ", "'", "it's 's''s!'s 'S 'RE'll'd'm't've 're'''re", "ΑΣ ΟΔΟΣ", "İstanbul", "é ́x",
        "<|endoftext|><|startoftext|>x <|endoftext|", "1234567½Ⅷ²", "中文字符 ไทย🙂👩‍👩‍👧", "a" * 5000, "\x00\x1c\x85​﻿",
    ]
    random.seed(1)
    odd += ["".join(random.choices("'strevlmd aA1½!́éΣσ中\n-<|>", k=random.randint(0, 40))) for _ in range(5000)]
    assert_same(ours, theirs, odd)


def test_long_texts_are_encoded_in_pieces(ours, theirs, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_CHARS", 50)
    words = "It's a Long-ish text <|endoftext|> with 12 words, and\nmore… "
    assert_same(ours, theirs, [words * 20, "", "x" * 200 + " y", words])


def test_merges_one_by_one_where_a_later_pair_ranks_lower():
    # Made-up table: "ab" + "a" has a lower rank than the pair that makes "ab".
    letters = [c + end for c in bpe._byte_letters() for end in ("", bpe.WORD_END)]
    merges = [["ab", "a"], ["a", "b"], ["ab", "ab</w>"], ["a", "b</w>"]]
    vocabulary = {t: i for i, t in enumerate([*letters, *("".join(m) for m in merges)])}
    with open(PATH, encoding="utf-8") as file:
        content = json.load(file)
    content["model"] |= {"vocab": vocabulary, "merges": merges}
    content["added_tokens"] = []
    text = json.dumps(content)
    table = bpe.WordBpe(text)
    assert not table.all_at_once
    assert_same(table, Tokenizer.from_str(text), ["abab", "ababab", "aababb ba abaabab"])


def test_columns(spark):
    codec = bpe.TextCodec(spark, PATH)
    docs = spark.createDataFrame([(1, "Hello, world"), (2, None), (3, "")], "id int, tokens string")
    rows = docs.select("id", codec.encode(docs.tokens).alias("t")).orderBy("id")
    got = rows.select("t", codec.decode(rows.t).alias("text"), bpe.token_count(rows.t).alias("n")).collect()
    assert [(r.text, r.n) for r in got] == [("hello</w> ,</w> world</w>", 3), ("", 0), ("", 0)]
    assert docs.limit(0).select(codec.encode(docs.tokens)).count() == 0


def test_job_covers_every_document(spark):
    root = data_dir("odd")
    got = document_tokens(spark, root)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert got.count() == spark.read.parquet(f"{root}/documents.parquet").count()

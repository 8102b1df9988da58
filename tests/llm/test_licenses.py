from __future__ import annotations

import re
from collections import Counter

from dimstream.llm.licenses import LICENSE_NOTICES, MIN_DICE, all_notices, license_notices, notice_stretches


def pairs(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return Counter(zip(words, words[1:]))


def expected(docs):
    out = set()
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        units = list(enumerate(lines, 1)) + ([(0, text)] if len(lines) > 1 else [])
        for no, unit in units:
            own, best = pairs(unit), []
            for name, notice in LICENSE_NOTICES:
                template = pairs(notice)
                if own:
                    best.append((-2 * (own & template).total() / (own.total() + template.total()), name))
            if best and -min(best)[0] >= MIN_DICE:
                out.add((doc_id, no, min(best)[1], round(-min(best)[0], 9)))
    return out


def test_notices_match_brute_force(spark):
    mit = next(t for n, t in LICENSE_NOTICES if len(t) > 300)
    texts = [
        None,
        "",
        "\n\n",
        "MIT",
        "some prose\nReleased under the MIT License.\nmore",
        "RELEASED under -- the mit license",
        "Released under the MIT License, released under the MIT License.",
        "Licensed under CC BY-SA 4.0.",
        mit.replace(" ", "\n"),
        mit.replace("free of charge, ", "")[:-40],
        "Licensed under the Apache License, Version 2.0.\n" * 3,
        "long " * 50_000,
    ]
    docs = [(i, t, "clash") for i, t in enumerate(texts + texts[4:5])] + [(4, texts[4], "clash")]
    templates = spark.createDataFrame([*LICENSE_NOTICES, ("none", "word"), ("null", None)], "license string, text string")
    got = license_notices(spark.createDataFrame(docs, "doc_id long, text string, license string"), templates).collect()
    assert {(r.doc_id, r.line_no, r.license, round(r.dice, 9)) for r in got} == expected(docs)
    assert len(got) == len(expected(docs))
    assert {r.notice for r in got if r.doc_id == 4} == {"Released under the MIT License."}


def test_no_documents(spark):
    templates = spark.createDataFrame(list(LICENSE_NOTICES), "license string, text string")
    assert license_notices(spark.createDataFrame([], "doc_id long, text string"), templates).count() == 0


def best_stretch(text, notice):
    """The highest coefficient of any stretch of words, by trying them all."""
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    template, best = pairs(notice), 0
    size = template.total()
    for a in range(len(words)):
        left, common = dict(template), 0
        for n, pair in enumerate(zip(words[a:], words[a + 1 : a + 2 * size]), 1):
            if left.get(pair):
                left[pair] -= 1
                common += 1
                best = max(best, 2 * common / (n + size))
    return best


def test_wrapped_notices_and_notices_in_prose(spark):
    # Made-up documents around real notices.
    notices = [t for _, t in LICENSE_NOTICES]
    prose = " ".join(f"w{i % 37}" for i in range(40))
    docs = []
    for i, notice in enumerate(notices):
        words = notice.split()
        edited = [w for j, w in enumerate(words) if j % 9 != 5]
        for own in (words, edited, words[: len(words) // 2]):
            wrapped = "\n".join(" ".join(own[j : j + 4]) for j in range(0, len(own), 4))
            docs += [(len(docs), f"{prose}\n{wrapped}\n{prose}"), (len(docs) + 1, f"{prose} {' '.join(own)} {prose}")]
    docs += [(len(docs), "under the license " * 30), (None, f"{prose} {notices[0]} {notices[3]}\n{prose}")]
    templates = spark.createDataFrame(list(LICENSE_NOTICES), "license string, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    best = {}
    for r in notice_stretches(table, templates).collect():
        best[r.doc_id] = max(best.get(r.doc_id, 0), round(r.dice, 9))
    want = {i: round(max(best_stretch(text, n) for n in notices), 9) for i, text in docs}
    assert best == {i: d for i, d in want.items() if d >= MIN_DICE}
    rows = [r for r in all_notices(table, templates).collect() if r.doc_id is None]
    assert {(r.line_no, r.license, r.dice) for r in rows} == {(1, "MIT", 1.0), (1, "Apache-2.0", 1.0)}


def test_stretches_keep_their_lines_and_text(spark):
    text = "Some prose.\n\n# Released under\n# the MIT License.\nMore prose follows here, and more of it."
    table = spark.createDataFrame([(1, text), (1, text), (2, "Released under the MIT License.")], "doc_id long, text string")
    templates = spark.createDataFrame(list(LICENSE_NOTICES), "license string, text string")
    got = {tuple(r) for r in all_notices(table, templates).collect()}
    assert got == {
        (1, 3, "MIT", 1.0, "Released under\n# the MIT License."),
        (2, 1, "MIT", 1.0, "Released under the MIT License."),
    }


def test_common_licences_have_templates(spark):
    texts = {
        "all-rights-reserved": "(c) Example Press. All rights reserved.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby"
        " granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "MPL-2.0": "Mozilla Public License Version 2.0\n====\n1. Definitions",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n\n Copyright (C) 1991, 1999",
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989, 1991",
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007",
        "CC-BY-SA-4.0": "The text is licensed under CC BY-SA 4.0, the pictures are not.",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose",
    }
    texts["BSD-3-Clause"] = next(t for n, t in LICENSE_NOTICES if n == "BSD-3-Clause" and len(t) > 300).replace(". ", ".\n")
    templates = spark.createDataFrame(list(LICENSE_NOTICES), "license string, text string")
    got = all_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), templates).collect()
    assert {(r.doc_id, r.license) for r in got} == {(name, name) for name in texts}

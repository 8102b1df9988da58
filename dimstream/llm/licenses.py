"""Licence notices in texts, by the Dice coefficient of word pairs.

Each line of a text, and the text as a whole, is normalised to lower-case
words and compared with the licence templates.  Two bags of word pairs reach
a Dice coefficient only if their sizes are close, so a unit of text meets only
the templates whose size admits a match; most units meet none.

Notices that are wrapped over lines, or stand within a line of prose, are
found as stretches of words.  A stretch that reaches the coefficient lacks few
pairs of its template, so it holds one of the template's longest pairs; only
texts with such a pair are looked at closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstream.llm.storage import stored

#: Licence notices, as (licence, text).  The full text of a long licence is
#: recognised by its title and by the notice that it recommends.
LICENSE_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of the License,"
        " or (at your option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation; either version 2 of the"
        " License, or (at your option) any later version.",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version.",
    ),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of"
        " the License, or (at your option) any later version.",
    ),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Affero General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of"
        " the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met: 1. Redistributions of source code must retain the"
        " above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in"
        " binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met: 1. Redistributions of source code must retain the"
        " above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in"
        " binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither"
        " the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
    ),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted, provided that the above copyright notice and this permission notice appear in all"
        " copies.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring"
        " rights to this work.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

#: Two units match from this Dice coefficient on.
MIN_DICE = 0.8


def _text_words(text: Column) -> Column:
    """The runs of letters and digits, in lower case, perhaps with empty ones
    at the ends."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def normal_words(text: Column) -> Column:
    """The runs of letters and digits, in lower case."""
    return F.filter(_text_words(text), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Each word with the next one, as an array of strings."""
    n = F.size(words)
    starts = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))


def _in_common(a: Column, b: Column) -> Column:
    """Size of the intersection of two bags."""

    def count(bag: Column, x: Column) -> Column:
        return F.size(F.filter(bag, lambda y: y == x))

    shared = F.array_intersect(a, b)
    return F.aggregate(shared, F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))


def _with_rare_pairs(templates: DataFrame, min_dice: float) -> DataFrame:
    """Each template's word pairs, with how many of them a match has at
    ``least``, how many pairs it can ``reach`` over, and ``rare`` ones, of which
    every match has one."""
    widest = (2 - min_dice) / min_dice  # ratio of sizes that still reaches min_dice
    pairs = word_pairs(normal_words(F.col("text")))
    wanted = templates.select("license", pairs.alias("template")).distinct().where("size(template) > 0")
    n = F.size("template")
    wanted = wanted.withColumns(
        {"least": F.ceil(n / widest - 1e-9).cast("int"), "reach": F.floor(n * widest + 1e-9).cast("int")}
    )
    # A match has at least ``least`` of the n pairs, so one of any n - least + 1.
    by_length = F.array_sort(F.transform("template", lambda p: F.struct((-F.length(p)).alias("short"), p.alias("pair"))))
    rare = F.slice(by_length, F.lit(1), n - F.col("least") + 1)
    return wanted.withColumn("rare", F.array_distinct(rare["pair"]))


def _may_match(words: Column, wanted: DataFrame) -> Column:
    """Whether lower-case words can hold a match: some rare pair's longer word
    is among them.  Other texts go before any pair is made."""
    rare = wanted.select(F.explode("rare").alias("pair")).distinct().collect()
    telling = sorted({max(r.pair.split(" "), key=len) for r in rare})
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in telling]).cast("array<string>"))


def license_notices(
    docs: DataFrame,
    templates: DataFrame,
    min_dice: float = MIN_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The units of text that match a template: ``id_col``, ``line_no`` (from
    1; 0 is the whole text, looked at if it has several lines), ``license``,
    ``dice`` and ``notice``, the unit as it stands.

    ``templates`` has columns ``license`` and ``text``.  A unit has one row,
    for its most similar template; of equals, the first licence in order.
    Templates and units of fewer than two words, null and empty texts match
    nothing.  Repeated rows count once; other columns are not read.
    """
    # Stored, its size is known before the join, so that Spark can broadcast it
    # from the start instead of shuffling all texts first.
    wanted = stored(
        _with_rare_pairs(templates, min_dice).withColumn("pairs", F.explode(F.sequence("least", "reach"))), "license_templates"
    )

    lines = F.split(F.col(text_col), "\n")
    units = F.transform(lines, lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("notice")))
    whole = F.array(F.struct(F.lit(0).alias("line_no"), F.col(text_col).alias("notice")))
    units = F.when(F.size(lines) > 1, F.concat(whole, units)).otherwise(units)
    met = (
        docs.where(F.length(text_col) > 0)
        .where(_may_match(_text_words(F.col(text_col)), wanted))
        .select(F.col(id_col).alias("id"), F.explode(units).alias("unit"))
        .select("id", "unit.*", normal_words(F.col("unit.notice")).alias("words"))
        .where(_may_match(F.col("words"), wanted))
        .withColumn("pairs", F.size("words") - 1)
        .join(wanted, "pairs")
        .withColumn("own", word_pairs(F.col("words")))
        .withColumn("dice", 2 * _in_common(F.col("own"), F.col("template")) / (F.size("own") + F.size("template")))
        .where(F.col("dice") >= min_dice)
    )
    best = F.min(F.struct((-F.col("dice")).alias("unlike"), "license")).alias("best")
    return met.groupBy("id", "line_no", "notice").agg(best).select(
        F.col("id").alias(id_col), "line_no", "best.license", (-F.col("best.unlike")).alias("dice"), "notice"
    )


def notice_stretches(
    docs: DataFrame,
    templates: DataFrame,
    min_dice: float = MIN_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The stretches of consecutive words that match a template, wherever
    lines break: ``id_col``, ``line_no`` and ``last_line`` (where the stretch
    begins and ends, from 1), ``license``, ``dice`` and ``notice``.

    Of stretches that overlap the most similar one counts, then the longest.
    ``templates`` is as for ``license_notices``; its word pairs become part of
    the query, so it should be a list of notices, not a corpus.
    """
    wanted = _with_rare_pairs(templates, min_dice)
    wanted = stored(wanted.withColumn("pair", F.explode("rare")), "license_stretches")
    known = [r.pair for r in wanted.select(F.explode("template").alias("pair")).distinct().collect()]

    def pair_at(i: Column) -> Column:
        return F.lower(F.concat_ws(" ", F.get("words", i), F.get("words", i + 1)))

    words = F.filter(F.split(F.col(text_col), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: pair_at(i).isin(known))
    hits = F.transform(places, lambda i: F.struct(i.alias("at"), pair_at(i).alias("pair")))
    first_rare = F.get(F.filter("hits.pair", lambda p: F.array_contains("rare", p)), 0)
    near = (
        docs.where(F.length(text_col) > 0)
        .where(_may_match(_text_words(F.col(text_col)), wanted))
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), words.alias("words"))
        .select("id", "text", hits.alias("hits"))
        .select("id", "text", "hits", F.explode_outer(F.array_distinct("hits.pair")).alias("pair"))
        .join(wanted, "pair")
        .where(first_rare == F.col("pair"))  # a text meets a template once
        .withColumn("own", F.filter("hits", lambda h: F.array_contains("template", h["pair"])))
        .withColumn("own", F.transform("own", _with_last_equal))
        .withColumn("found", F.filter(F.transform("own", _best_stretch), lambda s: s["dice"] >= min_dice))
    )
    some = F.size("found") > 0
    pieces = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    line_of_word = F.flatten(
        F.transform(
            F.split("text", "\n"),
            lambda line, i: F.array_repeat(i + 1, F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))),
        )
    )
    first, last = F.col("stretch.first"), F.col("stretch.last") + 1  # the last pair's second word
    # Unlike explode, explode_outer lets no filter go below it that would find the stretches twice.
    found = (
        near.withColumns({"pieces": F.when(some, pieces), "lines": F.when(some, line_of_word)})
        .select("id", F.xxhash64("text").alias("text"), "license", "pieces", "lines", F.explode_outer("found").alias("stretch"))
        .where("stretch is not null")
        .select(
            "id",
            "text",
            F.struct(
                (-F.col("stretch.dice")).alias("unlike"),
                (first - last).alias("short"),
                first.alias("first"),
                last.alias("last"),
                "license",
                F.get("lines", first).alias("line_no"),
                F.get("lines", last).alias("last_line"),
                F.regexp_replace(F.array_join(F.slice("pieces", first + 1, last - first + 1), ""), r"\s+$", "").alias("notice"),
            ).alias("stretch"),
        )
    )
    # Stretches are chosen within each chain of overlapping ones.
    in_order = Window.partitionBy("id", "text").orderBy("stretch.first", "stretch.last")
    before = F.max("stretch.last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("stretch.first") > before, F.lit(True)).cast("int")
    chains = found.withColumn("apart", apart).withColumn("chain", F.sum("apart").over(in_order))
    chosen = chains.groupBy("id", "text", "chain").agg(F.array_sort(F.collect_list("stretch")).alias("all"))
    return chosen.select("id", "text", F.explode(F.aggregate("all", F.slice("all", 1, 0), _unless_overlapped)).alias("s")).select(
        F.col("id").alias(id_col), "s.line_no", "s.last_line", "s.license", (-F.col("s.unlike")).alias("dice"), "s.notice"
    )


def _with_last_equal(hit: Column, i: Column) -> Column:
    """A hit's place, and where the earlier hit is that uses up the template's
    pairs of its kind: a stretch with both in it has one too many."""
    reach = F.col("reach")
    earlier = F.slice("own", F.greatest(i - reach, F.lit(0)) + 1, F.least(i, reach))
    equal = F.filter(earlier, lambda h: h["pair"] == hit["pair"])
    held = F.size(F.filter("template", lambda p: p == hit["pair"]))
    return F.struct(hit["at"].alias("at"), F.coalesce(F.get(equal, F.size(equal) - held)["at"], F.lit(-1)).alias("full"))


def _best_stretch(start: Column, i: Column) -> Column:
    """The stretch from a hit on that is most similar to the template; null if
    too few hits are within reach."""
    end = start["at"] + F.col("reach")

    def longer(best: Column, hit: Column) -> Column:
        common = best["common"] + ((hit["at"] < end) & (hit["full"] < start["at"])).cast("int")
        dice = 2.0 * common / (F.size("template") + hit["at"] - start["at"] + 1)
        better = (hit["at"] < end) & (dice > best["dice"])
        return F.struct(
            common.alias("common"),
            F.when(better, dice).otherwise(best["dice"]).alias("dice"),
            start["at"].alias("first"),
            F.when(better, hit["at"]).otherwise(best["last"]).alias("last"),
        )

    none = F.struct(
        F.lit(0).alias("common"), F.lit(0.0).alias("dice"), start["at"].alias("first"), start["at"].alias("last")
    )
    enough = F.get("own", i + F.col("least") - 1)["at"] < end
    return F.when(enough, F.aggregate(F.slice("own", i + 1, F.col("reach")), none, longer))


def _unless_overlapped(kept: Column, stretch: Column) -> Column:
    overlaps = F.exists(kept, lambda k: (k["first"] <= stretch["last"]) & (stretch["first"] <= k["last"]))
    return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(stretch)))


def all_notices(
    docs: DataFrame,
    templates: DataFrame,
    min_dice: float = MIN_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """What ``license_notices`` finds, and the stretches of text that match a
    template elsewhere, with the line in which they begin.

    A stretch is left out if a line that it touches, or the whole text, is
    listed for the same licence.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("key")
    texts = docs.select(key, F.col(text_col).alias("text"))
    units = stored(license_notices(texts, templates, min_dice, "key", "text"), "license_units")
    stretches = notice_stretches(texts, templates, min_dice, "key", "text").alias("s")
    listed = units.select("key", "license", "line_no").alias("u")
    same = (F.col("s.key") == F.col("u.key")) & (F.col("s.license") == F.col("u.license"))
    touched = (F.col("u.line_no") == 0) | F.col("u.line_no").between(F.col("s.line_no"), F.col("s.last_line"))
    others = stretches.join(listed, same & touched, "left_anti").drop("last_line")
    found = units.unionByName(others)
    return found.select(F.col("key.id").alias(id_col), "line_no", "license", "dice", "notice").distinct()

from __future__ import annotations

from pyspark.sql import functions as F

from dimstream.llm.bloom import bloom_filter, possible


def test_keeps_all_entries_and_few_others(spark):
    entries = spark.range(0, 40_000, 4)
    kept = {r.id for r in possible(spark.range(40_000), entries, "id").collect()}
    assert kept >= set(range(0, 40_000, 4))
    assert len(kept) < 10_000 + 30_000 * 0.05
    assert possible(spark.range(5), entries.limit(0), "id").count() == 0


def test_filter_has_one_bit_a_word_for_each_entry(spark):
    words = bloom_filter(spark.range(80).select(F.col("id").cast("string").alias("e")), "e", 10).first().words
    assert len(words) == 40
    assert 0 < sum(bin(w & (2**64 - 1)).count("1") for w in words) <= 320

from __future__ import annotations

from collections import defaultdict

from dimstream.llm.sharding import sharded, write_shards

SCHEMA = "doc_id long, text string, shard string"


def stored_table(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(path))
    return spark.read.parquet(str(path))


def check(rows, max_bytes):
    """Shards fit, hold what they say, and have prefixes that exclude each other."""
    size, prefixes, count = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        size[r.shard] += len((r.text or "").encode())
        count[r.shard] += 1
        prefixes[r.shard] = r.shard_prefix
        assert r.shard_bytes is not None
    assert all(size[r.shard] == r.shard_bytes for r in rows)
    assert all(size[s] <= max_bytes or count[s] == 1 for s in size)
    bits = sorted(prefixes.values())
    assert len(set(bits)) == len(bits)
    assert not any(b.startswith(a) for a, b in zip(bits, bits[1:]))
    return prefixes


def test_only_overfull_buckets_are_split(spark, tmp_path):
    rows = [(i, "é" * (i % 40), "clash") for i in range(3000)] + [(5000, "x" * 9000, None), (None, None, None)]
    table = stored_table(spark, tmp_path / "t", rows)
    got = sharded(table, 4000)
    assert got.columns == ["doc_id", "text", "shard", "shard_prefix", "shard_bytes"]
    found = got.collect()
    assert sorted((r.doc_id, r.text) for r in found if r.doc_id is not None) == sorted((a, b) for a, b, _ in rows[:-1])
    prefixes = check(found, 4000)
    assert len({len(p) for p in prefixes.values()}) > 1
    assert [tuple(r) for r in sharded(table, 4000).collect()] == [tuple(r) for r in found]
    write_shards(got, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_one_key_larger_than_a_shard_is_split(spark, tmp_path):
    rows = [(7, "same text", None)] * 1000 + [(i, "t", None) for i in range(100)]
    check(sharded(stored_table(spark, tmp_path / "t", rows), 500).collect(), 500)


def test_small_and_empty_tables(spark, tmp_path):
    (row,) = sharded(stored_table(spark, tmp_path / "a", [(1, "abc", None)]), 100).collect()
    assert (row.shard, row.shard_prefix, row.shard_bytes) == (0, "", 3)
    assert sharded(stored_table(spark, tmp_path / "b", []), 100).count() == 0

from __future__ import annotations

import corpus_pipeline
from dimstream.sources.tables import read_table
from tests.conftest import data_dir


def test_each_stage_takes_effect(spark, tmp_path):
    root = data_dir("sf0.001")
    docs = read_table(spark, root, "documents")
    columns, ids = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns[: len(columns)] == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert ids[0] > ids[1] > ids[2] and ids[4] == ids[5]
    assert len(ids[3]) > 100
    assert docs.columns == [*columns, "shard", "shard_prefix", "shard_bytes"]


def test_odd_documents_pass_through(spark):
    # Made-up rows: nulls, repeated rows and an extra column.
    rows = [(None, None, None, None, None, 1), (1, "a b", "en", None, 3, 2), (1, "a b", "en", None, 3, 2), (2, "", None, "s", 0, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard int")
    docs = docs.withColumns({name: docs.n_chars for name in ("bucket", "same_id", "again", "id", "found")})
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, table, data_dir("sf0.001"))
            assert set(docs.columns) <= set(got.columns), name
            assert got.count() <= 2 * table.count()

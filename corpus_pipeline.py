"""From raw documents to the shards of a training corpus, in five stages.

Texts of low quality go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, sources are mixed to target weights,
and the result is cut into shards.  Each stage is written before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstream.llm.decontamination import benchmark_matches, without_matches
from dimstream.llm.jobs import SHARD_BYTES
from dimstream.llm.mixing import mix_sources, mixed_documents
from dimstream.llm.near_dedup import without_near_duplicates
from dimstream.llm.quality import good_documents
from dimstream.llm.sharding import sharded
from dimstream.llm.storage import stored
from dimstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold items of the benchmark."""
    return without_matches(docs, benchmark_matches(docs, read_table(spark, root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it."""
    return mixed_documents(docs, mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard."""
    return sharded(docs, SHARD_BYTES)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)

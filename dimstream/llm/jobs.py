"""The corpus operations applied to the tables of a folder.

Each job takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstream.llm import licenses, mixing, url_filter
from dimstream.llm.bpe import TextCodec, token_count
from dimstream.llm.decontamination import benchmark_matches
from dimstream.llm.exact_dedup import exact_duplicates
from dimstream.llm.near_dedup import Rule, near_duplicates
from dimstream.llm.passages import without_repeats
from dimstream.llm.quality import score_quality
from dimstream.llm.sharding import sharded
from dimstream.sources.tables import read_table

#: Bytes of text in a shard.
SHARD_BYTES = 64 << 20
#: The tokenizer file of ``document_tokens``.
TOKENIZER_FILE = "word_bpe_49k.json"


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with the shard's prefix and size."""
    shards = sharded(read_table(spark, root, "documents"), SHARD_BYTES)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return shards.select("doc_id", n_bytes.alias("n_bytes"), "shard", "shard_prefix", "shard_bytes")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(list(url_filter.CRAWL_RULES), "entry string, verdict string")
    blocked = spark.createDataFrame([(site,) for site in url_filter.BLOCKED_SITES], "entry string")
    judged = url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules, blocked)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes of every document."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixing.words_taken(mix).withColumnRenamed("id", "doc_id")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and how many there are."""
    return exact_duplicates(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in all documents."""
    notices = spark.createDataFrame(list(licenses.LICENSE_NOTICES), "license string, text string")
    return licenses.all_notices(read_table(spark, root, "documents"), notices)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold items of the benchmark, and which."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of three words."""
    return near_duplicates(read_table(spark, root, "documents"), Rule(words=3, percent=85))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest
    of those that stay."""
    kept = without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable ``TOKENIZER_DIR`` names."""
    codec = TextCodec(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoded = read_table(spark, root, "documents").select("doc_id", codec.encode(F.col("text")).alias("tokens"))
    decoded = encoded.withColumn("decoded", codec.decode(F.col("tokens")))
    return decoded.select(
        "doc_id", token_count(F.col("tokens")).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

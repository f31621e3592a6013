"""Jobs over the stored corpus tables: (spark, folder of tables) -> one row per document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bin_packing, html_crf, jaccard_join, kd_sharding, knn_join, lexical_search, line_dedup,
                            mixing, packing, quality, repeated_passages, repeated_strings)
from ledgerlens.llm.labelled_pages import labelled_pages
from ledgerlens.sources.tables import load

SHARDS = 40
# Large sources and languages give way to small ones; topics keep their shares.
MIX_POWERS = {"source": 0.7, "lang": 0.7, "topic": 1.0}


def vocabulary_path() -> str:
    """The byte-level vocabulary that sequences are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard out of 40 of near-equal bytes."""
    placed = kd_sharding.kd_shards(load(spark, base, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return html_crf.extract(load(spark, base, "pages"), html_crf.train(labelled_pages()))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(load(spark, base, "documents"), vocabulary_path())


def drop_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """What each document keeps after shared long lines are dropped."""
    kept = line_dedup.drop_common_lines(load(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What each document keeps after passages of 20 words that stand earlier are removed."""
    kept = repeated_passages.drop_repeated_passages(load(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality.judge(load(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's calibrated probability, whether it is sampled, and its copies in a mix of full size."""
    return mixing.mix(load(spark, base, "documents"), MIX_POWERS)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near copies."""
    return jaccard_join.similar_documents(load(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return knn_join.top_k(load(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def drop_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What each document keeps after strings of 400 bytes that occur elsewhere are removed."""
    kept = repeated_strings.drop_repeated_strings(load(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rank_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(load(spark, base, "documents"), load(spark, base, "benchmark"))


def pack_whole_documents(spark: SparkSession, base: str) -> DataFrame:
    """Whole documents in as few sequences of 4096 tokens as can be found."""
    return bin_packing.pack(load(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""The operators over whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm import (extraction, language_model, mixture, near_duplicates, neighbours, pieces, quality, repeats, shards,
                            warc, winnowing)
from rewardlens.llm.hashing import fold
from rewardlens.llm.storage import shared_folder

GOOD = 0.7         # quality score from which a document counts as good


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return pieces.encode_documents(_table(spark, folder, "documents"), pieces.load_model())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a quarter of the ids held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = quality.train(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), quality.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and the next document."""
    return winnowing.compare_with_edited(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and where they were."""
    return repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, with a seventh of the ids held out of training."""
    return language_model.score_documents(_table(spark, folder, "documents"), fold(F.col("doc_id"), 7) == 2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and digest the captures."""
    archive = shared_folder(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.capture_digests(warc.assemble_captures(warc.read_records(spark, archive)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that sources get their target shares, in random order."""
    return mixture.mix_sources(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes; equal texts stay together where they can.

    ``grown_shard``, the shard after one more is added, is null: these shards follow sizes, not keys.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                     F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = shards.shard_records(docs, 8, F.col("size"), F.col("text_hash"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""A training corpus from raw documents, stage by stage.

Good documents are kept, near duplicates thinned to one per group, repeated passages
cut, sources mixed, and the rest encoded.  Each stage's result is written as Parquet
and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm import mixture, near_duplicates, pieces, quality, repeats
from rewardlens.llm.queries import GOOD
from rewardlens.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, scores as good."""
    weights = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), weights) >= GOOD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each near-duplicate group.

    Rows are told apart by id and text, so different texts that share an id both stay, and
    of equal rows one does.  A missing id sorts above all others.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("row_key").alias("doc_id"), "text"))
    ranked = rows.select("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("rank"))
    least = classes.select(F.col("doc_id").alias("row_key"), "class_id").distinct().join(ranked, "row_key").groupBy("class_id").agg(F.min("rank").alias("rank"))
    kept = least.select("rank.row_key")
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(docs).drop("removed_spans")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by their source's target share, in random order."""
    return mixture.mix_sources(docs).drop("copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_documents(docs, pieces.load_model())


STAGES = [
    ("keep_good", keep_good),
    ("keep_one_per_group", keep_one_per_group),
    ("cut_repeats", cut_repeats),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate that brings it to its share of the mixture.  A
document's number of copies is Poisson-distributed with that mean, found by
inverting the distribution at a number drawn from the hash of the document and a
seed, so reruns and retried tasks agree.  Copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.hashing import uniform
from rewardlens.llm.storage import stored

_STEP = 64.0      # larger rates are drawn as sums of Poisson numbers of at most this mean


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float = 1.0) -> DataFrame:
    """``source, documents, rate`` for a mixture of about ``total`` x the number of documents.

    ``weights`` gives sources' relative shares; sources it omits get none.  Without it,
    a source weighs as the square root of its number of documents, which lifts small
    sources and lowers large ones.  Rows without a source form one source (null).
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weighed = counts.withColumn("weight", F.sqrt("documents"))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weighed = counts.withColumn("weight", F.coalesce(table[F.col("source")].cast("double"), F.lit(0.0)) if weights else F.lit(0.0))
    sums = weighed.agg(F.sum("weight"), F.sum("documents")).first()
    scale = total * (sums[1] or 0) / (sums[0] or 1.0)
    return weighed.select("source", "documents", (F.col("weight") * scale / F.col("documents")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float = 1.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as drawn, in a random order, plus ``copy`` (from 1).

    Rows equal in ``doc_id`` and ``text`` are drawn alike.  All columns pass through, but
    for one that is itself called ``copy``.
    """
    rates = repetition_rates(docs, weights, total).where("rate > 0")
    draws = F.ceil(F.col("rate") / _STEP).cast("int")
    mean = F.col("rate") / draws
    # cumulative probabilities of 0, 1, 2 ... copies, far enough that nothing beyond can be drawn
    terms = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 30).cast("int"))
    first = F.exp(-mean)
    table = F.aggregate(terms, F.struct(first.alias("p"), F.array(first).alias("sums")), lambda done, k: F.struct(
        (done["p"] * mean / k).alias("p"),
        F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + done["p"] * mean / k)).alias("sums")))["sums"]
    rates = rates.select(F.coalesce("source", F.lit("")).alias("__source"), F.col("source").isNull().alias("__none"),
                         draws.alias("__draws"), table.alias("__sums"))
    rates = stored(rates, "rates")      # its size is then known: Spark sends a short list to the documents, and splits large sources else
    joined = docs.join(rates, (F.coalesce(docs["source"], F.lit("")) == F.col("__source")) & (docs["source"].isNull() == F.col("__none")))
    key = F.xxhash64("doc_id", "text")
    copies = F.aggregate(F.sequence(F.lit(1), F.col("__draws")), F.lit(0), lambda done, k: done + F.size(
        F.filter("__sums", lambda s: s <= uniform(F.col("__key"), k, F.lit(seed)))))
    drawn = joined.withColumn("__key", key).withColumn("__copies", copies).where("__copies > 0")
    spread = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    place = F.xxhash64("__key", "copy", F.lit(seed + 1))
    return (spread.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"], "copy"))

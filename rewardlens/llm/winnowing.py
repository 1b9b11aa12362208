"""Document fingerprints by winnowing.

Every run of ``gram`` characters gets a hash; in each window of ``window``
consecutive hashes the smallest is chosen, the rightmost if several tie.  Two
texts that share a passage of ``gram + window - 1`` characters therefore share a
chosen hash, and positions tell where.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 16, 24
_BASE = np.uint64(0x9E3779B97F4A7C15)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes (32 bits) and their positions, in text order.

    A text shorter than ``gram`` counts as one run; an empty text has no hashes.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    gram = min(gram, len(points))
    # hashes of runs of 1, 2, 4 ... characters are joined to runs of the wanted length
    n, run, size, hashes, done = len(points), points + np.uint64(1), 1, np.zeros(len(points) + 1, np.uint64), 0
    while done < gram:
        if gram & size:
            left = n - done - size + 1
            hashes = hashes[:left] * _BASE ** np.uint64(size) + run[done:done + left]
            done += size
        if done < gram:
            run = run[:-size] * _BASE ** np.uint64(size) + run[size:]
            size *= 2
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _BASE
    # the high half is the hash, the low half prefers later positions
    low = np.uint64(0xFFFFFFFF)
    packed = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    window, size = min(window, len(packed)), 1
    least = packed
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        rest = window - size
        least = np.minimum(least[:-rest], least[rest:])
    chosen = least[np.r_[True, least[1:] != least[:-1]]]
    return (chosen >> np.uint64(32)).astype(np.uint32), (low - (chosen & low)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def as_text(hashes: np.ndarray) -> str:
    """Hashes in text order as base64 of little-endian 32-bit numbers."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id, hashes, positions`` for every row; null texts count as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [winnow(t or "", gram, window) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "hashes": [h.astype(np.int64) for h, _ in found],
                                "positions": [p for _, p in found]})

    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, hashes array<long>, positions array<long>")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def compare_with_edited(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and its neighbour.

    The edited copy replaces the last half of the characters by the start of the next
    document in descending id order (after the last comes the first).  A null id sorts
    below all others; rows that share an id follow each other in text order.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Texts are shuffled once: ids are cut into ranges at approximate percentiles, and
    the one document that a range needs from its neighbour is copied to it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id"), F.lit(-2 ** 63))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("at"))
    marks = [k / (4 * parts) for k in range(1, 4 * parts)]
    cuts = np.unique(np.array(rows.select(F.percentile_approx("at", marks, 100_000)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy(), "left").astype(np.int32))

    rows = rows.withColumn("range", range_of("at"))
    last = rows.groupBy("range").agg(F.max("at").alias("at"))      # one row per range
    along = Window.orderBy("range")
    edges = last.select("at", F.coalesce(F.lead("range").over(along), F.first("range").over(along)).alias("range"))
    guests = rows.drop("range").join(F.broadcast(edges), "at").select("doc_id", "text", F.lit(-1).alias("own"), "at", "range")
    laid = (rows.select("doc_id", "text", F.lit(1).alias("own"), "at", "range").union(guests)
            .repartition(parts, "range").sortWithinPartitions("range", "own", "at", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, marks = "", np.empty(0, np.uint32)
        for batch in batches:
            out = []
            for doc, own, value in zip(batch["doc_id"], batch["own"], batch["text"]):
                hashes = winnow(value, gram, window)[0]
                if own > 0:
                    half = len(value) // 2
                    edited = value[: len(value) - half] + text[:half]
                    changed = winnow(edited, gram, window)[0]
                    out.append((doc, len(value), hashlib.sha256(edited.encode()).hexdigest(), as_text(hashes),
                                as_text(changed), likeness(hashes, changed), likeness(hashes, marks)))
                text, marks = value, hashes
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                             "near_edited", "near_next"])

    # ids travel as text: beside a null, whole numbers would turn into floating-point ones
    return laid.select(F.col("doc_id").cast("string"), "own", "text").mapInPandas(
        run, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumn("doc_id", F.col("doc_id").cast("long"))

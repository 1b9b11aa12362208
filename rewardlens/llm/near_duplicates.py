"""Similarity join of documents on word n-grams.

Two documents are linked if the Jaccard similarity of their sets of five-word runs
is at least 0.8.  The steps:

1.  Each text becomes a MinHash signature in bands.  Texts with equal sets share a
    digest and continue as one.
2.  Texts that share a band hash may be similar.  Each joins its band's smallest id
    (never all pairs), and connected components gather everything that may be linked.
3.  Inside a component, texts are laid out in blocks by set size, since similar sets
    have similar sizes.  Each pair of blocks is compared on the full sets in one task,
    which returns one row per text: how many links it has, and one of its group.

Bands and rows follow from the recall wanted at the threshold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.hashing import WordHashes, chained
from rewardlens.llm.storage import stored
from rewardlens.operators.graph import component_labels

NGRAM, SIMILARITY, RECALL, ROWS = 5, 0.8, 0.9999, 5
BLOCK = 400        # texts in a block; larger groups get more blocks, not larger ones
_WORD = re.compile(r"\w+")


def band_count(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes with which a pair at ``similarity`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


class NgramSets:
    """Sorted distinct n-gram hashes of texts."""

    def __init__(self, n: int):
        self.n, self.words = n, WordHashes()

    def of(self, text: str) -> np.ndarray:
        """A text of fewer than n words counts as one n-gram, one without words as its characters."""
        words = _WORD.findall(text.lower())
        codes = self.words.of(words or [text])
        return np.unique(chained(codes, min(self.n, len(codes))))


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = NgramSets(n)
        factors = np.random.default_rng(5).integers(1, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            digests, sizes, keys = [], [], []
            for text in batch["text"]:
                grams = sets.of(text)
                least = np.full(len(factors), np.uint64(2 ** 64 - 1))
                for at in range(0, len(grams), 512):
                    least = np.minimum(least, (grams[at:at + 512, None] * factors).min(0))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sizes.append(len(grams))
                mixed = chained(np.append(least, 0).astype(np.uint64), rows)[:-1:rows] if rows > 1 else least
                keys.append((mixed * np.uint64(64) ^ np.arange(bands, dtype=np.uint64) * factors[:bands]).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "digest": digests, "size": sizes, "bands": keys})

    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, digest binary, size int, bands array<long>")


def compare_blocks(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) are at least as similar."""
    values, places = np.unique(np.concatenate(left), return_inverse=True)
    pool = np.concatenate(right)
    at = np.minimum(np.searchsorted(values, pool), len(values) - 1)
    known = values[at] == pool
    owner = np.repeat(np.arange(len(right)), [len(s) for s in right])[known]
    at = at[known]
    sizes = np.array([len(s) for s in right])
    out = np.zeros((len(left), len(right)), bool)
    mark, start = np.zeros(len(values), bool), 0
    for row, grams in enumerate(left):
        mine = places[start:start + len(grams)]
        start += len(grams)
        mark[mine] = True
        shared = np.bincount(owner[mark[at]], minlength=len(right))
        mark[mine] = False
        out[row] = shared >= similarity * (len(grams) + sizes - shared) - 1e-9
    return out


def _links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the two sides of a group, or within its only side."""
    sets = [np.frombuffer(b, np.uint64) for b in group["grams"]]
    side = group["second"].to_numpy()
    copies, ids = group["copies"].to_numpy(), group["doc_id"].to_numpy()
    a, b = np.flatnonzero(~side), np.flatnonzero(side)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    if group["single"].iloc[0]:
        b = a
    if len(a) and len(b):
        near = compare_blocks([sets[i] for i in a], [sets[i] for i in b], similarity)
        if a is b:
            np.fill_diagonal(near, False)
        links[a] += near @ copies[b]
        if a is not b:
            links[b] += near.T @ copies[a]
        for row, column in zip(*np.nonzero(near)):
            x, y = find(a[row]), find(b[column])
            root[max(x, y)] = min(x, y)
    kept = np.flatnonzero(links)
    return pd.DataFrame({"doc_id": ids[kept], "links": links[kept], "root": [ids[find(i)] for i in kept]})


def near_duplicate_classes(docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL,
                           rows: int = ROWS) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for every row with an id.

    ``n_links`` counts the other documents that are linked to this one, ``n_copies`` those
    with the same n-gram set, itself included; ``class_id`` is the smallest id that is
    reachable over links.  Null texts count as empty, and empty texts as equal.  Rows
    that repeat an id with the same text count as copies.
    """
    signed = stored(_signatures(docs, n, band_count(similarity, recall, rows), rows), "signatures")
    texts = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"),
                                                F.first("size").alias("size"), F.first("bands").alias("bands")), "texts")
    keys = texts.select("least", F.explode("bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("least").alias("head"), F.max("least").alias("last")).where("head < last")
    maybe = keys.join(heads.select("band", "head"), "band").where("least <> head").select("least", "head").distinct()
    groups = component_labels(maybe, "least", "head").withColumnRenamed("node", "least")

    # blocks: by component and size class, so that similar sets meet in the same or the next class
    members = texts.drop("bands").join(groups, "least").withColumn(
        "step", F.floor(F.log(F.col("size").cast("double")) / F.lit(-math.log(similarity)) + 1e-9))
    members = stored(members, "members")
    blocks = members.groupBy("label", "step").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    above = blocks.select("label", (F.col("step") - 1).alias("step"), F.col("blocks").alias("above"))
    below = blocks.select("label", (F.col("step") + 1).alias("step"), F.col("blocks").alias("below"))
    placed = (members.join(blocks, ["label", "step"]).join(above, ["label", "step"], "left")
              .join(below, ["label", "step"], "left").withColumn("own", F.pmod(F.xxhash64("least"), F.col("blocks")).cast("int")))

    def visits(count: str, step: Column, gap: int, pair: Callable) -> Column:
        """One seat for each block that a text's own block is compared with."""
        seats = F.transform(F.sequence(F.lit(0), F.greatest(F.col(count), F.lit(1)) - 1), lambda k: F.struct(
            step.alias("step"), F.lit(gap).alias("gap"), *(c.alias(n) for c, n in zip(pair(k), ("i", "j", "second")))))
        return F.filter(seats, lambda _: F.coalesce(F.col(count), F.lit(0)) > 0)

    own, step = F.col("own"), F.col("step")
    at = F.concat(visits("blocks", step, 0, lambda k: (F.least(own, k), F.greatest(own, k), own > k)),
                  visits("above", step, 1, lambda k: (own, k, F.lit(False))),
                  visits("below", step - 1, 1, lambda k: (k, own, F.lit(True))))
    seats = placed.select("least", "digest", "copies", "label", F.explode(at).alias("at"))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = NgramSets(n)
        for batch in batches:
            found = [sets.of(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": [xxhash.xxh3_128_digest(g) for g in found], "grams": found})

    wanted = members.select(F.col("least").alias("doc_id"))
    full = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(wanted, "doc_id", "left_semi")
            .mapInPandas(grams, "doc_id long, digest binary, grams binary").dropDuplicates(["doc_id", "digest"]))
    single = (F.col("at.gap") == 0) & (F.col("at.i") == F.col("at.j"))
    laid = seats.join(full, (seats["least"] == full["doc_id"]) & (seats["digest"] == full["digest"])).select(
        "label", "at.step", "at.gap", "at.i", "at.j", "at.second", single.alias("single"), "doc_id", "copies", "grams")
    found = stored(laid.groupBy("label", "step", "gap", "i", "j").applyInPandas(
        lambda group: _links(group, similarity), "doc_id long, links long, root long"), "links")

    classes = component_labels(found.select("doc_id", "root"), "doc_id", "root").withColumnRenamed("node", "least")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links")).withColumnRenamed("doc_id", "least")
    found = classes.join(links, "least")
    table = texts.select("digest", "least", "copies").join(found, "least", "left")
    return signed.select("doc_id", "digest").join(table, "digest").select(
        "doc_id", F.coalesce("label", "least").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.col("copies").alias("n_copies"))

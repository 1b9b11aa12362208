"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Trees split at the median along the line between two random vectors of a bounded
sample; then every row is filed under one leaf per tree.  A query walks all trees
through one shared priority queue, nearest splitting planes first, and visits the
leaves it reaches.  How many it visits follows from the table: the exact neighbours of
some queries show how far down the queue neighbours lie.  Leaf by leaf, cosines with the rows filed there are computed in
double precision, and the best per query are merged.

Equal vectors are filed once, with their smallest ids, so copies cannot fill a leaf.
Leaves that still hold many rows are compared in several blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.storage import stored

SAMPLE, TREES, LEAF, PROBES, BLOCK = 50_000, 8, 256, 160, 4_096
RECALL, TRIALS = 0.95, 200     # share of neighbours to find, and queries that it is measured on


class Forest:
    """Random-projection trees over unit vectors; leaves are numbered within a tree."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.trees = [self._grow(sample, leaf, rng) for _ in range(trees)]

    @staticmethod
    def _grow(sample: np.ndarray, leaf: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normals, offsets, children, leaves = [], [], [], 0
        waiting = [(np.arange(len(sample)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            left = None
            if len(rows) > max(leaf, 1):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                normal = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                along = sample[rows] @ normal
                offset = np.median(along)
                left = along < offset
            if left is None or not left.any():
                leaves, node = leaves + 1, -leaves - 1          # leaf k is node -k-1
            else:
                node = len(normals)
                normals.append(normal)
                offsets.append(offset)
                children.append([0, 0])
                waiting += [(rows[left], node, 0), (rows[~left], node, 1)]
            if parent >= 0:
                children[parent][side] = node
        return np.array(normals).reshape(len(normals), sample.shape[1]), np.array(offsets), np.array(children, int).reshape(-1, 2)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree."""
        out = np.zeros((len(vectors), len(self.trees)), np.int32)
        for t, (normals, offsets, children) in enumerate(self.trees):
            if not len(normals):
                continue
            node = np.zeros(len(vectors), int)
            while (open_ := np.flatnonzero(node >= 0)).size:
                at = node[open_]
                right = np.einsum("ij,ij->i", vectors[open_], normals[at]) >= offsets[at]
                node[open_] = children[at, right.astype(int)]
            out[:, t] = -node - 1
        return out

    def search(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """All (tree, leaf) places, nearest splitting planes first."""
        sides = [normals @ vector - offsets for normals, offsets, _ in self.trees]
        queue = [(-np.inf, t, 0 if len(s) else -1) for t, s in enumerate(sides)]
        while queue:
            far, t, node = heapq.heappop(queue)
            while node >= 0:
                side = sides[t][node]
                near = int(side >= 0)
                heapq.heappush(queue, (max(far, abs(side)), t, int(self.trees[t][2][node][1 - near])))
                node = int(self.trees[t][2][node][near])
            yield t, -node - 1


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def leaves_needed(distinct: DataFrame, queries: DataFrame, forest: Forest, k: int, recall: float, trials: int = TRIALS) -> int:
    """Leaves that a query must visit to find a share ``recall`` of its ``k`` nearest rows.

    ``trials`` of the ``queries`` are compared with every row of ``distinct``, and each
    neighbour's place in the order of the query's search is looked up.
    """
    drawn = queries.orderBy(F.xxhash64("vec_id", "vector")).limit(trials).toPandas()
    if not len(drawn):
        return 0
    units, own = _units(drawn["vector"]), drawn["vec_id"].to_numpy()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            if len(batch):
                vectors, ids = _units(batch["vector"]), batch["ids"].to_numpy()
                scores = vectors @ units.T
                top = np.argsort(-scores, axis=0)[:k + 1]
                trial, row = np.tile(np.arange(len(units)), len(top)), top.ravel()
                found = pd.DataFrame({"trial": trial, "score": scores[row, trial], "leaves": list(forest.leaves(vectors[row])),
                                      "others": [int((ids[r] != own[t]).sum()) for r, t in zip(row, trial)]})
                best = pd.concat([best, found]).sort_values("score", ascending=False).groupby("trial").head(k + 1)
        if best is not None:
            yield best

    def depths(near: pd.DataFrame) -> pd.DataFrame:
        """How many leaves the search visits until it meets each of the ``k`` nearest."""
        near = near.sort_values("score", ascending=False, ignore_index=True)
        near = near.loc[near.index.repeat(near["others"])]
        sought = [set(enumerate(leaves)) for leaves in near["leaves"][:k]]
        found = []
        for depth, place in enumerate(forest.search(units[near["trial"].iloc[0]]) if sought else (), 1):
            left = [s for s in sought if place not in s]
            found += [depth] * (len(sought) - len(left))
            sought = left
            if not sought:
                break
        return pd.DataFrame({"depth": found}, dtype=np.int64)

    found = (distinct.mapInPandas(nearest, "trial int, score double, leaves array<int>, others int")
             .groupBy("trial").applyInPandas(depths, "depth long").toPandas()["depth"].sort_values().to_numpy())
    return int(found[math.ceil(recall * len(found)) - 1]) if len(found) else 0


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5, trees: int = TREES, leaf: int = LEAF,
                       probes: int = PROBES, sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest rows found, itself left out.

    Both tables have ``vec_id, embedding``.  Ties go to the smaller id.  Vectors without a
    direction, without an id, or of another length than most take no part; a row that
    repeats id and vector counts once.  ``sample`` bounds the rows that the splits are
    fitted on; all rows are filed.  A query visits ``probes`` leaves, or as many more as it
    takes to find a share ``recall`` of the neighbours.
    """
    def clean(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
            F.col("vec_id").isNotNull() & usable(F.col("embedding"))).dropDuplicates(["vec_id", "vector"])

    kept = clean(rows)
    length = kept.agg(F.mode(F.size("vector"))).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(kept.where(F.size("vector") == length).withColumn("place", place).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    total = distinct.count()
    drawn = distinct.orderBy(F.xxhash64("vector")).limit(sample).select("vector").toPandas()["vector"]
    points = _units(drawn) if len(drawn) else np.zeros((0, length))
    forest = Forest(points, trees, leaf * len(points) / max(total, 1))
    wanted = clean(queries).where(F.size("vector") == length)
    needed = leaves_needed(distinct, wanted, forest, k, recall)
    whole = [(0, n) for n in range(len(forest.trees[0][0]) + 1)]      # the leaves of one tree hold every row

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = forest.leaves(_units(batch["vector"]))
                for tree in range(found.shape[1]):
                    yield batch.assign(tree=tree, leaf=found[:, tree])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector, unit in zip(batch["vec_id"], batch["vector"], _units(batch["vector"]) if len(batch) else []):
                places = np.array(whole if needed > max(probes, len(whole)) else [*islice(forest.search(unit), max(probes, needed))])
                yield pd.DataFrame({"query_id": query, "vector": [vector] * len(places), "tree": places[:, 0], "leaf": places[:, 1]})

    filed = distinct.mapInPandas(file, "vector array<double>, ids array<long>, tree int, leaf int")
    asked = wanted.mapInPandas(walk, "query_id long, vector array<double>, tree int, leaf int")
    blocks = stored(filed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "leaves")
    filed = filed.join(blocks, ["tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int"))
    split = blocks.withColumnsRenamed({"tree": "t", "leaf": "l", "blocks": "parts"})
    asked = (asked.join(split, (F.col("tree") == F.col("t")) & (F.col("leaf") == F.col("l")))
             .select("query_id", "vector", "tree", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block")))

    def compare(near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(near) and len(wanted):
            vectors = np.stack(near["vector"].to_numpy())
            norms, ids = np.sqrt((vectors * vectors).sum(1)), near["ids"].to_numpy()
            for query, vector in zip(wanted["query_id"], wanted["vector"]):
                scores = (vectors * vector).sum(1) / (norms * np.sqrt((vector * vector).sum()))
                edge = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
                pairs = [(-scores[i], int(v)) for i in np.flatnonzero(scores >= edge) for v in ids[i] if v != query]
                out += [(query, v, -s) for s, v in heapq.nsmallest(k, pairs)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    place = ["tree", "leaf", "block"]
    found = filed.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Graph labelling with iterative DataFrame joins.

The operators work on an edge table and loop on the driver only to decide
when to stop (one small query per round); every round is a distributed join and
aggregate.  Each round's result is checkpointed to the shared checkpoint
folder, which cuts the growing lineage and lets a lost executor resume from
the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _heads(edges: DataFrame, draw: int) -> DataFrame:
    """``node, head``: the first of each node and its neighbours, in a random order that ``draw`` decides."""
    order = lambda c: F.struct(F.xxhash64(F.lit(draw), F.col(c)).alias("drawn"), F.col(c).alias("node"))
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = around.groupBy("a").agg(F.min(order("b")).alias("first"))
    return first.select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("head"))


def _merged(edges: DataFrame, heads: DataFrame) -> DataFrame:
    """The distinct edges that are left between heads once every node is merged into its head."""
    of_a, of_b = (heads.select(F.col("node").alias(c), F.col("head").alias(f"head_{c}")) for c in "ab")
    between = edges.join(of_a, "a").join(of_b, "b").where("head_a <> head_b")
    return between.select(F.greatest("head_a", "head_b").alias("a"), F.least("head_a", "head_b").alias("b")).distinct()


def _components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, label, size``: the smallest node id of each node's undirected component and its number of nodes.

    Each round merges every node into one of its neighbours or keeps it, and goes on with the
    edges between those kept.  The order is random, so each round leaves a fraction of the
    nodes whatever the shape of the graph and the order of ids, and all rounds together move
    a few times the edges.  An order serves two rounds: the second one ends every star.
    """
    checkpoint_dir(edges.sparkSession)
    left = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null"))
    # cut, so that joins shuffle both sides and Spark can split the edges of a hub
    rounds = [_cut(_heads(left, 0))]
    while not (left := _cut(_merged(left, rounds[-1]))).isEmpty():
        rounds.append(_cut(_heads(left, len(rounds) // 2)))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("merged"), F.col("head").alias("root"))
        roots = rounds.pop().join(later, F.col("head") == F.col("merged"), "left").select("node", F.coalesce("root", "head").alias("head"))
    roots = _cut(roots)
    found = _cut(roots.groupBy("head").agg(F.min("node").alias("label"), F.count(F.lit(1)).alias("size")))
    return roots.join(found, "head").select("node", "label", "size")


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, label``: the smallest node id of each node's undirected component."""
    return _components(edges, src, dst).select("node", "label")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with its component: ``node_id, component_id, component_size``."""
    return _components(edges, src, dst).select(
        F.col("node").alias("node_id"), F.col("label").alias("component_id"), F.col("size").cast("bigint").alias("component_size"))


def shortest_depth_from_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Directed breadth-first depth from the roots (nodes with no incoming edge).

    Returns ``node_id, depth``; nodes no root reaches get a null depth.
    """
    checkpoint_dir(edges.sparkSession)
    e = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct()
    targets = e.select(F.col("b").alias("node")).distinct()
    levels = [_cut(nodes.join(targets, "node", "left_anti").withColumn("depth", F.lit(0).cast("bigint")))]
    visited = levels[0]
    while levels[-1].count() > 0:
        reached = levels[-1].join(e, levels[-1]["node"] == e["a"]).select(F.col("b").alias("node")).distinct()
        levels.append(_cut(reached.join(visited, "node", "left_anti").withColumn("depth", F.lit(len(levels)).cast("bigint"))))
        visited = visited.union(levels[-1])
    return nodes.join(visited, "node", "left").select(F.col("node").alias("node_id"), "depth")


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """``a, b`` for every node b that a path of one or more of the edges (a, b) leads to from a.

    Each round joins the paths found so far end to end, so their length doubles.  The
    result, and the work, has a row per pair: leave out nodes whose paths are known.
    """
    checkpoint_dir(edges.sparkSession)
    pairs, before = _cut(edges.select("a", "b").distinct()), -1
    while (now := pairs.count()) != before:
        before = now
        onward = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
        pairs = _cut(pairs.union(pairs.join(onward, "b").select("a", "c")).distinct())
    return pairs


def downlines(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """What every node with outgoing edges reaches: ``node_id, direct, downline, ring_id, ring_size``.

    ``direct`` and ``downline`` count other nodes, reached in one or in any number of
    steps.  A ring is the nodes that reach each other (a strongly connected component):
    ``ring_id`` is its smallest node, null for a ring of one.

    Most nodes have no outgoing edge.  Those with one parent are only counted there, so
    paths are followed between the few nodes that have both.
    """
    checkpoint_dir(edges.sparkSession)
    e = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct())
    senders = _cut(edges.select(F.col(src).alias("a")).where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct())
    onward = senders.select(F.col("a").alias("b"))
    pairs = reachable_pairs(e.join(onward, "b", "left_semi").select("a", "b"))
    # leaves: counted at their parent, or kept by name if they have several
    leaves = _cut(e.join(onward, "b", "left_anti").groupBy("b").agg(F.min("a").alias("a"), F.count(F.lit(1)).alias("parents")))
    sole = leaves.where("parents = 1").groupBy("a").agg(F.count(F.lit(1)).alias("leaves"))
    shared = e.join(leaves.where("parents > 1").select("b"), "b", "left_semi").select(F.col("a").alias("via"), F.col("b").alias("leaf"))
    cover = _cut(pairs.where("a <> b").select("a", F.col("b").alias("via")).union(senders.select("a", F.col("a").alias("via"))))
    own = cover.join(sole.withColumnRenamed("a", "via"), "via", "left").groupBy("a").agg(
        (F.count(F.lit(1)) - 1 + F.coalesce(F.sum("leaves"), F.lit(0))).alias("own"))
    named = cover.join(shared, "via").select("a", "leaf").distinct().groupBy("a").agg(F.count(F.lit(1)).alias("named"))
    back = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    rings = pairs.where("a <> b").join(back, ["a", "b"]).groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("others"))
    direct = e.groupBy("a").agg(F.count(F.lit(1)).alias("direct"))
    found = own.join(direct, "a", "left").join(named, "a", "left").join(rings, "a", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return found.select(F.col("a").alias("node_id"), count("direct").alias("direct"), (F.col("own") + count("named")).cast("bigint").alias("downline"),
                        F.when(F.col("others") > 0, F.least("a", "least")).alias("ring_id"), (count("others") + 1).alias("ring_size"))

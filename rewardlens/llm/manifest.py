"""Merkle manifest of a dataset: a digest per record, per source and for the whole.

Every record is a leaf.  Sixteen consecutive nodes hash to their parent until a source
has one node left, and the sources' nodes hash to the root in the same way.  Each leaf
keeps its proof, the siblings met on its way up, so anyone who holds a record and its
proof can recompute the root without the other records.

Per level, lag and lead columns of fixed offsets give each node its siblings, masked by
the node's slot in its run and the run's length.  The first node of a run hashes the
parent.  Runs, not sources, are the unit of work, so a large source spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.ordering import numbered
from rewardlens.llm.storage import stored

FANOUT = 16


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.aggregate(proof, F.lit(""), lambda done, run: F.concat(done, run["left"], run["right"])), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent`` and the digests ``left`` and ``right`` of each node in its run."""
    run = Window.partitionBy("tree", "parent").orderBy("node")
    slot = F.col("node") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("node") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, FANOUT)]
    return (nodes.withColumn("parent", F.floor(F.col("node") / FANOUT))
            .withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, from the leaves up to the level where each tree has ended."""
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = _with_siblings(levels[-1].where("size > 1").select("tree", "node", "size", "digest"))
        parents = runs.where(f"node % {FANOUT} = 0").select(
            "tree", F.col("parent").alias("node"), F.ceil(F.col("size") / FANOUT).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        levels.append(stored(parents, "level"))
        largest = -(-largest // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, height, digest`` of the last node of every tree."""
    tops = [nodes.where("size = 1").select("tree", F.lit(h).alias("height"), "digest") for h, nodes in enumerate(levels)]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs, handed down from ``tops``: ``tree, height, proof`` and columns to pass on."""
    passed = [c for c in tops.columns if c not in ("tree", "height", "proof")]
    above = None
    for height in reversed(range(len(levels))):
        ended = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), F.col("proof").alias("upper"), *passed)
        above = stored(ended if above is None else above.union(ended), "proofs")
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        nodes = _with_siblings(levels[height]).join(above, ["tree", "parent"]).withColumn("proof", F.concat(own, F.col("upper")))
        above = nodes.select("tree", F.col("node").alias("parent"), F.col("proof").alias("upper"), *passed)
    return nodes.drop("tree", "parent", "left", "right", "upper", "node", "size")


def dataset_manifest(records: DataFrame) -> DataFrame:
    """``records`` (``source, doc_id, leaf`` and more) with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the record's digest.  Leaves of a source ascend by ``doc_id``, nulls
    first, then by digest.  Records without a source form a source of their own, which
    comes first.  Repeated records are leaves of their own.  An empty table gives no rows.
    Columns called like a result, or ``tree``, ``node``, ``size``, ``digest``, ``parent``,
    ``left``, ``right`` or ``upper``, are replaced or left out.
    """
    taken = {"tree", "node", "size", "digest", "parent", "left", "right", "upper", "subroot", "root", "proof"}
    named = records.select(*[F.col(f"`{c}`") for c in records.columns if c.lower() not in taken],
                           F.coalesce(F.concat(F.lit("/"), F.col("source")), F.lit("")).alias("tree"), F.col("leaf").alias("digest"))
    levels = _levels(numbered(named, "tree", "doc_id", "leaf"))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("height").alias("member_height"), "digest")
    upper = _levels(numbered(subroots, "tree", "member"))
    whole = _tops(upper).select("tree", "height", F.col("digest").alias("root"),
                                F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    ends = _with_proofs(upper, whole).select(F.col("member").alias("tree"), F.col("member_height").alias("height"), "proof",
                                             F.col("digest").alias("subroot"), "root")
    return _with_proofs(levels, stored(ends, "subroots")).drop("digest")

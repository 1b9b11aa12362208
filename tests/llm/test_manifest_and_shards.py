"""Dataset manifests and shards against plain versions.  All records here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rewardlens.llm import manifest, shards


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The last node above ``nodes``, and each one's siblings on the way, in order."""
    proofs, members = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        up, above = [], []
        for k in range(0, len(nodes), 16):
            run = nodes[k: k + 16]
            for j in range(len(run)):
                for leaf in members[k + j]:
                    proofs[leaf] += "".join(run[:j] + run[j + 1:])
            up.append(h("".join(run)))
            above.append(sum(members[k: k + 16], []))
        nodes, members = up, above
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 3, "a": 1, "b": 300, "é": 17, "z": 16, **{f"s{k}": 1 + k % 3 for k in range(20)}}
    docs = [(2 ** 60 + k, s, None if k % 7 == 0 else f"Text {k} é") for s, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(docs[::-1], "doc_id long, source string, text string")
    leaves = df.select("*", manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), F.lit(1).alias("node"))
    rows = manifest.dataset_manifest(leaves).withColumns(
        {"again": manifest.folded(F.col("leaf"), F.col("proof")), "changed": manifest.folded(F.lit(h("other")), F.col("proof")),
         "siblings": manifest.proof_digest(F.col("proof"))}).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for doc in sorted(docs, key=lambda d: d[0]):
        trees[doc[1]].append((doc[0], h("".join(map(field, doc)))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf for _, leaf in trees[s]]) for s in order}
    root, above = climb([tops[s][0] for s in order])
    want = {(s, doc_id): (leaf, tops[s][0], root, h(tops[s][1][k] + above[n]))
            for n, s in enumerate(order) for k, (doc_id, leaf) in enumerate(trees[s])}
    assert {(r["source"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in rows} == want
    assert len(rows) == len(docs) and all(r["again"] == root != r["changed"] for r in rows)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, leaf string"
    assert manifest.dataset_manifest(spark.createDataFrame([], schema)).count() == 0
    one = manifest.dataset_manifest(spark.createDataFrame([(None, None, h("x"))], schema)).first()
    assert (one["subroot"], one["root"], one["proof"]) == (h("x"), h("x"), [])
    same = manifest.dataset_manifest(spark.createDataFrame([(1, "a", h("x"))] * 5, schema)).collect()
    assert {r["root"] for r in same} == {h(h("x") * 5)} and len(same) == 5


@pytest.mark.parametrize("edges", [8, 1024])
def test_shards_are_even_gapless_and_keep_groups(spark, monkeypatch, edges):
    monkeypatch.setattr(shards, "EDGES", edges)
    texts = ["copied everywhere"] * 900 + [f"pair {k // 2}" + "x" * (k // 2 % 50) for k in range(1800)] + [None, ""]
    df = spark.createDataFrame([(k if k > 300 else 7, t) for k, t in enumerate(texts)], "doc_id long, text string")
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = shards.shard_records(df.withColumn("shard", F.lit("mine")), 8, size, F.col("text")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((k if k > 300 else 7, t) for k, t in enumerate(texts))
    total, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        total[r["shard"]] += len(r["text"] or "") + 1
        slots[r["shard"]].append(r["slot"])
        places[r["text"]].add(r["shard"])
    share = sum(total.values()) / 8
    assert sorted(total) == list(range(8)) and all(abs(t - share) < 0.05 * share for t in total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(places["copied everywhere"]) >= 2
    assert all(len(p) == 1 for text, p in places.items() if text != "copied everywhere")


def test_shards_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert shards.shard_records(spark.createDataFrame([], schema), 8, F.lit(1), F.col("text")).count() == 0
    few = shards.shard_records(spark.createDataFrame([(None, None), (None, None)], schema), 8, F.lit(None), F.col("text")).collect()
    assert len(few) == 2 and all(0 <= r["shard"] < 8 for r in few)

"""Packed text comes back exactly and takes half the room of hex digests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rewardlens.operators.dedup import dedup_first
from rewardlens.operators.packing import pack, unpack
from rewardlens.plans.behaviour import report_changes


def test_packed_text_comes_back_and_no_two_texts_share_a_form(spark):
    digest = "00ff" * 8
    # Made-up texts around the size of a digest, in hex, upper case, with other letters and line ends.
    texts = [None, "", "a", digest, digest.upper(), "00Ff" * 8, "Ab1Cdef2" * 4, "Ab1CDef2" * 4, "aB1cdef2" * 4, digest[:-1], digest + "0", digest[:-1] + "\n", digest + "\n", "g" * 32, "x" * 15,
             "x" * 16, "x" * 17, "é" * 8, "é" * 16, "x" * 15 + "\0", "x" * 15 + "\1", "x" * 16 + "\1", "x" * 16 + "\0", "\0" * 16, bytes(range(1, 17)).decode()]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("p", pack(F.col("t")))
    found = rows.select("i", "p", unpack(F.col("p")).alias("back")).orderBy("i").collect()
    assert [r["back"] for r in found] == texts
    assert len({None if r["p"] is None else bytes(r["p"]) for r in found}) == len(texts)
    assert len(found[3]["p"]) == 16


def test_deduplication_moves_ids_as_bytes(spark):
    rows = spark.createDataFrame([("00ff" * 8, "name", 1)], "id string, name string, line_no long")
    kept = dedup_first(rows, "id")
    assert dict(kept.dtypes)["__nk_id"] == "binary"
    assert [tuple(r) for r in kept.select("id", "name").collect()] == [("00ff" * 8, "name")]

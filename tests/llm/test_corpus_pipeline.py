"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, source string, text string, n_chars long"


def passage(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(words)) + "."


def made(spark, rows):
    return spark.createDataFrame([(i, "s", t, len(t or "")) for i, t in rows], DOCS)


def test_one_of_each_group_stays_and_unrelated_texts_do(spark):
    first, second = passage(1, 80), passage(2, 80)
    rows = [(5, first), (3, first + " End."), (7, second), (7, passage(3, 80)), (None, second), (None, passage(4, 80)), (9, None)]
    docs = made(spark, rows)
    kept = corpus_pipeline.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(3, first + " End."), (7, second), (7, passage(3, 80)), (None, passage(4, 80)), (9, None)}


def test_cut_passages_leave_the_count_of_characters_right(spark):
    shared = passage(5, 70)
    rows = [(1, f"{passage(6, 20)} {shared}"), (2, f"{passage(7, 20)} {shared} {passage(8, 20)}")]
    found = {r["doc_id"]: r for r in corpus_pipeline.cut_repeats(spark, made(spark, rows), "").collect()}
    assert found[1]["text"] == rows[0][1] and shared not in found[2]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_good_documents_stay(spark, tmp_path):
    rows = [(k, f"{'calm' if k % 2 else 'spam'} {passage(k, 30)}") for k in range(400)]
    spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good(spark, made(spark, rows), str(tmp_path)).collect()}
    assert len(kept) > 150 and all(k % 2 for k in kept)

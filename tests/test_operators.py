"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random


from rewardlens.operators.dedup import dedup_first, latest_per_key
from rewardlens.operators.lookup import lookup
from rewardlens.operators.sequence import prior_max, sequence_ids


def test_dedup_first_keeps_smallest_order_and_one_null_key(spark):
    rows = [("a", 5, "late"), ("a", 2, "first"), (None, 9, "n2"), (None, 3, "n1"), ("b", 1, "only")]
    df = spark.createDataFrame(rows, "k string, line_no bigint, v string").repartition(3)
    got = {r["k"]: r["v"] for r in dedup_first(df, "k").collect()}
    assert got == {"a": "first", None: "n1", "b": "only"}


def test_latest_per_key_nulls_latest_ties_to_larger_order(spark):
    rows = [("r", 1, 10), ("r", 2, 30), ("r", 3, 30), ("s", 4, None), ("s", 5, 99), ("s", 6, None), ("t", 7, 1)]
    df = spark.createDataFrame(rows, "k string, line_no bigint, t bigint")
    got = {r["k"]: r["line_no"] for r in latest_per_key(df, "k", "t").collect()}
    assert got == {"r": 3, "s": 6, "t": 7}


def test_sequence_ids_gap_free_and_partition_independent(spark):
    rng = random.Random(3)
    orders = rng.sample(range(0, 50_000), 3_000)
    df = spark.createDataFrame([(o, f"x{o}") for o in orders], "line_no bigint, v string")
    expected = {f"x{o}": 101 + i for i, o in enumerate(sorted(orders))}
    for parts in (1, 7):
        got = sequence_ids(df.repartition(parts), "rid", start=101, bucket_bits=10).collect()
        assert {r["v"]: r["rid"] for r in got} == expected


def test_prior_max_matches_brute_force(spark):
    rng = random.Random(11)
    # Orders straddle bucket edges and repeat; some values are null.
    orders = [rng.randrange(0, 4_000) for _ in range(1_500)] + [1023, 1023, 1024, 0, 0]
    values = [None if rng.random() < 0.1 else rng.randrange(-50, 1_000) for _ in orders]
    data = [(i, o, v) for i, (o, v) in enumerate(zip(orders, values))]
    df = spark.createDataFrame(data, "id bigint, line_no bigint, v bigint")

    def brute(o):
        seen = [v for _, oo, v in data if oo < o and v is not None]
        return max(seen) if seen else None

    expected = {i: brute(o) for i, o, _ in data}
    for parts in (1, 5):
        got = prior_max(df.repartition(parts), "v", "pm", bucket_bits=10).collect()
        assert {r["id"]: r["pm"] for r in got} == expected


def test_lookup_null_safe_and_plain(spark):
    fact = spark.createDataFrame([("f1", "a"), ("f2", None), ("f3", "z")], "id string, k string")
    dim = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    safe = {r["id"]: r["v"] for r in lookup(fact, dim, "k", "k", {"v": "v"}).collect()}
    plain = {r["id"]: r["v"] for r in lookup(fact, dim, "k", "k", {"v": "v"}, null_safe=False).collect()}
    assert safe == {"f1": 1, "f2": 2, "f3": None}
    assert plain == {"f1": 1, "f2": None, "f3": None}

"""Graph labelling and sketches against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from rewardlens.operators import graph
from rewardlens.operators.graph import connected_components, shortest_depth_from_roots
from rewardlens.plans.cleaning import load_silver
from rewardlens.plans.identity import name_links
from rewardlens.plans.network import referral_edges
from rewardlens.plans.sketches import delay_quantiles, payment_delays, top_referrers


def brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        comp, todo = [], [start]
        seen.add(start)
        while todo:
            n = todo.pop()
            comp.append(n)
            for m in adj[n] - seen:
                seen.add(m)
                todo.append(m)
        label = min(comp)
        for n in comp:
            out[n] = (label, len(comp))
    return out


def brute_depth(edges):
    nodes = {n for e in edges for n in e}
    succ = defaultdict(set)
    incoming = set()
    for a, b in edges:
        succ[a].add(b)
        incoming.add(b)
    depth = {n: 0 for n in nodes - incoming}
    todo = deque(depth)
    while todo:
        n = todo.popleft()
        for m in succ[n]:
            if m not in depth:
                depth[m] = depth[n] + 1
                todo.append(m)
    return {n: depth.get(n) for n in nodes}


def made_up_edges():
    rng = random.Random(11)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)]
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c3", "c4"), ("solo", "solo"), ("n1", "n1")]
    edges += [(f"p{i}", f"p{i + 1}") for i in range(12)]
    return edges


def test_components_match_brute_force(spark):
    edges = made_up_edges()
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_components_keep_a_few_rows_per_edge_in_all_rounds(spark, monkeypatch):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(500)]
    stars = [(f"hub{i % 20}", f"leaf{i}") for i in range(500)]
    kept, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: kept.append(cut(df)) or kept[-1])
    df = spark.createDataFrame(chain + stars, "src string, dst string")
    assert {r[0]: (r[1], r[2]) for r in connected_components(df).collect()} == brute_components(chain + stars)
    assert sum(df.count() for df in kept) < 8 * len(chain + stars)


def test_name_links_join_all_names_within_one_edit(spark):
    rng = random.Random(5)                      # the names are made up for the test
    names = {(club, "".join(rng.choices("ab ", k=3)) + "made up" + "".join(rng.choices("ab", k=rng.choice((2, 3))))) for club in "xy" for _ in range(60)}
    rows = [(club, name, k) for k, (club, name) in enumerate(sorted(names))]

    def alike(a, b):
        short, long = sorted((a, b), key=len)
        same = len(short) == len(long)
        return any(short[:i] + short[i + same:] == long[:i] + long[i + 1:] for i in range(len(long)))

    expected = brute_components([(i, j) for c, a, i in rows for d, b, j in rows if c == d and i < j and len(a) - len(b) in (-1, 0, 1) and alike(a, b)])
    links = name_links(spark.createDataFrame(rows, "club string, name string, id long"))
    assert {r[0]: (r[1], r[2]) for r in connected_components(links).collect()} == expected


def test_depth_matches_brute_force(spark):
    edges = made_up_edges()
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r[0]: r[1] for r in shortest_depth_from_roots(df).collect()}
    assert got == brute_depth(edges)


def test_referral_graph_on_extract(spark, sf001):
    edges_df = referral_edges(load_silver(spark, sf001)["user_referrals"])
    edges = [tuple(r) for r in edges_df.collect()]
    got = {r[0]: (r[1], r[2]) for r in connected_components(edges_df).collect()}
    assert got == brute_components(edges)
    depth = {r[0]: r[1] for r in shortest_depth_from_roots(edges_df).collect()}
    assert depth == brute_depth(edges)


def test_delay_quantiles_rank_bound(spark, sf01):
    delays = payment_delays(load_silver(spark, sf01))
    values = sorted(r[0] for r in delays.collect())
    n = len(values)
    for q, population, d in delay_quantiles(delays).collect():
        assert population == n
        target = -(-q * n // 1)
        ranks = [i + 1 for i, v in enumerate(values) if v == d]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_referrers_bounds(spark, sf01):
    referrals = load_silver(spark, sf01)["user_referrals"]
    ids = [r[0] for r in referrals.where("referrer_id is not null").select("referrer_id").collect()]
    n = len(ids)
    exact = defaultdict(int)
    for i in ids:
        exact[i] += 1
    got = {r[0]: r[1] for r in top_referrers(referrals).collect()}
    for ref, count in exact.items():
        if count >= 0.01 * n:
            assert ref in got
        if count < 0.005 * n:
            assert ref not in got
    for ref, est in got.items():
        assert abs(est - exact[ref]) <= 0.005 * n

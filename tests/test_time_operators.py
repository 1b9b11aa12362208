"""As-of joins, medians and spans against plain-Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import tempfile

from rewardlens.operators.medians import exact_medians
from rewardlens.operators.sequence import as_of_join
from rewardlens.plans import summaries

from oracle_compare import duck

T0 = dt.datetime(2024, 1, 1)


def test_as_of_join_matches_a_search(spark):
    draw = random.Random(5)
    at = lambda: T0 + dt.timedelta(minutes=draw.randrange(200))
    events = [(draw.choice(["a", "a", "a", "b", None]), draw.choice([None, at(), at(), at()]), k) for k in range(500)]
    facts = [(draw.choice(["a", "a", "b", "c", None]), at(), k) for k in range(300)]
    got = as_of_join(spark.createDataFrame(facts, "key string, asked timestamp, fact long"), spark.createDataFrame(events, "key string, at timestamp, line long"),
                     "key", "asked", "at", "line", {"line": "found"}).collect()
    expected = {k: max(((e[1], e[2]) for e in events if e[0] == key and e[1] is not None and e[1] <= asked), default=(None, None))[1] for key, asked, k in facts}
    assert {r["fact"]: r["found"] for r in got} == expected and len(got) == len(facts)


def test_medians_match_a_sort(spark):
    draw = random.Random(6)
    groups = {"even": [draw.randrange(-10**6, 10**14) for _ in range(400)], "odd": [draw.randrange(50) for _ in range(401)],
              "one": [-7], None: [2**40, 2**40, 5], "none": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = {r[0]: r[1] for r in exact_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items() if values != [None]}


def test_span_estimates_stay_within_five_percent(spark, sf01):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/months"
    got = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.active_referrers_by_span(spark, sf01, store).collect()}
    expected = {r[:2]: r[2:] for r in duck(sf01, summaries.ACTIVE_REFERRERS_BY_SPAN_SQL)[1]}
    assert got.keys() == expected.keys()
    for span, (referrals, referrers) in expected.items():
        assert got[span][0] == referrals and abs(got[span][1] - referrers) <= 0.05 * referrers

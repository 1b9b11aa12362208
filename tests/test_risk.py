"""The learned risk score ranks held-out referrals better than chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from rewardlens.plans import audits, network, risk
from rewardlens.plans.cleaning import load_silver
from rewardlens.plans.rules import resolve_as_of


def test_risk_model_held_out(spark, sf01):
    features = risk.risk_features(load_silver(spark, sf01), resolve_as_of("2024-07-01")).cache()
    model = risk.fit_risk_model(features)
    assert risk.held_out_auc(model, features) > 0.6
    scored = risk.score(model, features)
    stats = scored.agg(F.count(F.lit(1)), F.countDistinct("referral_id"), F.min("risk_score"),
                       F.max("risk_score")).first()
    assert stats[0] == stats[1] == features.count()
    assert 0.0 <= stats[2] <= stats[3] <= 1.0
    held = features.agg(F.avg(F.col("held_out").cast("double"))).first()[0]
    assert 0.1 < held < 0.3


def test_summary_agrees_with_review_and_networks(spark, odd):
    found = {r["referrer_id"]: r for r in risk.referrer_risk_summary(spark, odd, "2024-07-01").collect()}
    review = audits.referrer_review_summary(spark, odd, "2024-07-01").collect()
    sizes = {r["node_id"]: r["component_size"] for r in network.referral_network_components(spark, odd).collect()}
    assert len(found) == len(review) > 1
    for row in review:
        mine = found[row["referrer_id"]]
        assert tuple(row)[1:] == tuple(mine)[1:6]
        assert mine["network_size"] == sizes.get(row["referrer_id"])
        assert 0 <= mine["mean_risk"] <= 1
    judged = [(r["mean_risk"], r["invalid"], r["referrals"] - r["invalid"]) for r in found.values()]
    on_invalid = sum(m * i for m, i, _ in judged) / sum(i for _, i, _ in judged)
    on_valid = sum(m * v for m, _, v in judged) / sum(v for _, _, v in judged)
    assert on_invalid >= on_valid


def test_without_referrals_there_is_no_summary(spark, odd):
    silver = load_silver(spark, odd)
    assert risk.referrer_risk({**silver, "user_referrals": silver["user_referrals"].limit(0)}, "2024-07-01").isEmpty()

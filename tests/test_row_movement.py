"""Full referral rows move between tasks only for the joins that need them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rewardlens.operators.lookup import lookup
from rewardlens.plans import enrich, identity, report, risk
from rewardlens.plans.rules import resolve_as_of


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast, with every column named."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.debug.maxToStringFields": "500"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def moves_of(df, column: str, capsys) -> int:
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    capsys.readouterr()
    df.explain("formatted")
    return sum(column in found for found in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out))


def test_full_rows_move_for_deduplication_payment_catalogues_and_referrer(large_tables, odd, capsys):
    master = enrich.master_report(large_tables, odd)
    assert moves_of(master, "referee_phone", capsys) == 5


def test_numbering_moves_no_full_rows(large_tables, odd, capsys):
    numbered = report.with_referral_ids(report.load_silver(large_tables, odd)["user_referrals"])
    assert moves_of(numbered, "referee_phone", capsys) == 1


def test_referral_columns_stay_out_of_the_report_s_payment_and_referrer_joins(large_tables, write_extracts, capsys):
    silver = report.load_silver(large_tables, write_extracts())
    numbered = {**silver, "user_referrals": report.with_referral_ids(silver["user_referrals"])}
    # the first table's: deduplication and two catalogues
    assert [moves_of(part, "referee_phone", capsys) for part in report.report_parts(numbered)] == [3, 0, 0]


def test_facts_without_a_key_are_dealt_out(large_tables):
    facts = large_tables.range(0, 4000, 1, 4).selectExpr("id", "if(id % 4 = 0, cast(id as string), null) as k")
    found = lookup(facts, large_tables.createDataFrame([(None, "none"), ("8", "eight")], "k string, name string"), "k", "k", ["name"], often_null=True)
    by_task = found.where("k is null").groupBy(F.spark_partition_id()).count().collect()
    assert len(by_task) > 1 and sum(r["count"] for r in by_task) == 3000
    names = {(r["k"], r["name"]): r["count"] for r in found.where("k is null or name is not null").groupBy("k", "name").count().collect()}
    assert names == {(None, "none"): 3000, ("8", "eight"): 1} and found.count() == 4000


def test_edited_forms_of_names_move_once(large_tables, capsys):
    names = large_tables.createDataFrame([("club", "made up name", 1)], "club string, name string, id long")
    assert moves_of(identity.name_links(names), "form", capsys) == 1


def test_risk_features_visit_payments_once(large_tables, write_extracts, capsys):
    features = risk.risk_features(report.load_silver(large_tables, write_extracts()), resolve_as_of("2024-07-01"))
    # deduplication, two catalogues, payment, referrer and referee
    assert moves_of(features, "updated_at", capsys) == 6

"""Management summaries of the verdicts and of referrer activity."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.functions import month_start, title_case
from rewardlens.plans.cleaning import load_silver
from rewardlens.plans.enrich import build_master
from rewardlens.plans.rules import FACTS, inputs_of, resolve_as_of, verdict_expr, with_facts, with_verdict
from rewardlens.plans.silver_sql import title, with_judged, with_silver

SKETCH_BITS = 14     # 2^14 registers: a standard error of 0.8%


def subtotals(judged: DataFrame) -> DataFrame:
    """Referral and possible-fraud counts by club, month and source, with every subtotal and the grand total.

    Rows are counted by all three first, so the eight ways to sum run over the few combinations.
    """
    keys = ("referrer_homeclub", "month", "referral_source")
    counts = judged.groupBy("referrer_homeclub", month_start("referral_at_local").alias("month"), title_case("referral_source").alias("referral_source")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_business_logic_valid")).alias("bad"))
    summed = [(F.grouping(k) == 1).alias(name) for k, name in zip(keys, ("all_clubs", "all_months", "all_sources"))]
    return counts.cube(*keys).agg(*summed, F.sum("n").alias("referrals"), F.sum("bad").alias("invalid")).withColumn(
        "invalid_share", F.col("invalid") / F.col("referrals"))


def verdict_subtotals(spark: SparkSession, folder: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Possible-fraud counts by home club, month and referral source together, with all subtotals."""
    needed = inputs_of(FACTS) | {"referrer_homeclub", "referral_source", "referral_at_local"}
    return subtotals(with_verdict(build_master(load_silver(spark, folder), columns=needed), resolve_as_of(as_of)))


def verdict_lapses(master: DataFrame) -> DataFrame:
    """Valid verdicts that rest on the referrer's membership, and the last day each one holds."""
    facts = with_facts(master, _dt.date.min)
    lapsed = facts.withColumn("active", F.lit(True)).withColumn("valid", verdict_expr()).withColumn("active", F.lit(False)).where(
        F.col("valid") & ~verdict_expr() & F.col("membership_expired_date").isNotNull())
    return lapsed.select("referral_id", "referrer_id", F.to_date("membership_expired_date").alias("valid_until"))


def verdict_lapse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid verdicts that turn into possible fraud merely because the referrer's membership runs out."""
    return verdict_lapses(build_master(load_silver(spark, folder), columns=inputs_of(FACTS) | {"referrer_id"}))


def write_monthly_activity(referrals: DataFrame, store: str) -> None:
    """Store one row per month (UTC): its referrals and a sketch of the members who made them."""
    dated = referrals.where("referrer_id is not null and referral_at is not null")
    dated.groupBy(month_start("referral_at").alias("month")).agg(
        F.count(F.lit(1)).alias("referrals"), F.hll_sketch_agg("referrer_id", SKETCH_BITS).alias("referrers")
    ).write.mode("overwrite").parquet(store)


def referrers_by_span(monthly: DataFrame) -> DataFrame:
    """Referrals and about how many different members made them, for every span of stored months.

    Each first month's spans grow by one month's sketch at a time.  Work grows with the
    square of the number of months, whatever the number of referrals.
    """
    first = monthly.select(F.col("month").alias("first_month"))
    longer = Window.partitionBy("first_month").orderBy("month")
    spans = monthly.join(first, F.col("month") >= F.col("first_month"))
    return spans.select("first_month", F.col("month").alias("last_month"), F.sum("referrals").over(longer).alias("referrals"),
                        F.hll_sketch_estimate(F.hll_union_agg("referrers").over(longer)).alias("referrers"))


def active_referrers_by_span(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """How many different members referred someone in any span of months, from small stored monthly summaries."""
    write_monthly_activity(load_silver(spark, folder)["user_referrals"], store)
    return referrers_by_span(spark.read.parquet(store))


# DuckDB statements of the summaries (verdicts for the audit date 2024-07-01).
VERDICT_SUBTOTALS_SQL = with_judged(f"""SELECT referrer_homeclub, month, referral_source, grouping(referrer_homeclub) = 1 AS all_clubs,
  grouping(month) = 1 AS all_months, grouping(referral_source) = 1 AS all_sources, count(*) AS referrals,
  count(*) FILTER (NOT is_business_logic_valid) AS invalid, count(*) FILTER (NOT is_business_logic_valid) / count(*) AS invalid_share
FROM (SELECT referrer_homeclub, CAST(date_trunc('month', referral_at_local) AS DATE) AS month, {title('referral_source')} AS referral_source,
  is_business_logic_valid FROM judged)
GROUP BY CUBE (referrer_homeclub, month, referral_source)""")

VERDICT_LAPSE_DATES_SQL = with_judged("""SELECT referral_id, referrer_id, CAST(membership_expired_date AS DATE) AS valid_until FROM judged
WHERE rewarded AND succeeded AND linked AND paid AND new AND after AND same_month AND not_deleted AND granted AND membership_expired_date IS NOT NULL""")

# The exact figures that the sketches estimate.
ACTIVE_REFERRERS_BY_SPAN_SQL = with_silver(""", dated AS (SELECT referrer_id, CAST(date_trunc('month', referral_at) AS DATE) AS month
  FROM s_user_referrals WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL), months AS (SELECT DISTINCT month FROM dated)
SELECT a.month AS first_month, b.month AS last_month, count(*) AS referrals, count(DISTINCT referrer_id) AS referrers
FROM months a JOIN months b ON a.month <= b.month JOIN dated d ON d.month BETWEEN a.month AND b.month GROUP BY ALL""")

"""Estimates for very large extracts: payment-delay quantiles and top referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.lookup import lookup
from rewardlens.plans.cleaning import load_silver
from rewardlens.plans.enrich import with_effective_transaction, with_latest_log

QUANTILES = (0.5, 0.9, 0.99)


def payment_delays(silver: dict[str, DataFrame]) -> DataFrame:
    """Hours from each referral instant to its matched payment instant (negative when paid first)."""
    r = with_effective_transaction(with_latest_log(silver["user_referrals"], silver["user_referral_logs"]))
    paid = silver["paid_transactions"].withColumn("__matched", F.lit(True))
    r = lookup(r, paid, "effective_transaction_id", "transaction_id",
               {"transaction_at": "payment_at", "__matched": "matched"})
    return r.where(F.col("matched") & F.col("referral_at").isNotNull() & F.col("payment_at").isNotNull()).select(
        ((F.unix_micros("payment_at") - F.unix_micros("referral_at")) / 3.6e9).alias("delay_hours"))


def delay_quantiles(delays: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One aggregate: the exact population and approximate quantiles (rank error about n / accuracy)."""
    agg = delays.groupBy().agg(
        F.count(F.lit(1)).alias("population"),
        F.percentile_approx("delay_hours", list(quantiles), accuracy).alias("q"),
    )
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("q").alias("delay_hours"))
    return agg.select("population", F.inline(rows)).select(
        "quantile", F.col("population").cast("bigint"), "delay_hours")


def approx_payment_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quantiles of hours from referral to its joining payment."""
    return delay_quantiles(payment_delays(load_silver(spark, folder)))


def top_referrers(referrals: DataFrame, share: float = 0.0075) -> DataFrame:
    """Referrers holding at least ``share`` of all referrals with a referrer.

    Counts are exact (pre-aggregated per partition before the shuffle, so a
    busy referrer collapses map-side); the default cut-off sits between the
    must-report level of 1% and the must-not-report level of 0.5%.
    """
    keyed = referrals.where(F.col("referrer_id").isNotNull())
    counts = keyed.groupBy("referrer_id").agg(F.count(F.lit(1)).alias("referrals"))
    total = keyed.groupBy().agg(F.count(F.lit(1)).alias("n")).withColumn("__one", F.lit(1))
    return (
        counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
        .where(F.col("referrals") >= F.col("n") * share)
        .select("referrer_id", F.col("referrals").cast("bigint"))
    )


def approx_top_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """The referrers bringing the largest shares of referrals."""
    return top_referrers(load_silver(spark, folder)["user_referrals"])

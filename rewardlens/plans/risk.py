"""A learned fraud-risk score per referral, as a complement to the fixed rules.

There is no ground truth for fraud, so the rule verdict serves as the label
(weak supervision): a logistic regression learns how referral *behaviour*
relates to being judged possible fraud, and its probability is a graded risk
score that also ranks referrals the rules treat alike.  The features describe
history: how busy the referrer is, how many referrals claim the same payment,
whether the referee is already a member, how the referral was sourced, how long
it stayed open, and how long the payment took.  The rules also look at the
payment, but only at whether it came later and in the same month.

Training is Spark ML (distributed gradient descent over partitions) on features
that are checkpointed once, so its passes never repeat the joins.  A
deterministic hash of the referral id holds out a fifth of the referrals for
evaluation.
"""

from __future__ import annotations

import datetime as _dt
from collections import ChainMap

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.graph import connected_components
from rewardlens.operators.lookup import lookup
from rewardlens.operators.packing import unpacked
from rewardlens.plans.cleaning import load_silver
from rewardlens.plans.enrich import packed_master, packed_table, with_effective_transaction, with_latest_log
from rewardlens.plans.network import referral_edges
from rewardlens.plans.rules import resolve_as_of, with_verdict
from rewardlens.session import checkpoint_dir

FEATURES = (
    "log_referrer_referrals", "log_claims_on_payment", "log_delay", "has_delay", "log_open",
    "referee_is_member", "source_lead", "source_signup", "source_draft", "source_other", "lead_online",
)
HOLDOUT_BUCKETS = 5


def _flag(c):
    return F.coalesce(c, F.lit(False)).cast("double")


def _signed_log(hours: Column) -> Column:
    """Logarithm of a span's length with the span's sign; a missing span counts as 0."""
    return F.coalesce(F.signum(hours) * F.log1p(F.abs(hours)), F.lit(0.0))


def risk_features(silver: dict[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """One row per referral: behaviour features, the rule label, the hold-out flag, claims and reward days.

    Referrals per referrer and per payment are counted on the silver referrals and
    logs alone, so the join of all seven tables runs once.  The claims on a payment are put
    beside it first, so the wide rows visit the payments once.
    """
    referrals = packed_table(silver, "user_referrals")
    per_referrer = referrals.groupBy("referrer_id").agg(F.count(F.lit(1)).alias("referrer_referrals"))
    claimed = with_effective_transaction(with_latest_log(referrals, packed_table(silver, "user_referral_logs")))
    per_payment = claimed.where(F.col("effective_transaction_id").isNotNull()).groupBy("effective_transaction_id").agg(
        F.count(F.lit(1)).alias("claims"))
    payments = packed_table(silver, "paid_transactions").withColumn("payment_at", F.col("transaction_at")).join(
        per_payment, F.col("transaction_id") == F.col("effective_transaction_id"), "full")
    payments = payments.withColumn("transaction_id", F.coalesce("transaction_id", "effective_transaction_id"))
    members = packed_table(silver, "user_logs").select("user_id", F.lit(True).alias("is_member"))
    m = with_verdict(packed_master(ChainMap({"paid_transactions": payments}, silver), ("referral_at", "updated_at"),
                                   of_payment=("payment_at", "claims")), as_of)
    m = lookup(m, per_referrer, "referrer_id", "referrer_id", ["referrer_referrals"])
    m = unpacked(lookup(m, members, "referee_id", "user_id", ["is_member"], null_safe=False))
    delay = (F.unix_micros("payment_at") - F.unix_micros("referral_at")) / 3.6e9
    open_hours = (F.unix_micros("updated_at") - F.unix_micros("referral_at")) / 3.6e9
    src = F.col("referral_source")
    return m.select(
        "referral_id", "referrer_id",
        F.log1p(F.coalesce("referrer_referrals", F.lit(0))).alias("log_referrer_referrals"),
        F.log1p(F.coalesce("claims", F.lit(0))).alias("log_claims_on_payment"),
        _signed_log(delay).alias("log_delay"),
        _flag(delay.isNotNull()).alias("has_delay"),
        _signed_log(open_hours).alias("log_open"),
        _flag(F.col("is_member")).alias("referee_is_member"),
        _flag(src == "Lead").alias("source_lead"),
        _flag(src == "User Sign Up").alias("source_signup"),
        _flag(src == "Draft Transaction").alias("source_draft"),
        _flag(~src.isin("Lead", "User Sign Up", "Draft Transaction") | src.isNull()).alias("source_other"),
        _flag(F.col("source_category") == "Online").alias("lead_online"),
        (~F.col("is_business_logic_valid")).cast("double").alias("label"),
        (F.pmod(F.xxhash64("referral_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
        F.coalesce("claims", F.lit(0)).alias("claims"), F.coalesce("num_reward_days", F.lit(0)).alias("reward_days"),
    )


def fit_risk_model(features: DataFrame, max_iter: int = 50) -> PipelineModel | None:
    """Fit scaler and logistic regression on the rows not held out; None if there are none."""
    training = features.where(~F.col("held_out"))
    if training.isEmpty():
        return None
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])
    return pipeline.fit(training)


def with_risk(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``risk_score``, from 0 to 1; without a model every referral gets 0.5."""
    if model is None:
        return features.withColumn("risk_score", F.lit(0.5))
    return model.transform(features).withColumn("risk_score", vector_to_array("probability")[1])


def score(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    return with_risk(model, features).select(
        "referral_id", "referrer_id", "risk_score", F.col("label").cast("boolean").alias("rule_invalid"), "held_out")


def held_out_auc(model, features: DataFrame) -> float:
    """Area under the ROC curve on the held-out referrals."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(features.where(F.col("held_out"))))


def _kept_features(silver: dict[str, DataFrame], as_of) -> DataFrame:
    checkpoint_dir(silver["user_referrals"].sparkSession)
    return risk_features(silver, resolve_as_of(as_of)).checkpoint()


def referral_fraud_risk_model(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Risk score per referral from a model trained on referral history."""
    features = _kept_features(load_silver(spark, folder), as_of)
    return score(fit_risk_model(features), features)


def referrer_risk(silver: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Per referrer, the figures to rank them by for manual review.

    ``referrals``, those judged ``invalid`` and their share, ``shared_claims`` (referrals
    on a payment that another referral also claims), reward days promised on invalid
    referrals, ``network_size`` (ids linked to the referrer by referrals; null for one who
    referred nobody known) and ``mean_risk``.  Referrals without a referrer form one row.
    """
    features = _kept_features(silver, as_of)
    invalid = F.col("label") == 1
    per_referrer = with_risk(fit_risk_model(features), features).groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referrals"), F.count_if(invalid).alias("invalid"),
        F.avg(invalid.cast("double")).alias("invalid_share"), F.count_if(F.col("claims") > 1).alias("shared_claims"),
        F.sum(F.when(invalid, F.col("reward_days")).otherwise(0)).cast("bigint").alias("invalid_reward_days"),
        F.avg("risk_score").alias("mean_risk"))
    networks = connected_components(referral_edges(silver["user_referrals"]))
    sized = lookup(per_referrer, networks, "referrer_id", "node_id", {"component_size": "network_size"}, null_safe=False)
    return sized.select("referrer_id", "referrals", "invalid", "invalid_share", "shared_claims", "invalid_reward_days",
                        "network_size", "mean_risk")


def referrer_risk_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Mean fraud risk and network size per referrer, beside the review figures."""
    return referrer_risk(load_silver(spark, folder), as_of)

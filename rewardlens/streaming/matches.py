"""Referrals matched with their payments while both arrive as streams.

Both streams feed one query, so one checkpoint says how far each has come.  A batch
cleans its rows of either kind and stores those whose id no earlier batch stored, matched
or not.  New referrals are then matched with all stored payments, and new payments with the
referrals stored before.  Batch ``k`` writes only its own part of each table, so a batch
that is repeated after a stop writes the same matches again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.dedup import drop_internal
from rewardlens.plans.cleaning import SPECS, clean_table
from rewardlens.plans.silver_sql import with_silver
from rewardlens.sources.bronze import apply_reader_tokens
from rewardlens.streaming.upsert import MERGE, merge_first_wins, read_store, stored_before

WINDOW = _dt.timedelta(days=30)
KEPT = {"user_referrals": ("referral_id", "transaction_id", "referral_at"),
        "paid_transactions": ("transaction_id", "transaction_at", "transaction_status")}
MATCH_COLUMNS = ("referral_id", "transaction_id", "referral_at", "transaction_at", "transaction_status")


def pairs(referrals: DataFrame, payments: DataFrame, window: _dt.timedelta = WINDOW) -> DataFrame:
    """Referrals with the payment they name, if it came within ``window`` after them."""
    found = referrals.join(payments, "transaction_id")
    wait = F.col("transaction_at") - F.col("referral_at")
    return found.where((wait >= F.lit(_dt.timedelta(0))) & (wait <= F.lit(window))).select(*MATCH_COLUMNS)


def match_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Store one batch of tagged raw rows and the matches it completes."""
    spark, fresh = batch.sparkSession, {}
    for name, columns in KEPT.items():
        raw = batch.where(F.col("table_name") == name).select(f"{name}.*")
        cleaned = drop_internal(clean_table(apply_reader_tokens(raw), SPECS[name])).select(*columns)
        fresh[name] = merge_first_wins(spark, cleaned, f"{store}/{name}", SPECS[name].key, batch_id)
    found = pairs(fresh["user_referrals"], fresh["paid_transactions"])
    payments, referrals = stored_before(spark, f"{store}/paid_transactions", batch_id), stored_before(spark, f"{store}/user_referrals", batch_id)
    if payments is not None:
        found = found.unionByName(pairs(fresh["user_referrals"], payments)).unionByName(pairs(referrals, fresh["paid_transactions"]))
    found.write.mode("overwrite").parquet(f"{store}/matches/{MERGE}={batch_id}")


def run_match_stream(spark: SparkSession, landings: dict[str, str], store: str, checkpoint: str, files_per_batch: int = 1):
    """Process every file in the two ``landings`` (by table name) now and stop."""
    streams = None
    for name in KEPT:
        schema = spark.read.parquet(landings[name]).schema
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landings[name])
        tagged = rows.select(F.lit(name).alias("table_name"), F.struct(*rows.columns).alias(name))
        streams = tagged if streams is None else streams.unionByName(tagged, allowMissingColumns=True)
    query = (streams.writeStream.foreachBatch(lambda batch, k: match_batch(batch, store, k))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_matches(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, f"{store}/matches").select(*MATCH_COLUMNS)


# DuckDB statement: the batch join of the cleaned tables.
MATCHES_SQL = with_silver("""SELECT r.referral_id, r.transaction_id, r.referral_at, p.transaction_at, p.transaction_status
FROM s_user_referrals r JOIN s_paid_transactions p USING (transaction_id)
WHERE p.transaction_at BETWEEN r.referral_at AND r.referral_at + INTERVAL 720 HOUR""")

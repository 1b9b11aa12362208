"""Payments counted by hour while they stream in, late ones set aside.

A payment is late when its time is over a day before the latest time on any earlier line
of the extract.  That depends on the extract alone, not on where a batch ends.  Batch
``k`` writes only its own part of three tables: the late rows, the transaction ids first
seen in an hour, and the latest time so far.  It reads only parts before ``k``, so a
batch that is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import parse_utc
from rewardlens.operators.sequence import prior_max
from rewardlens.plans.silver_sql import with_silver
from rewardlens.session import finished_parts
from rewardlens.sources.bronze import ORDER_COLUMN, apply_reader_tokens
from rewardlens.streaming.upsert import MERGE, read_finished, read_store

LATENESS = _dt.timedelta(hours=24)


def count_payments(batch: DataFrame, store: str, batch_id: int, lateness: _dt.timedelta = LATENESS) -> None:
    """Add one batch of raw payments to the stored hours."""
    spark = batch.sparkSession
    rows = apply_reader_tokens(batch).select("transaction_id", parse_utc("transaction_at").alias("at"), ORDER_COLUMN).where("at is not null")
    earlier = [k for k in finished_parts(spark, f"{store}/latest", MERGE) if k < batch_id]
    latest = spark.read.parquet(f"{store}/latest/{MERGE}={earlier[-1]}").first()[0] if earlier else None
    seen = prior_max(rows, "at", "in_batch").withColumn("before", F.greatest("in_batch", F.lit(latest).cast("timestamp")))
    hour = F.date_trunc("hour", "at").alias("hour")
    late = F.coalesce(F.col("before") - F.col("at") > F.lit(lateness), F.lit(False))
    seen.where(late).select("transaction_id", "at", ORDER_COLUMN, hour).write.mode("overwrite").parquet(f"{store}/late/{MERGE}={batch_id}")
    fresh = seen.where(~late).select(hour, "transaction_id").distinct()
    known = read_finished(spark, f"{store}/on_time", MERGE, batch_id)
    if known is not None:
        known = known.select(F.col("hour").alias("h"), F.col("transaction_id").alias("t"))
        if latest is not None:      # hours before this one take no more payments
            known = known.where(F.col("h") >= F.date_trunc("hour", F.lit(latest) - F.lit(lateness)))
        fresh = fresh.join(known, (F.col("hour") == F.col("h")) & F.col("transaction_id").eqNullSafe(F.col("t")), "left_anti")
    fresh.write.mode("overwrite").parquet(f"{store}/on_time/{MERGE}={batch_id}")
    rows.agg(F.greatest(F.max("at"), F.lit(latest).cast("timestamp")).alias("latest")).write.mode("overwrite").parquet(f"{store}/latest/{MERGE}={batch_id}")


def run_payment_hours(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int = 1):
    """Process every file in ``landing`` now (in batches of ``files_per_batch``) and stop."""
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (stream.writeStream.foreachBatch(lambda batch, k: count_payments(batch, store, k))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_late_payments(spark: SparkSession, store: str) -> DataFrame:
    """The payments that came too late to be counted."""
    return read_store(spark, f"{store}/late")


def read_payment_hours(spark: SparkSession, store: str) -> DataFrame:
    """Per hour, the payments counted and the late rows set aside."""
    counted = read_store(spark, f"{store}/on_time").groupBy("hour").agg(F.count("transaction_id").alias("payments"))
    late = read_late_payments(spark, store).groupBy("hour").agg(F.count(F.lit(1)).alias("late_rows"))
    return counted.join(late, "hour", "full").select("hour", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("payments", "late_rows")])


# DuckDB statement: the running latest time along the whole extract.
PAYMENT_HOURS_SQL = with_silver(""", dated AS (SELECT transaction_id, transaction_at AS paid_at, line_no FROM t_paid_transactions WHERE transaction_at IS NOT NULL),
seen AS (SELECT *, max(paid_at) OVER (ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM dated),
marked AS (SELECT *, coalesce(latest - paid_at > INTERVAL 24 HOUR, false) AS late FROM seen)
SELECT date_trunc('hour', paid_at) AS hour, count(DISTINCT transaction_id) FILTER (NOT late) AS payments, count(*) FILTER (late) AS late_rows
FROM marked GROUP BY ALL""")

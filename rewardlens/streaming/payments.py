"""Payments cleaned as they stream in, each transaction id stored once.

Every micro-batch is cleaned as the payment cleaner does it (typed, first row of each
transaction id) and merged into a store in which the first version of an id wins,
however late a repeat arrives.  Batch ``k`` writes only its own part of the store, so a
batch that is repeated after a stop leaves the same table.  A store belongs to one
checkpoint folder, whose batch numbers it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.plans.cleaning import SPECS, clean_table
from rewardlens.sources.bronze import apply_reader_tokens
from rewardlens.streaming.upsert import merge_first_wins, read_store


def run_payment_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1):
    """Process every file in ``landing`` now (in batches of ``files_per_batch``) and stop."""
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_table(apply_reader_tokens(batch), SPECS["paid_transactions"], keep_order=False)
        merge_first_wins(batch.sparkSession, cleaned, output, "transaction_id", batch_id)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_payments(spark: SparkSession, output: str) -> DataFrame:
    return read_store(spark, output).select(*SPECS["paid_transactions"].columns)

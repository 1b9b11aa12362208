"""Each referral's latest log, kept current while log rows stream in.

Every micro-batch is cleaned as the log cleaner does it and merged into a store in which
the first row of a log id wins.  The latest log of each referral among the batch's new
rows then goes to a second store.  Reading that store keeps the best row per referral (a
missing time first, then the later time, then the larger ``line_no``), so a batch that is
repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.operators.dedup import drop_internal
from rewardlens.plans.cleaning import SPECS, clean_table
from rewardlens.plans.enrich import latest_logs
from rewardlens.sources.bronze import apply_reader_tokens
from rewardlens.streaming.upsert import MERGE, merge_first_wins, read_store

LOG_COLUMNS = ("user_referral_id", "id", "source_transaction_id", "created_at", "is_reward_granted")


def run_latest_log_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                          files_per_batch: int = 1):
    """Process every file in ``landing`` now (in batches of ``files_per_batch``) and stop."""
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = drop_internal(clean_table(apply_reader_tokens(batch), SPECS["user_referral_logs"]))
        fresh = merge_first_wins(batch.sparkSession, cleaned, f"{store}/rows", "id", batch_id)
        drop_internal(latest_logs(fresh)).write.mode("overwrite").parquet(f"{store}/latest/{MERGE}={batch_id}")

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_latest_logs(spark: SparkSession, store: str) -> DataFrame:
    """The current latest log per referral."""
    return latest_logs(read_store(spark, f"{store}/latest")).select(*LOG_COLUMNS)

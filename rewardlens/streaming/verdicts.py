"""Referrals judged as they stream in, against the other six tables read whole.

The six lookup tables are cleaned and staged as Parquet before the stream
starts, so each micro-batch joins against fixed files instead of recomputing
their deduplication.  Each referral id is judged once, from its first row: verdicts
are merged into a store in which the first one of an id wins, and a batch that is
repeated after a stop overwrites its own part.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from rewardlens.plans.cleaning import SPECS, clean_table, silver_tables
from rewardlens.plans.enrich import build_master, first_lead_rows, latest_logs
from rewardlens.plans.rules import FACTS, inputs_of, resolve_as_of, with_verdict
from rewardlens.sources.bronze import apply_reader_tokens, load_bronze
from rewardlens.sources.sinks import write_table
from rewardlens.streaming.upsert import merge_first_wins, read_store

LOOKUP_TABLES = ("user_referral_logs", "user_logs", "paid_transactions", "lead_logs", "referral_rewards",
                 "user_referral_statuses")


def stage_lookups(spark: SparkSession, folder: str, staging: str) -> dict[str, DataFrame]:
    """Clean the six lookup tables once and read them back from ``staging``.

    Of logs and leads only the row that a referral takes is kept, so that batches don't pick it again from all.
    """
    silver = silver_tables(load_bronze(spark, folder, names=LOOKUP_TABLES), keep_order=True)
    silver |= {"user_referral_logs": latest_logs(silver["user_referral_logs"]), "lead_logs": first_lead_rows(silver["lead_logs"])}
    staged = {}
    for name, df in silver.items():
        write_table(df, f"{staging}/{name}")
        staged[name] = spark.read.parquet(f"{staging}/{name}")
    return staged


def run_verdict_stream(spark: SparkSession, landing: str, folder: str, staging: str, output: str,
                       checkpoint: str, as_of=None, files_per_batch: int = 1):
    """Judge every referral file in ``landing`` now and stop; lookups come from ``folder``."""
    audit_date = resolve_as_of(as_of)
    lookups = stage_lookups(spark, folder, staging)
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def judge(batch: DataFrame, batch_id: int) -> None:
        referrals = clean_table(apply_reader_tokens(batch), SPECS["user_referrals"])
        master = build_master({**lookups, "user_referrals": referrals}, columns=inputs_of(FACTS))
        verdicts = with_verdict(master, audit_date).select("referral_id", "is_business_logic_valid")
        merge_first_wins(batch.sparkSession, verdicts, output, "referral_id", batch_id)

    query = (stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    return read_store(spark, output).select("referral_id", "is_business_logic_valid")

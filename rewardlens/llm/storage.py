"""Intermediate tables in the folder that the cluster shares between executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rewardlens.session import CHECKPOINT_CONF, checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name for this run under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    if not spark.conf.get(CHECKPOINT_CONF, None) and spark.sparkContext.master.startswith("local["):
        spark.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="run-"))
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps and retries start from the files."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

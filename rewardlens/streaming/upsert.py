"""Merging successive raw extracts into stored silver tables and a stored report.

Raw rows arrive as consecutive ``line_no`` ranges.  Stored tables are Parquet
folders partitioned by merge number: merge ``k`` writes only its own
partition, holding the keys that no earlier merge stored, so the first
version of a key always wins and no key is stored twice.  Rewriting a
partition is an overwrite of that partition alone, so repeating merge ``k``,
or resuming it after a stop, leaves the same table.

The stored report is kept as changes (``v=k``): merge ``k`` recomputes only the
referrals its new rows can affect (new referrals, and referrals whose latest log,
payment, referrer, lead, status or reward just appeared) and writes only their rows.
The newest row of a referral counts.

Readers skip every folder whose write has not finished, so a merge that is under way
or was stopped is never seen half done.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.dedup import keys_only, normalized_key, top_one
from rewardlens.operators.lookup import lookup
from rewardlens.operators.sequence import sequence_ids
from rewardlens.plans.cleaning import SPECS, clean_table
from rewardlens.plans.enrich import build_master, with_effective_transaction, with_latest_log
from rewardlens.plans.jobs import cached
from rewardlens.plans.report import ID_START, REPORT_COLUMNS, finalise, with_referral_ids
from rewardlens.plans.rules import resolve_as_of, with_rule_flags
from rewardlens.session import finished_parts
from rewardlens.sources.bronze import ORDER_COLUMN, TABLE_NAMES, apply_reader_tokens

MERGE = "merge"
VERSION = "v"


def read_finished(spark: SparkSession, store: str, name: str, before: int | None = None) -> DataFrame | None:
    """Rows of all finished parts of a store (those numbered under ``before``), or None without any."""
    parts = [k for k in finished_parts(spark, store, name) if before is None or k < before]
    return spark.read.option("basePath", store).parquet(*[f"{store}/{name}={k}" for k in parts]) if parts else None


def stored_before(spark: SparkSession, store: str, merge_id: int) -> DataFrame | None:
    """Rows stored by merges before ``merge_id`` (None when nothing is stored yet)."""
    df = read_finished(spark, store, MERGE, merge_id)
    return None if df is None else df.drop(MERGE)


def merge_first_wins(spark: SparkSession, rows: DataFrame, store: str, key: str, merge_id: int) -> DataFrame:
    """Store the rows whose key no earlier merge stored, as partition ``merge_id``.

    ``rows`` must hold one row per key already (a cleaned range).  Returns the
    rows this merge added, read back.
    """
    earlier = stored_before(spark, store, merge_id)
    fresh = rows
    if earlier is not None:
        filled, missing = normalized_key(rows, key)     # by which cleaned rows are partitioned already
        known = earlier.select(*[c.alias(n) for c, n in zip(normalized_key(earlier, key), ("__known", "__known_null"))])
        fresh = rows.join(known, (filled == known["__known"]) & (missing == known["__known_null"]), "left_anti")
    target = f"{store}/{MERGE}={merge_id}"
    fresh.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Rows of all finished merges; it is an error to read a store without any."""
    df = read_finished(spark, store, MERGE)
    if df is None:
        raise FileNotFoundError(f"no finished merge in {store}")
    return df.drop(MERGE)


def merge_referral_range(spark: SparkSession, raw_range: DataFrame, store: str, merge_id: int) -> DataFrame:
    """Merge one range of raw referrals into the stored silver referral table."""
    cleaned = clean_table(apply_reader_tokens(raw_range), SPECS["user_referrals"], keep_order=True)
    return merge_first_wins(spark, cleaned, store, "referral_id", merge_id)


def read_silver_referrals(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store).select(*SPECS["user_referrals"].columns)


class ReportStore:
    """A stored gold report kept current as raw rows of the seven extracts arrive."""

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date | str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = resolve_as_of(as_of)

    def _silver_path(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def _report_path(self) -> str:
        return f"{self.root}/report"

    def silver(self) -> dict[str, DataFrame]:
        out = {}
        for name in TABLE_NAMES:
            df = read_finished(self.spark, self._silver_path(name), MERGE)
            if df is None:
                empty = self.spark.createDataFrame([], "__x int")
                df = clean_table(apply_reader_tokens(empty.select(
                    *[F.lit(None).cast("string").alias(c) for c in SPECS[name].columns if c not in SPECS[name].added],
                    F.lit(None).cast("bigint").alias(ORDER_COLUMN))), SPECS[name])
            out[name] = df.drop(MERGE) if MERGE in df.columns else df
        return out

    def report(self, before: int | None = None) -> DataFrame | None:
        """The report after all finished merges (those numbered under ``before``)."""
        df = read_finished(self.spark, self._report_path(), VERSION, before)
        return None if df is None else top_one(df, "referral_id", [F.col(VERSION).desc()]).select(*REPORT_COLUMNS)

    def merge(self, arrival: Mapping[str, DataFrame], merge_id: int) -> DataFrame:
        """Merge one arrival of raw rows (any subset of the seven tables) and store the new report."""
        fresh = {}
        for name, raw in arrival.items():
            cleaned = clean_table(apply_reader_tokens(raw), SPECS[name], keep_order=True)
            fresh[name] = merge_first_wins(self.spark, cleaned, self._silver_path(name), SPECS[name].key, merge_id)
        silver = self.silver()
        stored = read_finished(self.spark, self._report_path(), VERSION, merge_id)
        if stored is None:
            self._write(with_referral_ids(silver["user_referrals"]), silver, merge_id)
        else:
            with cached({"keys": self._affected_keys(silver, fresh, self.report(before=merge_id))}) as kept:
                last = stored.agg(F.max("referral_details_id")).first()[0] or ID_START - 1
                known = kept["keys"].where(F.col("__old").isNotNull()).withColumn("referral_details_id", F.col("__old"))
                new = sequence_ids(kept["keys"].where(F.col("__old").isNull()), "referral_details_id", ORDER_COLUMN, last + 1)
                numbered = lookup(silver["user_referrals"], known.unionByName(new), "referral_id", "referral_id", ["referral_details_id"])
                self._write(numbered.where(F.col("referral_details_id").isNotNull()), silver, merge_id)
        return self.report()

    def _write(self, referrals: DataFrame, silver: Mapping[str, DataFrame], merge_id: int) -> None:
        """Store the report rows of the numbered ``referrals`` as change ``merge_id``."""
        master = build_master({**silver, "user_referrals": referrals}, keep=("referral_details_id",))
        target = f"{self._report_path()}/{VERSION}={merge_id}"
        finalise(with_rule_flags(master, self.as_of)).select(*REPORT_COLUMNS).write.mode("overwrite").parquet(target)

    def _affected_keys(self, silver: dict[str, DataFrame], fresh: Mapping[str, DataFrame], previous: DataFrame) -> DataFrame:
        """Keys of the affected referrals, with the id (``__old``) of those that the report holds already."""
        keys = keys_only(silver["user_referrals"], "referral_id", ORDER_COLUMN)
        affected = self._affected(silver, fresh).withColumn("__affected", F.lit(True))
        found = lookup(keys, affected, "referral_id", "__rid", ["__affected"]).where("__affected").drop("__affected")
        return lookup(found, previous, "referral_id", "referral_id", {"referral_details_id": "__old"})

    def _affected(self, silver: dict[str, DataFrame], fresh: Mapping[str, DataFrame]) -> DataFrame:
        """Referral ids whose report row can change because of this arrival's new rows."""
        referrals = silver["user_referrals"]
        eff = with_effective_transaction(with_latest_log(referrals, silver["user_referral_logs"]))
        parts = []

        def via(frame: DataFrame, col: str, new: DataFrame, key: str) -> None:
            keys = new.select(F.col(key).alias("__k"))
            parts.append(frame.join(keys, frame[col].eqNullSafe(keys["__k"]), "left_semi")
                         .select(F.col("referral_id").alias("__rid")))

        if "user_referrals" in fresh:
            parts.append(fresh["user_referrals"].select(F.col("referral_id").alias("__rid")))
        if "user_referral_logs" in fresh:
            via(referrals, "referral_id", fresh["user_referral_logs"], "user_referral_id")
        if "paid_transactions" in fresh:
            via(eff, "effective_transaction_id", fresh["paid_transactions"], "transaction_id")
        if "user_logs" in fresh:
            via(referrals, "referrer_id", fresh["user_logs"], "user_id")
        if "lead_logs" in fresh:
            via(referrals, "referee_id", fresh["lead_logs"], "lead_id")
        if "user_referral_statuses" in fresh:
            via(referrals, "user_referral_status_id", fresh["user_referral_statuses"], "id")
        if "referral_rewards" in fresh:
            via(referrals, "referral_reward_id", fresh["referral_rewards"], "id")
        if not parts:
            return self.spark.createDataFrame([], "__rid string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

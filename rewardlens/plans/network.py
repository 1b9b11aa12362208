"""Referral networks: who referred whom, as a graph over member and referee ids.

Every clean referral with both a referrer and a referee id is an edge.  A
referee who became a member carries the member's user id, so chains and rings
of members referring each other show up as connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.graph import connected_components, downlines, shortest_depth_from_roots
from rewardlens.plans.cleaning import load_silver


def referral_edges(referrals: DataFrame) -> DataFrame:
    return referrals.where(F.col("referrer_id").isNotNull() & F.col("referee_id").isNotNull()).select(
        F.col("referrer_id").alias("src"), F.col("referee_id").alias("dst"))


def referral_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's referral network: the smallest id in its component and the component's size."""
    edges = referral_edges(load_silver(spark, folder)["user_referrals"])
    return connected_components(edges)


def referral_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Referral steps from the nearest original referrer (never referred) to each id."""
    edges = referral_edges(load_silver(spark, folder)["user_referrals"])
    return shortest_depth_from_roots(edges)


def referral_downline(spark: SparkSession, folder: str) -> DataFrame:
    """Per referrer, the people they brought in directly and through others, and the ring they are in, if any."""
    return downlines(referral_edges(load_silver(spark, folder)["user_referrals"]))


def _downline_sql() -> str:
    from rewardlens.plans.silver_sql import with_silver

    return with_silver("""SELECT a AS node_id, count(DISTINCT b) FILTER (near AND b <> a) AS direct, count(DISTINCT b) FILTER (b <> a) AS downline,
  CASE WHEN count(DISTINCT b) FILTER (back AND b <> a) > 0 THEN least(a, min(b) FILTER (back)) END AS ring_id,
  1 + count(DISTINCT b) FILTER (back AND b <> a) AS ring_size
FROM (SELECT r.a, r.b, (r.a, r.b) IN (SELECT (a, b) FROM links) AS near, (r.b, r.a) IN (SELECT (a, b) FROM reach) AS back FROM reach r)
GROUP BY a""").replace("WITH\n", "WITH RECURSIVE\n", 1).replace("\nSELECT a AS node_id", """,
links AS (SELECT DISTINCT referrer_id AS a, referee_id AS b FROM s_user_referrals WHERE referrer_id IS NOT NULL AND referee_id IS NOT NULL),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS node_id""")


# DuckDB statement: all paths, step by step.
REFERRAL_DOWNLINE_SQL = _downline_sql()

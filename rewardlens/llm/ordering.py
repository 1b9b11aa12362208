"""Numbering rows in order without a single task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.storage import stored

PART_BITS = 33      # monotonically_increasing_id keeps the partition above these bits


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``node``, their place from 0 within ``group`` by ``order``, and ``size``, the group's rows.

    ``group`` holds no nulls; ``order`` sorts nulls first, and rows equal in it come in
    any order.  Rows are sorted over all tasks at once, so a group may span many.  Each
    task's share of a group is counted, and the counts say where the next share begins.
    """
    unique = rows.withColumn("__row", F.monotonically_increasing_id())
    keys = [group, *order, "__row"]       # equal rows may spread over tasks as well
    placed = unique.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__row")
    placed = stored(placed.withColumn("__place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("__place", PART_BITS)
    shares = placed.groupBy(part.alias("__part"), group).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("__part", group, F.sum("__rows").over(whole).alias("size"),
                           (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    found = placed.withColumn("__part", part).join(stored(shares, "shares"), ["__part", group])
    return found.withColumn("node", F.col("__place") + F.col("__shift")).drop("__part", "__place", "__shift")

"""Gap-free numbering in a given order, without a single-task window.

A global ``row_number`` sends every row to one task.  Instead rows are put in
buckets of consecutive order values (``order >> bucket_bits``), so no bucket
holds more than ``2**bucket_bits`` rows when the order column is unique.  The
rows of each bucket are counted, a running sum over the bucket counts gives
each bucket's offset, and that small table (one row per bucket) is broadcast
back.  Each row's number is its bucket offset plus its rank in the bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.session import checkpoint_dir

_BUCKET = "__bucket"
_OFFSET = "__offset"
_PART, _PLACE = "__part", "__place"


def _bucket(order_col: str, bucket_bits: int):
    return F.shiftright(F.col(order_col), bucket_bits)


def bucket_offsets(counted: DataFrame, order_col: str = "line_no", bucket_bits: int = 20) -> DataFrame:
    """Rows before each bucket, for the rows of ``counted`` (one row per numbered row)."""
    counts = counted.groupBy(_bucket(order_col, bucket_bits).alias(_BUCKET)).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_BUCKET, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))


def sequence_ids(df: DataFrame, id_col: str, order_col: str = "line_no", start: int = 1,
                 counted: DataFrame | None = None, bucket_bits: int = 20) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` from ``start`` in ``order_col`` order.

    ``counted`` is a cheaper frame with the same ``order_col`` values to count
    buckets on (for example a table before it was joined to others); by
    default ``df`` itself.  Rows that share an ``order_col`` are ordered by their other columns.
    """
    offsets = bucket_offsets(counted if counted is not None else df, order_col, bucket_bits)
    in_bucket = Window.partitionBy(_BUCKET).orderBy(order_col, *[c for c in df.columns if c != order_col])
    return (
        df.withColumn(_BUCKET, _bucket(order_col, bucket_bits))
        .join(F.broadcast(offsets), _BUCKET, "left")
        .withColumn(id_col, (F.col(_OFFSET) + F.row_number().over(in_bucket) + F.lit(start - 1)).cast("bigint"))
        .drop(_BUCKET, _OFFSET)
    )


def prior_max(df: DataFrame, value_col: str, out_col: str, order_col: str = "line_no",
              bucket_bits: int = 20) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``order_col``.

    Same bucket split as :func:`sequence_ids`: the maximum of each earlier
    bucket comes from a small broadcast table (one row per bucket, a running
    max over bucket maxima), and the rows before a row inside its own bucket
    from a window over that bucket.  Rows sharing an order value do not see
    each other.  Null values are ignored; the first rows get null.
    """
    bucket_max = df.groupBy(_bucket(order_col, bucket_bits).alias(_BUCKET)).agg(F.max(value_col).alias("m"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(_BUCKET, F.max("m").over(before).alias(_OFFSET))
    in_bucket = Window.partitionBy(_BUCKET).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(_BUCKET, _bucket(order_col, bucket_bits))
        .join(F.broadcast(carried), _BUCKET, "left")
        .withColumn(out_col, F.greatest(F.col(_OFFSET), F.max(value_col).over(in_bucket)))
        .drop(_BUCKET, _OFFSET)
    )


def in_sorted_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` sorted as a whole by ``order`` and cut into even parts, each held by one task.

    Adds ``__part`` and ``__place``, which both grow in that order.  A key with many rows
    spreads over several parts.
    """
    checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_PLACE, F.monotonically_increasing_id())
            .checkpoint().withColumn(_PART, F.shiftright(_PLACE, 33)))


def carried(placed: DataFrame, value: Column, name: str, own_row: bool = False) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the rows before each row (with ``own_row``, up to it).

    ``placed`` comes from :func:`in_sorted_parts`.  Only the last value of each part is
    passed on to later parts.
    """
    rows = placed.withColumn("__value", value)
    ends = rows.groupBy(_PART).agg(F.max_by("__value", F.when(F.col("__value").isNotNull(), F.col(_PLACE))).alias("last"))    # a row per part
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(_PART, F.last("last", ignorenulls=True).over(earlier).alias("__earlier"))
    before = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    found = rows.join(F.broadcast(ends), _PART)
    return found.withColumn(name, F.coalesce(F.last("__value", ignorenulls=True).over(before), "__earlier")).drop("__value", "__earlier")


def same_keys(row: str, keys: Sequence[str]) -> Column:
    """Whether the carried struct ``row`` has this row's ``keys``; null keys equal each other."""
    return reduce(and_, [F.col(f"{row}.{key}").eqNullSafe(F.col(key)) for key in keys])


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``previous``: ``value`` of the row before in ``order`` among rows with equal ``keys``."""
    found = carried(in_sorted_parts(df, [*keys, *order]), F.struct(*keys, F.col(value).alias("value")), "__before")
    return found.withColumn("previous", F.when(same_keys("__before", keys), F.col("__before.value"))).drop(_PLACE, _PART, "__before")


def as_of_join(facts: DataFrame, events: DataFrame, key: str, fact_time: str, event_time: str, event_order: str,
               columns: Mapping[str, str]) -> DataFrame:
    """Add to every fact the ``columns`` of its key's last event at or before the fact's time.

    Of events at one time, the one with the largest ``event_order`` counts.  Facts without
    an earlier event get nulls; events without a time are never taken.  Both tables are
    merged into one order and the last event is carried forward, so no key's rows meet in
    one task and no fact is paired with several events.
    """
    found = F.struct(F.col(key), *[F.col(c).alias(new) for c, new in columns.items()])
    taken = events.where(F.col(event_time).isNotNull()).select(
        key, F.col(event_time).alias("__at"), F.lit(False).alias("__is_fact"), F.col(event_order).alias("__tie"), found.alias("__event"))
    asked = facts.select(key, F.col(fact_time).alias("__at"), F.lit(True).alias("__is_fact"), F.struct(*facts.columns).alias("__fact"))
    merged = in_sorted_parts(taken.unionByName(asked, allowMissingColumns=True), [key, "__at", "__is_fact", "__tie"])
    rows = carried(merged, F.col("__event"), "__last").where("__is_fact")
    return rows.select("__fact.*", *[F.when(same_keys("__last", [key]), F.col(f"__last.{new}")).alias(new) for new in columns.values()])

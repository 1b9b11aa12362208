"""Sharding by sampled splitters: contiguous key ranges of nearly equal size.

A record's key is the hash of its group, then its own hash, so a group's records lie
side by side.  Keys are sampled with odds in proportion to their records' sizes, and
quantiles of the sample become range edges.  The exact size of every range then shows
where each shard has to end.  A range that is too full to end a shard at its edge is
sampled and divided again, down to single records if need be.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.hashing import uniform
from rewardlens.llm.ordering import numbered
from rewardlens.llm.storage import stored

EDGES = 1024         # ranges of one division
SAMPLES = 8          # sampled keys for each of them
FINE = 0.002         # a group's start that misses a shard's aim by this part of a shard ends the search
COARSE = 0.02        # beyond this part, a group is divided between shards instead
_GROUP = 16          # characters of a key that name the group


def _hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _range_of(key: Column, edges: list[str]) -> Column:
    """Index of the last edge at or before ``key``: first among every n-th edge, then among the n after it."""
    step = math.isqrt(len(edges)) + 1
    coarse = F.size(F.filter(F.array(*map(F.lit, edges[::step])), lambda e: e <= key)) - 1
    near = F.slice(F.array(*map(F.lit, edges)), coarse * step + 1, F.lit(step))
    return coarse * step + F.size(F.filter(near, lambda e: e <= key)) - 1


def _sampled_edges(rows: DataFrame, size: int, count: int) -> list[str]:
    """Quantiles of a size-weighted sample of keys; every key, if there are few."""
    wanted = EDGES * SAMPLES
    if count > wanted:
        rows = rows.where(uniform(F.col("key")) < F.col("size") * (wanted / size))
    keys = sorted(r[0] for r in rows.select("key").collect())      # about `wanted` keys at most
    return keys if count <= wanted else keys[::SAMPLES]


def _cuts(keyed: DataFrame, shards: int, size: int, count: int) -> list[str]:
    """The first key of every shard but the first."""
    share, cuts = size / shards, {}
    groups = {shard: (size, "") for shard in range(1, shards)}        # nearest start of a group: miss, edge
    spans = {("", "~"): (0, size, count, list(groups))}     # keys from, to -> size before, size and rows within, shards to begin
    while spans:
        inside = F.lit(False)
        for low, high in spans:
            inside = inside | ((F.col("key") >= low) & (F.col("key") < high))
        rows, rows_left = keyed.where(inside), sum(s[2] for s in spans.values())
        found = _sampled_edges(rows, sum(s[1] for s in spans.values()), rows_left)
        edges = sorted({e for key in found for e in (key[:_GROUP], key)} | {low for low, _ in spans})
        sums = {r[0]: r[1:] for r in rows.groupBy(_range_of(F.col("key"), edges)).agg(F.sum("size"), F.count(F.lit(1))).collect()}
        narrower = {}
        for (low, high), (before, within, _, wanted) in spans.items():
            here = [i for i, e in enumerate(edges) if low <= e < high]
            starts = list(accumulate((sums.get(i, (0, 0))[0] for i in here), initial=before))
            ends = [edges[i] for i in here] + [high]
            for shard in wanted:
                misses = [(abs(start - share * shard), edge) for start, edge in zip(starts, ends)]
                groups[shard] = min([groups[shard], *(m for m in misses if len(m[1]) <= _GROUP)])
                k = max(k for k, start in enumerate(starts[:-1]) if start <= share * shard)
                full = sums.get(here[k], (0, 0))
                if groups[shard][0] > FINE * share and rows_left > EDGES * SAMPLES and full[1] > 1:
                    narrower.setdefault((ends[k], ends[k + 1]), (starts[k], *full, []))[3].append(shard)
                else:
                    cuts[shard] = groups[shard][1] if groups[shard][0] <= COARSE * share else min(misses)[1]
        spans = narrower
    return sorted(cuts.values())


def shard_records(records: DataFrame, shards: int, size: Column, group: Column) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot``, gapless from 0 in each shard.

    Shards hold nearly the same sum of ``size`` (positive whole numbers; null counts as
    1): each ends within 2% of a shard, or half a record, of its aim.  Records equal in
    ``group`` share a shard unless that would miss the aim by more; such a group spans
    shards that follow one another.  Repeated rows are records of their own.  An empty table gives no rows.
    Columns that are themselves called ``shard`` or ``slot`` are replaced.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns if c.lower() not in ("shard", "slot")])
    key = F.concat(_hex(F.xxhash64(group)), _hex(F.xxhash64(record)), _hex(F.monotonically_increasing_id()))
    keyed = stored(records.select(record.alias("record"), F.coalesce(size, F.lit(1)).cast("long").alias("size"), key.alias("key")), "keyed")
    total, count = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    cuts = _cuts(keyed, shards, total, count) if count and shards > 1 else []
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("key"))) if cuts else F.lit(0)
    placed = numbered(keyed.select("record", "key", shard.cast("int").alias("shard")), "shard", "key")
    return placed.select("record.*", "shard", F.col("node").alias("slot"))

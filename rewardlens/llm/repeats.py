"""Removal of passages that repeat across documents.

A word is cut if it lies in ``min_words`` consecutive words that an earlier document has
in the same order, or that stand earlier in the same document.  Where the passage begins
and ends within a sentence does not matter; case, spacing and outer punctuation are ignored.

Hashing every such window of words would cost a row per word.  So each window is filed
under the half as long run of words in it that has the smallest hash, and neighbouring
windows under one run form an area, which costs one row.  Any copy of a window is filed
under an equal run.  An area that stands earlier as a whole is cut as a whole.  Windows
are compared one by one only where equal runs stand in areas that differ, which is around
the ends of shared passages and around edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.hashing import MIX, chained
from rewardlens.llm.storage import stored

MIN_WORDS = 50
_SPACE, _MARK = 1, 2
_KINDS = np.array([_SPACE if chr(c).isspace() else _MARK if chr(c) in ".,;:!?\"'()" else 0 for c in range(0x3002)], np.uint8)   # none lies beyond
_PART = 2 ** 18                # characters hashed at once
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])


_UP, _DOWN = _powers(_BASE, _PART), _powers(pow(_BASE, -1, 2 ** 64), _PART)


def _characters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points, their kinds, and the edges of the words: begin, end, begin, end, ..."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(points, len(_KINDS) - 1)]
    return points, kinds, np.flatnonzero(np.diff(np.r_[True, kinds == _SPACE, True]))


def word_codes(text: str) -> np.ndarray:
    """A hash of each word in lower case and without outer punctuation.

    It is a polynomial of the characters, taken from running sums over the text.
    """
    points, kinds, edges = _characters(text.lower())
    begin, end = edges[::2], edges[1::2]
    codes = np.zeros(len(begin), np.uint64)
    parts = np.flatnonzero(np.diff(begin // _PART, prepend=-1))
    for first, last in zip(parts, np.r_[parts[1:], len(begin)]):
        low, high = begin[first], end[last - 1]
        up, down = (_UP, _DOWN) if high - low <= _PART else (_powers(_BASE, high - low), _powers(pow(_BASE, -1, 2 ** 64), high - low))
        inner = np.flatnonzero(kinds[low:high] == 0)
        ranks = np.r_[0, np.cumsum(kinds[low:high] == 0)]
        left, right = ranks[begin[first:last] - low], ranks[end[first:last] - low]
        bare = right > left                                    # words of punctuation alone stay 0
        left, right = inner[left[bare]], inner[right[bare] - 1] + 1
        sums = np.r_[np.uint64(0), np.cumsum((points[low:high] + np.uint64(1)) * up[:high - low])]
        codes[first:last][bare] = (sums[right] - sums[left]) * down[left]
    codes ^= codes >> np.uint64(32)
    return codes * MIX


def word_starts(text: str) -> np.ndarray:
    """Where each word begins, and the text's length."""
    return np.r_[_characters(text)[2][::2], len(text)].astype(np.int32)


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value, the leftmost of equals, in every window of ``width`` values."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        size += step
    return place


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * MIX + right
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def window_digests(codes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``min_words`` words, and of all runs of half that length (rounded up)."""
    if len(codes) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    length = (min_words + 1) // 2
    runs = chained(codes, length)
    return _joined(runs[:len(codes) - min_words + 1], runs[min_words - length:]), runs


def areas_of(codes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of further windows, run and hash of each area, in order; every window is in one."""
    windows, runs = window_digests(codes, min_words)
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), runs, windows
    filed = leftmost_least(runs, len(runs) - len(windows) + 1)
    first = np.r_[0, np.flatnonzero(np.diff(filed)) + 1]
    last = np.r_[first[1:], len(windows)] - 1
    return first, last - first, runs[filed[first]], _joined(windows[first], windows[last] + (last - first).astype(np.uint64))


def _stands_before(first: Column, min_words: int) -> Column:
    """Whether the place ``first`` is in an earlier text, or in this one and clear of the row's own place."""
    same = (first["doc_id"] == F.col("doc_id")) & (first["version"] == F.col("version"))
    earlier = F.struct(first["doc_id"], first["version"]) < F.struct("doc_id", "version")
    return earlier | (same & (first["at"] + min_words <= F.col("at")))


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Repeated passages: ``doc_id, version, start, end, words``, in characters of the text.

    ``version`` is a hash of the text.  It tells two different texts under one id apart and
    decides which of them is the earlier; rows equal in id and text count as one.  Rows with
    a null id or text have no passages.
    """
    def file_areas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [areas_of(word_codes(text), min_words) for text in batch["text"]]
            if found:
                sizes = [len(area[0]) for area in found]
                at, more, run, area = (np.concatenate(part) for part in zip(*found))
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy().repeat(sizes), "version": batch["version"].to_numpy().repeat(sizes),
                                    "at": at.astype(np.int32), "more": more.astype(np.int32), "run": run.view(np.int64), "area": area.view(np.int64)})

    def passages_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Known areas of each text, joined where they touch, and the windows to compare.

        ``places`` holds an area's first window, further windows and whether it is known, in 32, 31 and 1 bits.
        """
        for batch in batches:
            found = []
            for text, places in zip(batch["text"], batch["places"]):
                places = np.sort(np.asarray(places, np.int64))
                at, more, known = places >> 32, (places & 0xFFFFFFFF) >> 1, (places & 1).astype(bool)
                begin, until = at[known], at[known] + more[known] + min_words
                opens = np.r_[True, begin[1:] > until[:-1]][:len(begin)]
                begin, until = begin[opens], until[np.r_[opens[1:], True][:len(until)]]
                at, sizes = at[~known], more[~known] + 1
                single = np.arange(sizes.sum()) + (at - np.r_[0, sizes.cumsum()[:-1]][:len(at)]).repeat(sizes)
                digests = window_digests(word_codes(text), min_words)[0][single] if len(single) else np.zeros(0, np.uint64)
                starts, joined = word_starts(text), len(begin)
                begin, until = np.r_[begin, single], np.r_[until, single + min_words]
                found.append((begin, until, starts[begin], starts[until], np.r_[np.zeros(joined, np.uint64), digests], np.arange(len(begin)) < joined))
            if found:
                sizes = [len(passage[0]) for passage in found]
                at, until, start, end, digest, known = (np.concatenate(part) for part in zip(*found))
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy().repeat(sizes), "version": batch["version"].to_numpy().repeat(sizes),
                                    "at": at.astype(np.int32), "until": until.astype(np.int32), "start": start, "end": end,
                                    "digest": digest.view(np.int64), "known": known})

    document, place = ["doc_id", "version"], F.struct("doc_id", "version", "at")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("version"), "text")
    areas = stored(texts.mapInPandas(file_areas, "doc_id long, version int, at int, more int, run long, area long"), "areas")
    # stored, so that the joins shuffle both sides and Spark can split a passage that a large share of texts has
    twice = stored(areas.groupBy("run").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("run"), "repeated-runs")
    shared = stored(areas.join(twice, "run"), "shared-areas")
    firsts = stored(shared.groupBy("run", "area").agg(F.min(place).alias("first")), "first-areas")
    differing = firsts.groupBy("run").agg((F.count(F.lit(1)) > 1).alias("differs"))
    packed = F.shiftleft(F.col("at").cast("long"), 32) + F.col("more") * 2 + F.col("known").cast("int")
    judged = (shared.join(firsts.join(differing, "run").drop("run"), "area").withColumn("known", _stands_before(F.col("first"), min_words))
              .where("known or differs").groupBy(*document).agg(F.collect_set(packed).alias("places")))
    passages = stored(texts.join(judged, document).mapInPandas(
        passages_of, "doc_id long, version int, at int, until int, start int, end int, digest long, known boolean"), "passages")
    compared = passages.where("not known")
    earliest = stored(compared.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                      .where("times > 1").drop("times"), "repeated-passages")
    span = [*document, "at", "until", "start", "end"]
    repeats = (compared.join(earliest, "digest").where(_stands_before(F.col("first"), min_words)).select(span)
               .union(passages.where("known").select(span)).distinct())
    along = Window.partitionBy(*document).orderBy("at", "until")
    reach = F.max("until").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(reach < F.col("at"), F.lit(True)).cast("int")
    return (repeats.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*document, "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("until") - F.min("at")).alias("words"))
            .drop("passage"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``, plus ``removed_spans``.

    ``removed_spans`` lists the cut passages as (start, end) in characters of the
    original text, in order; it is empty for texts that keep everything.  Null texts,
    null ids and all other columns pass through, but for one that is itself called
    ``removed_spans``.
    """
    spans = (repeated_spans(docs, min_words).groupBy("doc_id", "version")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
             .withColumnsRenamed({"doc_id": "__doc", "version": "__version"}))
    joined = docs.join(spans, (docs["doc_id"] == F.col("__doc")) & (F.hash(docs["text"]) == F.col("__version")), "left")
    # the kept pieces lie between one cut's end and the next one's start
    edges = F.concat(F.array(F.lit(0)), F.flatten(F.transform("__spans", lambda s: F.array(s["start"], s["end"]))),
                     F.array(F.length(docs["text"])))
    pieces = F.transform(F.sequence(F.lit(1), F.size("__spans") + 1), lambda k: F.substring(
        docs["text"], F.element_at("__edges", k * 2 - 1) + 1, F.element_at("__edges", k * 2) - F.element_at("__edges", k * 2 - 1)))
    kept = F.when(F.col("__spans").isNull(), docs["text"]).otherwise(F.array_join(pieces, ""))
    return (joined.withColumn("__edges", edges).withColumn("text", kept)
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "removed_spans"],
                    F.coalesce("__spans", F.array().cast("array<struct<start:int,end:int>>")).alias("removed_spans")))

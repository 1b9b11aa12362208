"""Text scores from a hierarchical Pitman-Yor language model.

Words are the dishes and the word before is the context.  Every context has a restaurant,
and all of them share one parent restaurant, whose base is uniform.  What the model keeps
is the number of customers (training tokens) and of tables per pair of words.  The pairs
are a Spark table that grows with the corpus; none is dropped or pooled.

Gibbs sampling draws each pair's number of tables from its distribution given all other
tables, with the sizes of the tables summed out.  A sweep draws all pairs at once, given
the tables of the sweep before.  The probability of a word is averaged over the sweeps
after the first ones.

A pair seen once has one table, so only pairs seen again are sampled, and a text in the
training rows whose pair is not among them is known to hold its only occurrence.

The ``known`` most frequent words travel to the texts, and so do the ``shipped`` most
frequent pairs; rarer words and pairs are joined to the texts that hold them.  Words
beyond the known ones share one dish and one context.  A further restaurant, with counts
from the whole corpus, divides that dish among them.  Words of equal count are
exchangeable there, so seating is sampled per count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.hashing import slices
from rewardlens.llm.storage import stored

KNOWN, SHIPPED = 1_000_000, 1_000_000
BURN_IN, SAMPLES = 2, 2
DISCOUNT, STRENGTH = 0.75, 1.0
EXACT = 64                     # customers up to which the number of tables is drawn from its exact distribution
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_END = b""                     # ends every text; no word is empty


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2 ** 63


END_HASH = _hash(_END)


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end of the text."""
    return [*text.encode().translate(_LOWER).split(), _END]


class _Places(dict):
    """Place of each word in a table of hashes; ``len(table)`` if it is not there."""

    def __init__(self, hashes: np.ndarray):
        super().__init__()
        self.order = np.argsort(hashes)
        self.sorted, self.size = hashes[self.order], len(hashes)

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        code = _hash(word)
        at = int(np.searchsorted(self.sorted, code))
        place = self[word] = int(self.order[at]) if at < self.size and self.sorted[at] == code else self.size
        return place


def count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` over all texts, words as 64-bit hashes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bytes, int] = {}

        def flush() -> pd.DataFrame:
            frame = pd.DataFrame({"word": np.fromiter(map(_hash, counts), np.int64, len(counts)),
                                  "count": np.fromiter(counts.values(), np.int64, len(counts))})
            counts.clear()
            return frame

        for batch in batches:
            for text in batch["text"]:
                for word in tokens(text):
                    counts[word] = counts.get(word, 0) + 1
                if len(counts) > 1_000_000:
                    yield flush()
        yield flush()

    return texts.mapInPandas(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _seatings(most: int) -> np.ndarray:
    """Logarithm of the weight of all ways to seat c customers at t tables, at [c, t]."""
    ways = np.full((most + 1, most + 1), -np.inf)
    ways[1, 1] = 0
    for c in range(1, most):
        t = np.arange(1, c + 1)
        ways[c + 1, 1:c + 1] = ways[c, 1:c + 1] + np.log(c - DISCOUNT * t)
        ways[c + 1, 1:c + 2] = np.logaddexp(ways[c + 1, 1:c + 2], ways[c, :c + 1])
    return ways


_WAYS = _seatings(EXACT)


def draw_tables(customers: np.ndarray, appeal: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables per dish, drawn given its customers and the appeal of a new table.

    The appeal is (strength + discount x tables of the restaurant) x the dish's base
    probability.  Dishes with more than ``EXACT`` customers draw from a binomial around the
    saddle point of the same distribution.
    """
    tables, appeal = np.minimum(customers, 1), np.log(appeal)
    order = np.argsort(customers, kind="stable")
    ends = np.searchsorted(customers[order], np.arange(EXACT + 1), "right")
    for c in range(2, EXACT + 1):
        for start in range(ends[c - 1], ends[c], 20_000):
            at = order[start:min(start + 20_000, ends[c])]
            weights = _WAYS[c, 1:c + 1] + appeal[at, None] * np.arange(1, c + 1)
            shares = np.exp(weights - weights.max(1, keepdims=True)).cumsum(1)
            tables[at] = 1 + (shares < rng.random((len(at), 1)) * shares[:, -1:]).sum(1)
    at = order[ends[EXACT]:]
    if len(at):
        count, low, high = customers[at], np.full(len(at), -200.0), np.zeros(len(at))
        for _ in range(50):                # log y where appeal x (1 - y) x y^(discount - 1) equals the customers
            y = (low + high) / 2
            above = appeal[at] + np.log(-np.expm1(y)) + (DISCOUNT - 1) * y > np.log(count)
            low, high = np.where(above, y, low), np.where(above, high, y)
        mean = np.exp(appeal[at]) * -np.expm1(DISCOUNT * low) / DISCOUNT
        tables[at] = 1 + rng.binomial(count - 1, np.clip(mean / count, 0, 1))
    return tables


class Sweep(NamedTuple):
    """What one sweep's tables say: ``opening[context] x parent[word]`` is an unseen pair's probability."""
    opening: np.ndarray
    parent: np.ndarray
    tables: int                # in the parent restaurant


def pair_probability(count: np.ndarray, tables: np.ndarray, customers: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Probability of a word after a context with so many customers in all."""
    return (count - DISCOUNT * tables) / (STRENGTH + customers) + unseen


def sample_sweeps(pairs: DataFrame, customers: np.ndarray, base: np.ndarray, seed: int = 0) -> list[Sweep]:
    """Gibbs sweeps over ``pair, count`` (pairs seen more than once), without the burn-in.

    ``customers`` counts each word's tokens, which is also how often it is a context.
    """
    def state(spared: np.ndarray, sweep: int, opened: int) -> Sweep:
        """Seat the parent's customers, given how many below did not open a table, by context and by dish."""
        below = customers - spared[1]
        tables = draw_tables(below, (STRENGTH + DISCOUNT * opened) * base, np.random.default_rng([seed, sweep]))
        parent = (below - DISCOUNT * tables + (STRENGTH + DISCOUNT * tables.sum()) * base) / (STRENGTH + below.sum())
        opening = (STRENGTH + DISCOUNT * (customers - spared[0])) / (STRENGTH + customers)
        return Sweep(opening.astype(np.float32), parent.astype(np.float32), int(tables.sum()))

    def drawn(now: Sweep, sweep: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            spared = np.zeros((2, len(customers)), np.int64)
            for batch in batches:
                pair, count = batch["pair"].to_numpy(), batch["count"].to_numpy()
                context, word = split_pairs(pair, len(customers) - 1)
                appeal = now.opening[context] * (STRENGTH + customers[context]) * now.parent[word]
                rest = count - draw_tables(count, appeal, np.random.default_rng([seed, sweep, *pair[:1]]))
                np.add.at(spared[0], context, rest)
                np.add.at(spared[1], word, rest)
            at = np.flatnonzero(spared)
            yield pd.DataFrame({"place": at, "spared": spared.ravel()[at]})
        return draw

    now, found = state(np.zeros((2, len(customers)), np.int64), 0, int((customers > 0).sum())), []
    for sweep in range(1, BURN_IN + SAMPLES + 1):
        sums = pairs.mapInPandas(drawn(now, sweep), "place int, spared long").groupBy("place").agg(F.sum("spared").alias("spared")).toArrow().to_pandas()
        spared = np.zeros((2, len(customers)), np.int64)
        spared.ravel()[sums["place"].to_numpy(np.int64)] = sums["spared"]
        now = state(spared, sweep, now.tables)
        if sweep > BURN_IN:
            found.append(now)
    return found


def unseen_probability(sweeps: list[Sweep], context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What the parent adds to a pair's probability, averaged over the sweeps."""
    return sum(s.opening[context].astype(np.float64) * s.parent[word] for s in sweeps) / len(sweeps)


def count_pairs(texts: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``pair, count`` of the pairs in training texts that tasks cannot tell by themselves.

    These are the pairs seen more than once, and those seen once that a held-out text has too.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, waiting, size = _Places(hashes), {False: [], True: []}, 0

        def flush() -> Iterator[pd.DataFrame]:
            for held, parts in waiting.items():
                pair, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
                parts.clear()
                yield pd.DataFrame({"pair": pair, "count": np.zeros_like(counts) if held else counts})

        for batch in batches:
            for held, rows in batch.groupby("held_out"):
                for part in slices(rows["text"]):
                    pair = look_up(places, part)[0]
                    waiting[bool(held)].append(pair)
                    size += len(pair)
                    if size > 6_000_000:
                        yield from flush()
                        size = 0
        yield from flush()

    found = texts.mapInPandas(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"), F.min("count").alias("least"))
    return found.where("count > 1 or (count = 1 and least = 0)").select("pair", "count")


def split_pairs(pair: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of context and word from one number, which takes no more bits than places up to ``last`` need."""
    bits = last.bit_length()
    return pair >> bits, pair & ((1 << bits) - 1)


def look_up(places: _Places, part: list[str]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Every token's place with that of the token before it as one number, and the tokens by text."""
    words = [tokens(t) for t in part]
    at = np.fromiter(map(places.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
    return np.r_[0, at[:-1]] << places.size.bit_length() | at, words


def least_shipped(spread: pd.DataFrame, most: int) -> int:
    """The count from which on at most ``most`` entries are left, given how many ``entries`` have each ``count``."""
    spread = spread.sort_values("count", ascending=False)
    kept = spread["count"][spread["entries"].cumsum() <= most]
    return int(kept.min()) if len(kept) else 2 ** 62


def spread_of(counts: DataFrame) -> pd.DataFrame:
    """How many entries have each count."""
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("entries")).toArrow().to_pandas()


def seat(counts: np.ndarray, base: np.ndarray, discount: float, strength: float, rng: np.random.Generator,
         tables: float = 0.0) -> np.ndarray:
    """Tables per dish after its customers sit down one after the other.

    A new customer opens a table in proportion to (strength + discount x tables) x base,
    and joins one in proportion to customers - discount x tables of the dish.  Large
    dishes seat up to a sixth of their size at once.  ``tables`` counts tables elsewhere.
    """
    opened = (counts > 0).astype(np.int64)
    seated, left = opened.copy(), np.flatnonzero(counts > 1)
    while len(left):
        here, now = opened[left], seated[left]
        group = np.minimum(np.maximum(now // 6, 1), counts[left] - now)
        fresh = (strength + discount * (tables + opened.sum())) * base[left]
        opened[left] += rng.binomial(group, np.clip(fresh / (fresh + now - discount * here), 0, 1))
        seated[left] += group
        left = left[seated[left] < counts[left]]
    return opened


def rare_word_probability(counts: np.ndarray, words: np.ndarray, types: int, seed: int = 0) -> Callable[[np.ndarray], np.ndarray]:
    """Probability of a rare word by its count, given how many rare ``words`` have each of the ``counts``."""
    once, twice = (float(words[counts == k].sum()) for k in (1, 2))
    discount = min(max(once / (once + 2 * twice), 0.1), 0.95) if once else DISCOUNT
    grid = np.unique(np.geomspace(1, max(counts.max(initial=1), 1), 100).astype(np.int64))
    opened, rng, averaged = np.ones(len(grid)), np.random.default_rng(seed), np.zeros(len(grid))
    for sweep in range(BURN_IN + SAMPLES):
        tables = float(np.interp(counts, grid, opened) @ words)
        copies = seat(np.repeat(grid, 50), np.full(len(grid) * 50, 1 / types), discount, STRENGTH, rng, tables)
        opened = copies.reshape(-1, 50).mean(1)
        averaged += opened / SAMPLES if sweep >= BURN_IN else 0
    tables, customers = float(np.interp(counts, grid, averaged) @ words), float(counts @ words)
    points, values = np.r_[0, grid], np.r_[0.0, averaged]
    return lambda c: (c - discount * np.interp(c, points, values) + (STRENGTH + discount * tables) / types) / (STRENGTH + customers)


def score_documents(docs: DataFrame, held_out: Column, known: int = KNOWN, shipped: int = SHIPPED) -> DataFrame:
    """Score every row's text with a model of the rows where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    base-10 logarithms of the text's probability under add-one word frequencies and under
    the model.  A null text counts as empty and has one token, its end.  Rows may repeat or
    lack an id: each is scored by itself, and equal texts of one side score alike.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(count_words(rows.where(~F.col("held_out")).select("text")), "counts")
    spread = spread_of(counts)
    total, types = int(spread["count"] @ spread["entries"]), int(spread["entries"].sum())
    least = least_shipped(spread, known)
    table = counts.where((F.col("count") >= least) | (F.col("word") == END_HASH)).toArrow().to_pandas()
    table["first"] = table["word"] != END_HASH
    table = table.sort_values(["first", "count", "word"], ascending=[True, False, True])
    hashes, frequency = table["word"].to_numpy(np.int64), table["count"].to_numpy(np.int64)
    if not len(hashes):
        hashes, frequency = np.array([END_HASH]), np.zeros(1, np.int64)
    del table
    own = len(hashes)                                          # place ``own`` holds all other words
    customers = np.r_[frequency, total - frequency.sum()]
    frequency = customers[:-1]
    base = np.full(own + 1, 1 / (types + 1))
    base[own] = max(types + 1 - own, 1) / (types + 1)

    pairs = stored(count_pairs(rows.select("text", "held_out"), hashes), "pairs")
    sweeps = sample_sweeps(pairs.where("count > 1"), customers, base / base.sum())

    def gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What a pair's count adds to its logarithm, over one occurrence (training) and over none (held out)."""
        for batch in batches:
            pair, count = batch["pair"].to_numpy(), batch["count"].to_numpy()
            context, word = split_pairs(pair, len(customers) - 1)
            unseen, tables = unseen_probability(sweeps, context, word), np.zeros(len(pair))
            for k, s in enumerate(sweeps):
                appeal = s.opening[context] * (STRENGTH + customers[context]) * s.parent[word]
                tables += draw_tables(count, appeal, np.random.default_rng([k, *pair[:1]])) / len(sweeps)
            found = np.log10(pair_probability(count, tables, customers[context], unseen))
            once = np.log10(pair_probability(1, 1, customers[context], unseen))
            yield pd.DataFrame({"pair": pair, "count": count, "over_one": found - once, "over_none": found - np.log10(unseen)})

    pairs = stored(pairs.mapInPandas(gains, "pair long, count long, over_one float, over_none float"), "gains")
    frequent = least_shipped(spread_of(pairs), shipped)
    sent = pairs.where(F.col("count") >= frequent).toArrow().to_pandas().sort_values("pair")
    sent_pairs = np.r_[sent["pair"].to_numpy(np.int64), 2 ** 62]
    sent_gains = {False: np.r_[sent["over_one"].to_numpy(np.float32), 0], True: np.r_[sent["over_none"].to_numpy(np.float32), 0]}

    others = pd.concat([spread, pd.DataFrame({"count": frequency, "entries": -1})]).groupby("count")["entries"].sum()
    others = others[others > 0]                                # words without a place
    rare = rare_word_probability(others.index.to_numpy(np.int64), others.to_numpy(np.int64), max(types + 1 - own, 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, seen = _Places(hashes), np.r_[frequency > 0, False].astype(np.int64)
        base_logs = np.r_[np.log10((frequency + 1) / (total + types + 1)), 0.0]
        for batch in batches:
            for held, texts in batch.groupby("held_out"):
                done = 0
                for part in slices(texts["text"]):
                    pair, words = look_up(places, part)
                    context, at = split_pairs(pair, own)
                    sizes = np.array([len(w) for w in words])
                    ends = sizes.cumsum()
                    starts = ends - sizes
                    values = unseen_probability(sweeps, context, at)
                    values = np.log10(values if held else pair_probability(1, 1, customers[context], values))
                    place = np.searchsorted(sent_pairs, pair)
                    there = sent_pairs[place] == pair
                    values += np.where(there, sent_gains[bool(held)][place], 0)
                    absent = at == own
                    ids = texts.iloc[done:done + len(part)]
                    done += len(part)
                    yield pd.DataFrame({
                        "doc_id": ids["doc_id"].array, "held_out": held, "n_tokens": sizes,
                        "n_known": np.add.reduceat(seen[at], starts), "base_score": np.add.reduceat(base_logs[at], starts),
                        "score": np.add.reduceat(values, starts),
                        "words": [[_hash(text[k]) for k in np.flatnonzero(absent[s:e])] for text, s, e in zip(words, starts, ends)],
                        "pairs": [pair[s:e][~there[s:e]] for s, e in zip(starts, ends)]})

    kinds = ("doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
             "words array<long>, pairs array<long>")
    first = stored(rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(score, kinds).withColumn("row", F.monotonically_increasing_id()), "scores")

    # words without a place in the table: their logarithms follow from their counts, of which few are different
    below = np.r_[0, others.index.to_numpy(np.int64)]
    by_count = docs.sparkSession.createDataFrame(pd.DataFrame({
        "count": below, "base": np.log10((below + 1) / (total + types + 1)), "gain": np.log10(rare(below))}))
    none = F.lit(0.0)
    of_words = (first.select("row", F.explode("words").alias("word")).join(counts, "word", "left")
                .select("row", F.coalesce("count", F.lit(0)).alias("count")).join(by_count, "count")
                .groupBy("row").agg(F.sum((F.col("count") > 0).cast("long")).alias("more"), F.sum("base").alias("base"), F.sum("gain").alias("word_gain")))
    of_pairs = (first.select("row", "held_out", F.explode("pairs").alias("pair")).join(pairs.where(F.col("count") < frequent), "pair")
                .groupBy("row").agg(F.sum(F.when(F.col("held_out"), F.col("over_none")).otherwise(F.col("over_one"))).alias("pair_gain")))
    return first.drop("words", "pairs").join(of_words, "row", "left").join(of_pairs, "row", "left").select(
        F.col("doc_id").cast("long"), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("word_gain", none) + F.coalesce("pair_gain", none)).alias("score"))

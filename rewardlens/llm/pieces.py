"""SentencePiece encoding and decoding with a given model file.

Texts are cut into words at space marks, and each distinct word is encoded once
per batch.  Words of equal length advance together in numpy: rolling hashes name
every substring, a binary search in the sorted piece keys finds its piece, and
vectorised maxima choose.

* Unigram models: Viterbi.  Each end position takes the best (score so far +
  piece score) over all starts and keeps a back pointer.
* Byte-pair models: their segmentation is defined by merge order, not by a sum of
  scores, so each word merges its best adjacent pair per step, as the model's
  own encoder does.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.hashing import slices

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6      # piece types in model files
UNIGRAM, BYTE_PAIR = 1, 2            # model types in model files
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_BASE = np.uint64(0x100000001B3)
_LONG = 200                          # longer words go through a heap one by one


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbered fields of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


class PieceModel:
    """Encoder and decoder for one SentencePiece model, given as the file's bytes.

    Models with character-mapping rules, user-defined symbols, or no dummy prefix
    are refused with ``ValueError``.
    """

    def __init__(self, data: bytes, kind: int | None = None, cache: int = 800_000):
        pieces, self.kind, self.cache_size = [], UNIGRAM, cache
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0" * 4))[0], piece.get(3, NORMAL)))
            elif number == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                if rules.get(2) or not rules.get(3, 1) or rules.get(4, 1):
                    raise ValueError("only models that keep characters and spaces and add a leading space are supported")
        self.kind = kind or self.kind
        if self.kind not in (UNIGRAM, BYTE_PAIR) or any(t == 4 for _, _, t in pieces):
            raise ValueError("only unigram and byte-pair models without user-defined symbols are supported")
        self.unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
        self.bytes = {int(p[0][3:5], 16): i for i, p in enumerate(pieces) if p[2] == BYTE}
        self.raw = [bytes([int(p[3:5], 16)]) if t == BYTE else p.encode() if t == NORMAL else b"" for p, _, t in pieces]
        self.raw[self.unknown] = " ⁇ ".encode()
        self.ids = {p: i for i, (p, _, t) in enumerate(pieces) if t == NORMAL}
        self.scores = np.array([s for _, s, _ in pieces], np.float64)
        by_length = defaultdict(list)
        for p in self.ids:
            by_length[len(p)].append(p)
        self.longest = max(by_length)
        keys, ids = [], []
        for length, group in by_length.items():
            keys.append(self._prefixes(group, length)[:, -1] + np.uint64(length) * _BASE)
            ids += [self.ids[p] for p in group]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(ids)[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces share a hash")
        self.worst = self.scores[list(self.ids.values())].min() - 10    # of a character without a piece
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def _prefixes(words: list[str], length: int) -> np.ndarray:
        """Hashes of all prefixes of words of one length."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
        out = np.zeros((len(words), length + 1), np.uint64)
        for k in range(length):
            out[:, k + 1] = out[:, k] * _BASE + points[:, k] + np.uint64(7)
        return out

    def _find(self, prefixes: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray,
              powers: np.ndarray) -> np.ndarray:
        """Piece ids of the substrings from start to end, -1 where there is none."""
        size = end - start
        key = prefixes[rows, end] - prefixes[rows, start] * powers[size] + size.astype(np.uint64) * _BASE
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ids[at], -1)

    def _viterbi(self, words: list[str], length: int) -> list[bytes]:
        prefixes, powers = self._prefixes(words, length), _BASE ** np.arange(length + 1, dtype=np.uint64)
        n = len(words)
        best, back, piece = np.zeros((n, length + 1)), np.zeros((n, length + 1), int), np.zeros((n, length + 1), int)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            grid = np.broadcast_to(starts, (n, len(starts)))
            found = self._find(prefixes, np.arange(n)[:, None], grid, np.full_like(grid, end), powers)
            value = np.where(found >= 0, self.scores[found], -np.inf)
            value[:, -1] = np.where(found[:, -1] >= 0, value[:, -1], self.worst)
            value += best[:, starts]
            choice = value.argmax(1)
            rows = np.arange(n)
            best[:, end], back[:, end], piece[:, end] = value[rows, choice], starts[choice], found[rows, choice]
        out = []
        for row in range(n):
            path, end = [], length
            while end:
                path.append((int(piece[row, end]), int(back[row, end]), end))
                end = int(back[row, end])
            out.append(self._packed(words[row], path[::-1]))
        return out

    def _merges(self, words: list[str], length: int) -> list[bytes]:
        prefixes, powers = self._prefixes(words, length), _BASE ** np.arange(length + 1, dtype=np.uint64)
        rows = np.arange(len(words))
        cuts = np.tile(np.arange(length + 1), (len(words), 1))
        out: list = [None] * len(words)

        def score(at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            found = self._find(prefixes, at, start, end, powers)
            return np.where(found >= 0, self.scores[found], -np.inf)

        gain = score(rows[:, None], cuts[:, :-2], cuts[:, 2:])
        while len(rows):
            pick = gain.argmax(1) if gain.shape[1] else np.zeros(len(rows), int)
            open_ = gain[np.arange(len(rows)), pick] > -np.inf if gain.shape[1] else np.zeros(len(rows), bool)
            if not open_.all():
                done, ends = rows[~open_], cuts[~open_]
                found = self._find(prefixes, done[:, None], ends[:, :-1], ends[:, 1:], powers)
                packed, size = found.astype(np.int32).tobytes(), 4 * found.shape[1]
                for k, word in enumerate(done.tolist()):
                    out[word] = packed[k * size:(k + 1) * size]
                for k in np.flatnonzero((found < 0).any(1)):
                    out[done[k]] = self._packed(words[done[k]], list(zip(found[k].tolist(), ends[k, :-1], ends[k, 1:])))
                rows, cuts, gain, pick = rows[open_], cuts[open_], gain[open_], pick[open_]
            if not len(rows):
                break
            n, width = len(rows), cuts.shape[1]
            cuts = cuts[np.arange(width) != (pick + 1)[:, None]].reshape(n, width - 1)
            gain = gain[np.arange(gain.shape[1]) != pick[:, None]].reshape(n, width - 3)
            for at in (pick - 1, pick):                 # the pairs beside the merged one are new
                near = np.flatnonzero((at >= 0) & (at < gain.shape[1]))
                k = at[near]
                gain[near, k] = score(rows[near], cuts[near, k], cuts[near, k + 2])
        return out

    def _merge_long(self, word: str) -> list[tuple[int, int, int]]:
        """The same merges for one long word, in n log n steps."""
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list = []

        def offer(start: int) -> None:
            if start >= 0 and (middle := after[start]) < len(word):
                end = after[middle]
                if end - start <= self.longest and (i := self.ids.get(word[start:end])) is not None:
                    heapq.heappush(heap, (-self.scores[i], start, middle, end))

        for start in range(len(word)):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if after[start] != middle or middle < 0 or after[middle] != end:
                continue
            after[start], after[middle] = end, -1
            if end < len(word):
                before[end] = start
            offer(start)
            offer(before[start])
        out, start = [], 0
        while start < len(word):
            out.append((self.ids.get(word[start:after[start]], -1), start, after[start]))
            start = after[start]
        return out

    def _packed(self, word: str, path: list[tuple[int, int, int]]) -> bytes:
        ids: list[int] = []
        for piece, start, end in path:
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in word[start:end].encode()]
            else:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words that the cache lacks."""
        if len(self.cache) + len(words) > self.cache_size:
            self.cache.clear()
        groups = defaultdict(list)
        for word in words - self.cache.keys():
            groups[len(word)].append(word)
        for length, group in groups.items():
            if length > _LONG and self.kind == BYTE_PAIR:
                for word in group:
                    self.cache[word] = self._packed(word, self._merge_long(word))
                continue
            step = max(1, 400_000 // length)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                self.cache.update(zip(part, (self._merges if self.kind == BYTE_PAIR else self._viterbi)(part, length)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = set().union(*split)
        if not words <= self.cache.keys():
            self._learn(words if len(self.cache) + len(words) > self.cache_size else words - self.cache.keys())
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; a mark of a space in the source text becomes a space."""
        joined = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return joined.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def load_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again: ``key, n_tokens, token_ids, decoded``.

    A null or empty text has no tokens and decodes to an empty text.  Repeated rows
    are encoded each; other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = PieceModel(model)
        for batch in batches:
            at = 0
            for part in slices(batch["text"], 1_000_000):
                ids = pieces.encode(part)
                yield pd.DataFrame({"key": batch["key"].iloc[at:at + len(part)].array, "n_tokens": [len(i) for i in ids],
                                    "token_ids": ids, "decoded": [pieces.decode(i) for i in ids]})
                at += len(part)

    # keys travel as text: beside a null, whole numbers would turn into floating-point ones
    return (docs.select(docs[key].cast("string").alias("key"), docs[text].alias("text"))
            .mapInPandas(run, "key string, n_tokens long, token_ids array<int>, decoded string")
            .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key))

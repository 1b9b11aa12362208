"""Small helpers shared by the text operators: word hashes and seeded draws."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it stays in the table.

    The table is emptied when it holds ``limit`` words, so a task's memory does
    not grow with the vocabulary.
    """

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def chained(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive codes."""
    out, size = codes, 1
    for bit in bin(n)[3:]:                 # runs double in length, and grow by one code where n has a bit
        out = out[:-size] * np.uint64(pow(int(MIX), size, 2 ** 64)) + out[size:]
        size *= 2
        if bit == "1":
            out = out[:-1] * MIX + codes[size:]
            size += 1
    return (out ^ (out >> np.uint64(29))) * MIX


def slices(texts: Iterable[str | None], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts (null as empty) in lists of about ``most_chars``, to bound memory."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo ``folds`` (null id: 0)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def uniform(*cols: Column) -> Column:
    """A number in [0, 1) drawn from the hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) * F.lit(2.0 ** -53)

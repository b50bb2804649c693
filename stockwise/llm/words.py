"""Words as all document operators see them: runs of characters other than
blank, tab, newline, vertical tab, form feed and carriage return."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Distinct words remembered in a Python worker; when full, the memory starts anew.
REMEMBERED_WORDS = 300_000

#: An odd multiplier with well-spread bits, for hashing runs of words.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))

#: Longer words are hashed one by one.
SHORT_WORD = 32


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts of few rows, so that a Python worker holds what it makes of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_portions(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts whose texts have about ``size`` bytes; a longer text stands alone or ends a part."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class WordHashes(dict):
    """64-bit hashes of words, as bytes without white space."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes, so that high and low bits serve alike."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_all_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of several texts, one after another, and each text's number of words.

    A word's hash is a polynomial of its bytes: a difference of running sums,
    so that no word is handled alone.
    """
    encoded = [(t or "").encode() for t in texts]
    data = b" ".join([b"", *encoded, b""])
    letters = np.frombuffer(data, np.uint8)
    blank = (letters == 32) | (letters - np.uint8(9) <= 4)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((letters + np.uint8(1)) * np.multiply.accumulate(np.full(len(letters), MULTIPLIER)))
    hashes = spread((sums[ends - 1] - sums[starts - 1]) * np.multiply.accumulate(np.full(len(letters), INVERSE))[starts])
    for i in np.flatnonzero(ends - starts > SHORT_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    begins = np.cumsum([1] + [len(t) + 1 for t in encoded])
    return hashes, np.diff(np.searchsorted(starts, begins))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, given the words' hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + words[i : i + count]
    return spread(total)

"""Words of whole texts: Spark column expressions and vectorised hashes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  The column expressions run in
the JVM.  The hash functions work on Arrow batches inside Python tasks: they
hash every word of many texts with a few numpy passes over the UTF-8 bytes,
without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: Text bytes hashed at once; bounds the working memory of a task (a longer text is hashed alone).
SLICE_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.coalesce(F.array_remove(F.split(text, SPACE_RUN), ""), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_RUN))).otherwise(0).cast("bigint")


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have (names compare without case)."""
    taken, name = {c.lower() for c in df.columns}, f"__{stem}"
    while name.lower() in taken:
        name += "_"
    return name


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class HashedWords:
    """Word hashes of consecutive texts; text i owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    lowered = codes.copy()
    lowered[65:91] = codes[97:123]
    spaces = np.zeros(256, dtype=bool)
    spaces[[ord(c) for c in SPACES]] = True
    return codes, lowered, spaces


_CODES, _LOWERED, _IS_SPACE = _byte_tables()
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if "up" not in _powers or len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` end to end and the offset of each text (NULL: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(bounds) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, lower: bool = True) -> HashedWords:
    """A 64-bit hash for every word of every text; ``lower`` folds A-Z to a-z first.

    A word's hash is a polynomial over its bytes, read off one running sum
    over all bytes, so the cost does not depend on the number of words.
    """
    data, text_bounds = text_bytes(texts)
    size = len(data)
    if size == 0:
        return HashedWords(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    inside = ~_IS_SPACE[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[text_bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _power_table(size + 1)
    running = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_LOWERED if lower else _CODES)[data] * up[:size], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * down[starts])
    return HashedWords(hashes, np.searchsorted(starts, text_bounds))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together, at least one text each."""
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def shingle_sets(words: HashedWords, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    count, sums = len(words.hashes), np.zeros(0, dtype=np.uint64)
    if count >= width:
        sums = np.zeros(count - width + 1, dtype=np.uint64)
        for i in range(width):
            sums = sums * _SHINGLE_BASE + words.hashes[i:count - width + 1 + i]
        sums = mix(sums)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(sums[start:end - width + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for value in words.hashes[start:end]:
                whole = mix(np.array([whole]) * _SHINGLE_BASE + value)[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets

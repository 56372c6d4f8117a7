"""Compressed sets of text positions with fast selection by rank.

Positions fall into chunks of 65,536.  Each chunk is stored in the smallest of
three forms: a sorted array of 16-bit offsets, a bitmap, or runs of
consecutive positions.  Cumulative cardinalities tell which chunk holds the
n-th position; the chunk then finds it within itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

CHUNK = 1 << 16
_BITMAP_BYTES = CHUNK // 8


class Container(Protocol):
    """The positions of one chunk."""

    def select(self, rank: int) -> int:
        """The position, within the chunk, that has ``rank`` smaller ones."""


@dataclass(frozen=True)
class ArrayContainer:
    offsets: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


@dataclass(frozen=True)
class BitmapContainer:
    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, present: np.ndarray) -> BitmapContainer:
        bits = np.zeros(CHUNK, dtype=bool)
        bits[:len(present)] = present
        words = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(words, np.cumsum(counts) - counts)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - self.before[word]])


@dataclass(frozen=True)
class RunContainer:
    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def _container(present: np.ndarray) -> Container:
    """The smallest form for the positions at which ``present`` is true."""
    edges = np.flatnonzero(np.diff(present, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    count = int((ends - starts).sum())
    if 4 * len(starts) <= min(2 * count, _BITMAP_BYTES):
        lengths = ends - starts
        return RunContainer(starts.astype(np.uint16), np.cumsum(lengths) - lengths)
    if 2 * count <= _BITMAP_BYTES:
        return ArrayContainer(np.flatnonzero(present).astype(np.uint16))
    return BitmapContainer.of(present)


class BoundarySet:
    """The positions at which a mask is true."""

    def __init__(self, mask: np.ndarray):
        chunks = [mask[start:start + CHUNK] for start in range(0, len(mask), CHUNK)]
        self._containers = [_container(chunk) for chunk in chunks]
        self._through = np.cumsum([np.count_nonzero(chunk) for chunk in chunks], dtype=np.int64)

    def __len__(self) -> int:
        return int(self._through[-1]) if len(self._through) else 0

    def select(self, rank: int) -> int:
        """The position that has ``rank`` smaller ones in the set."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        chunk = int(np.searchsorted(self._through, rank, side="right"))
        return CHUNK * chunk + self._containers[chunk].select(rank - int(self._through[chunk - 1] if chunk else 0))

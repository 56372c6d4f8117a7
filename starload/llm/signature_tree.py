"""Signature tree: similar pairs among a bounded number of token sets.

The leaves are the sets; each inner node holds the bitwise OR of its
children's token bitmaps and the range of their sizes.  Walking the tree
against itself, a pair of nodes is dropped as soon as no two sets below them
can overlap enough, or if all of these belong to one group that is connected
already; only leaf pairs that survive are compared exactly.

``outline`` makes a set's bitmap by itself, an eighth of the tokens' size or
a little more, so that sets can be ruled out before their tokens move.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
_BITS_PER_TOKEN, _LEAST_BITS, _MOST_BITS = 64, 1 << 10, 1 << 16
_OUTLINE_BITS_PER_TOKEN, _LEAST_OUTLINE_BITS = 8, 64
#: Bitmap words that are compared at once: they stay in a processor's cache, and Python workers stay small.
_WORDS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Level:
    """Nodes of one depth: OR-combined bitmaps, size ranges, most tokens that share a bit with another, and the only group (-1: several)."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    excess: np.ndarray
    group: np.ndarray


def _large_groups(groups: np.ndarray) -> np.ndarray:
    """Per set its group if that has many sets, else -1: a sort key that leaves the sets of a large group under nodes of their own."""
    _, index, count = np.unique(groups, return_inverse=True, return_counts=True)
    return np.where(count[index] >= FAN_OUT ** 2, index, -1)


def outline(tokens: np.ndarray) -> bytes:
    """A set's token bitmap, of a width that is a power of two and follows from the set's size."""
    bits = max(_LEAST_OUTLINE_BITS, 1 << (len(tokens) * _OUTLINE_BITS_PER_TOKEN - 1).bit_length())
    row = np.zeros(bits, dtype=bool)
    row[tokens & np.uint64(bits - 1)] = True
    return np.packbits(row).tobytes()


def possible_pairs(outlines: Sequence[bytes], sizes: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of different groups that their outlines do not rule out; ``percent`` must be above 50.

    Sizes of a similar pair differ by less than a factor of two, so the two
    outlines have the same width, or one is folded once to meet the other.
    """
    widths, found = np.array([len(o) for o in outlines]), []
    for width in np.unique(widths).tolist():
        own = np.flatnonzero((widths == width) | (widths == 2 * width))
        own = own[np.lexsort((np.array([outlines[i][:8] for i in own]), _large_groups(groups[own])))]
        bitmaps = np.stack([np.bitwise_or.reduce(np.frombuffer(outlines[i], dtype=np.uint64).reshape(-1, width // 8), axis=0) for i in own])
        excess = sizes[own] - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        a, b = candidate_pairs(_above(Level(bitmaps, sizes[own], sizes[own], excess, groups[own])), percent)
        a, b = own[a], own[b]
        here = (widths[a] == width) | (widths[b] == width)
        found.append((a[here], b[here]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _leaves(sets: Sequence[np.ndarray], groups: np.ndarray) -> Level:
    sizes = np.array([len(s) for s in sets])
    wanted = int(sizes.mean()) * _BITS_PER_TOKEN
    bits = min(_MOST_BITS, max(_LEAST_BITS, 1 << max(0, wanted - 1).bit_length()))
    bitmaps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for bitmap, tokens in zip(bitmaps, sets, strict=True):
        row = np.zeros(bits, dtype=bool)
        row[tokens & np.uint64(bits - 1)] = True
        bitmap[:] = np.packbits(row).view(np.uint64)
    return Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64), groups)


def _above(leaves: Level) -> list[Level]:
    """The tree's levels, leaves first; each level has a quarter of the nodes of the one below."""
    levels = [leaves]
    while len(levels[-1].smallest) > 1:
        below = levels[-1]
        first = np.arange(0, len(below.smallest), FAN_OUT)
        group = np.minimum.reduceat(below.group, first)
        levels.append(Level(np.bitwise_or.reduceat(below.bitmaps, first), np.minimum.reduceat(below.smallest, first),
                            np.maximum.reduceat(below.largest, first), np.maximum.reduceat(below.excess, first),
                            np.where(group == np.maximum.reduceat(below.group, first), group, -1)))
    return levels


def _may_match(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below node ``a[i]`` and some set of another group below ``b[i]`` can reach the similarity.

    Common tokens fall on common bits; tokens that share a bit with another
    of their own set can add ``excess`` more.  A similarity of p percent
    needs an overlap of p / (100 + p) of both sizes together.
    """
    low, high = level.smallest[a] + level.smallest[b], np.minimum(level.largest[a], level.largest[b])
    fits = (high * (100 + percent) >= percent * low) & ((level.group[a] != level.group[b]) | (level.group[a] < 0))
    a, b, out = a[fits], b[fits], fits.copy()
    common = np.zeros(len(a), dtype=np.int64)
    step = max(1, _WORDS_AT_ONCE // max(1, level.bitmaps.shape[1]))
    for i in range(0, len(a), step):
        shared = level.bitmaps[a[i:i + step]] & level.bitmaps[b[i:i + step]]
        common[i:i + step] = np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(high[fits], common + np.minimum(level.excess[a], level.excess[b]))
    out[fits] = overlap * (100 + percent) >= percent * low[fits]
    return out


def candidate_pairs(levels: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaf pairs (a < b) that the walk from the root could not rule out."""
    a = b = np.zeros(1, dtype=np.int64)
    for depth in range(len(levels) - 1, 0, -1):
        keep = _may_match(levels[depth], a, b, percent)
        count, child = len(levels[depth - 1].smallest), np.arange(FAN_OUT)
        left = (a[keep, None, None] * FAN_OUT + child[:, None] + 0 * child).ravel()
        right = (b[keep, None, None] * FAN_OUT + 0 * child[:, None] + child).ravel()
        real = (left < count) & (right < count) & ((left < right) if depth == 1 else (left <= right))
        a, b = left[real], right[real]
    if len(levels) == 1:
        return a[:0], b[:0]
    keep = _may_match(levels[0], a, b, percent)
    return a[keep], b[keep]


def is_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets of distinct tokens have a Jaccard similarity of ``percent`` / 100 or more."""
    small, large = (x, y) if len(x) <= len(y) else (y, x)
    at = np.searchsorted(large, small)
    common = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * common >= percent * (len(x) + len(y) - common)


def similar_links(sets: Sequence[np.ndarray], groups: Sequence[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    ``groups`` numbers what is connected already.  Pairs inside one group
    are not compared, so that a cluster of m near copies costs about m
    comparisons.  Each group that grew is returned as a star: one set of each
    group that went into it, linked with the first of them.
    """
    order = np.array(sorted(range(len(sets)), key=lambda i: (len(sets[i]).bit_length(), sets[i][0])), dtype=np.int64)
    order = order[np.argsort(_large_groups(np.asarray(groups)[order]), kind="stable")]
    sets, given = [sets[i] for i in order], np.asarray(groups)[order]
    group = given.copy()
    a, b = candidate_pairs(_above(_leaves(sets, given)), percent)
    grown = set()
    while len(a):
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        _, now = np.unique(a, return_index=True)  # one pair of each set, then drop what has become connected
        for i, j in zip(a[now].tolist(), b[now].tolist(), strict=True):
            if group[i] != group[j] and is_similar(sets[i], sets[j], percent):
                grown = grown - {group[j]} | {group[i]}
                group[group == group[j]] = group[i]
        a, b = np.delete(a, now), np.delete(b, now)
    links = []
    for members in (np.flatnonzero(group == g) for g in grown):
        star = np.sort(order[members[np.unique(given[members], return_index=True)[1]]]).tolist()
        links += [(i, star[0]) for i in star[1:]]
    return links

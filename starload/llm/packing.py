"""Packing documents into token sequences of near-equal length.

Documents are tokenized once.  A document longer than a sequence fills whole
sequences of its own; what is left over, and every shorter document, is a
piece.  A pool of pieces is divided into windows by Karmarkar-Karp
differencing: partial partitions are merged so that the fullest windows of
one meet the emptiest of the other.  There is one more window each time the
pool exceeds the capacity of its windows; what a single window holds too much
is cut off and fills another.  Only full windows leave a pool; what is left
over waits for the next pool, however short the documents are.

Each partition of the input is packed by itself, so no text or token moves
between machines, and memory is bounded by the pool and one document.  The
last pool of a partition leaves less than one sequence of room.

Defined results: a NULL or empty text is the end token alone; repeated rows
are packed each on its own; other columns are ignored.
"""

from __future__ import annotations

import heapq
import itertools
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import text_slices

CAPACITY = 2048
END_TOKEN = 1
#: Pieces that are divided into windows together; more if they do not fill one.
POOL_PIECES = 512
#: Words whose tokens a Python worker remembers, at about 250 bytes each.
CACHED_WORDS = 600_000
#: Bytes of text that are tokenized together (a longer text alone).
SLICE_BYTES = 1 << 20
#: Words that are encoded at once; the tokenizer needs about 500 bytes for each meanwhile.
WORDS_AT_ONCE = 4096
_BATCH_TOKENS = 1 << 20
_MARK = "\0"


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words.

    For vocabularies that drop white space and never join words across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer, self._known = Tokenizer.from_file(path), {}
        self._mark = self._encode(_MARK)[0]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` as long texts, with a mark behind each that tells where its ids end."""
        odd = [w for w in words if _MARK in w]
        if odd:
            self._known.update((w, np.array(self._encode(w), dtype="<u4").tobytes()) for w in odd)
            words = [w for w in words if _MARK not in w]
        for part in itertools.batched(words, WORDS_AT_ONCE):
            ids = np.array(self._encode(f" {_MARK} ".join([*part, ""])), dtype="<u4")
            packed, ends = ids.tobytes(), (np.flatnonzero(ids == self._mark) * 4).tolist()
            starts = [0, *[end + 4 for end in ends]]
            self._known.update((w, packed[start:end]) for w, start, end in zip(part, starts, ends, strict=False))

    def ids(self, texts: Sequence[str | None], most_known: int = CACHED_WORDS) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers.

        When more than ``most_known`` words are remembered, those that came last
        are forgotten: frequent words come early.
        """
        known, split = self._known, [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(known) > most_known:
            for word in list(itertools.islice(reversed(known), len(known) - most_known // 2)):
                del known[word]
        new = set().union(*split).difference(known)
        if new:
            self._learn(list(new))
        return [b"".join(map(known.__getitem__, words)) for words in split]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def balanced_windows(lengths: Sequence[int], windows: int) -> tuple[np.ndarray, list[list[int]]]:
    """Divide items among ``windows`` by multiway differencing; returns the window sums and their items."""
    order = itertools.count()
    heap = []
    for item, length in enumerate(lengths):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = length
        heap.append((-length, next(order), sums, [[item]] + [[]] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = sums + other[::-1]
        items = [a + b if a and b else a or b for a, b in zip(items, reversed(more), strict=True)]
        down = np.argsort(-sums, kind="stable")
        sums = sums[down] - sums[down[-1]]
        heapq.heappush(heap, (-int(sums[0]), next(order), sums, [items[i] for i in down]))
    items = heap[0][3]
    return np.array([sum(lengths[i] for i in window) for window in items]), items


def fill_windows(lengths: Sequence[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (item, start, end): as many as the total needs, none above the capacity.

    The balanced windows differ by a few per cent.  What exceeds the capacity
    is cut off the longest item of its window and fills the windows with room.
    """
    windows = max(1, -(-sum(lengths) // capacity))
    sums, items = balanced_windows(lengths, windows)
    placed = [[(i, 0, lengths[i]) for i in window] for window in items]
    cut = []
    for window, extra in zip(placed, (sums - capacity).tolist(), strict=True):
        while extra > 0:
            longest = max(range(len(window)), key=lambda i: window[i][2] - window[i][1])
            item, start, end = window.pop(longest)
            kept = max(start, end - extra)
            if kept > start:
                window.append((item, start, kept))
            cut.append((item, kept, end))
            extra -= end - kept
    for window, room in zip(placed, (capacity - sums).tolist(), strict=True):
        while room > 0 and cut:
            item, start, end = cut.pop()
            taken = min(end, start + room)
            window.append((item, start, taken))
            if taken < end:
                cut.append((item, taken, end))
            room -= taken - start
    return [window for window in placed if window]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, cached_words: int = CACHED_WORDS) -> DataFrame:
    """One row per piece: id, start, length, ids (binary, unsigned 32-bit), doc_tokens, sequence_id and offset.

    Fewer ``cached_words`` take less memory and more time.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([END_TOKEN], dtype="<u4").tobytes()
        sequence = itertools.count(TaskContext.get().partitionId() << 33)
        pool: list[tuple] = []
        ready: list[tuple] = []
        id_arrow: pa.DataType | None = None

        def place(pieces: Sequence[tuple]) -> None:
            number, offset = next(sequence), 0
            for piece in pieces:
                ready.append((*piece, number, offset))
                offset += piece[2]

        def hold_back(extra: int) -> list[tuple]:
            """Take the last ``extra`` tokens out of the pool."""
            held = []
            while extra:
                key, begin, length, ids, total = pool.pop()
                kept = max(0, length - extra)
                if kept:
                    pool.append((key, begin, kept, ids[:4 * kept], total))
                held.append((key, begin + kept, length - kept, ids[4 * kept:], total))
                extra -= length - kept
            return held

        def place_pool(held: Sequence[tuple] = ()) -> None:
            for window in fill_windows([piece[2] for piece in pool], capacity):
                place([(key, begin + start, end - start, ids[4 * start:4 * end], total)
                       for (key, begin, _, ids, total), start, end in ((pool[i], start, end) for i, start, end in window)])
            pool[:] = held

        def batch() -> pa.RecordBatch:
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready, strict=True), types, strict=True)], names=names)
            ready.clear()
            return out

        waiting = pooled = 0
        for rows in batches:
            id_arrow = rows.schema.field(0).type
            slices = (rows.slice(first, last - first) for first, last in text_slices(rows.column(1), SLICE_BYTES))
            for key, ids in (pair for part in slices for pair in zip(part.column(0).to_pylist(), tokenizer.ids(part.column(1).to_pylist(), cached_words), strict=True)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    piece = (key, start, len(part) // 4, part, total)
                    if piece[2] == capacity:
                        place([piece])
                    else:
                        pool.append(piece)
                        pooled += piece[2]
                waiting += total
                if len(pool) >= POOL_PIECES and pooled >= capacity:
                    pooled %= capacity
                    place_pool(hold_back(pooled))
                if waiting > _BATCH_TOKENS and ready:
                    yield batch()
                    waiting = 0
        if pool:
            place_pool()
        if ready:
            yield batch()

    return docs.select(id_col, text_col).mapInArrow(
        pack, f"`{id_col}` {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32`` in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

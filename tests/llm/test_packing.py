"""Packing: every token once, no sequence too long, little padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starload.llm.jobs import tokenizer_path
from starload.llm.packing import END_TOKEN, balanced_windows, fill_windows, pack_documents
from tests.llm.corpus import ODD_ROWS, documents, words


def test_pieces_hold_every_token_once(spark):
    rows = [(i + 100 if i is not None else 99, t) for i, t in dict(ODD_ROWS).items()] + [(i, " ".join(words(i * 3, i)).title() + ", 'tis 5!") for i in range(90)]
    pieces = pack_documents(documents(spark, rows).coalesce(2), tokenizer_path()).collect()
    plain, parts, sequences = Tokenizer.from_file(tokenizer_path()), defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        parts[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        expected = plain.encode(text or "", add_special_tokens=False).ids + [END_TOKEN]
        assert sum((ids for _, ids in sorted(parts[doc_id])), []) == expected
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_short_documents_fill_their_sequences(spark):
    for text, count in (("a b c d", 3000), ("", 5000), (" ".join("abcdefgh"), 2000)):
        pieces = pack_documents(documents(spark, [(i, text) for i in range(count)]).coalesce(1), tokenizer_path()).collect()
        parts, total = defaultdict(list), sum(p.length for p in pieces)
        for p in pieces:
            assert len(p.ids) == 4 * p.length
            parts[p.doc_id].append((p.start, p.length))
        for i in range(count):
            starts, lengths = zip(*sorted(parts[i]), strict=True)
            assert list(starts) == [sum(lengths[:n]) for n in range(len(lengths))] and sum(lengths) == total // count
        assert len({p.sequence_id for p in pieces}) == -(-total // 2048)


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 900, 2000).tolist()
    sums, items = balanced_windows(lengths, 100)
    assert sorted(i for window in items for i in window) == list(range(2000)) and sums.max() - sums.min() <= 20
    for some in (lengths[:300], [2047, 2, 2047], [1], [2047] * 5):
        windows = fill_windows(some)
        assert len(windows) == -(-sum(some) // 2048) and all(sum(end - start for _, start, end in w) <= 2048 for w in windows)
        parts = sorted(part for window in windows for part in window)
        assert all(end > start for _, start, end in parts)
        for item, length in enumerate(some):
            own = [(start, end) for i, start, end in parts if i == item]
            assert own[0][0] == 0 and own[-1][1] == length and all(a[1] == b[0] for a, b in zip(own, own[1:], strict=False))


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    pieces = pack_documents(docs, os.path.abspath(tokenizer_path())).collect()
    assert sorted((p.doc_id or 0, p.length) for p in pieces) == [(0, 1), (1, 3), (1, 3)]
    assert pack_documents(docs.where("false"), tokenizer_path()).count() == 0

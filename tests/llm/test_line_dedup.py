"""Repeated lines against a plain version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starload.llm import jobs, line_dedup
from tests.llm.corpus import documents, words

MENU, LICENCE = "Home | About us | Contact and imprint", "Licensed under terms É that nobody reads"


def plain_rows(rows: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders, out = defaultdict(list), []
    for i, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(i)
    stays = {line: max((i for i in ids if i is not None), default=None) for line, ids in holders.items() if len(ids) >= 3 and len(line) >= 20}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays.get(key(line), i) == i]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def texts() -> list[tuple]:
    rng, rows = random.Random(8), []
    for i in range(200):
        lines = [" ".join(words(rng.randint(0, 8), rng.randint(0, 150))) for _ in range(rng.randint(0, 9))]
        lines += [rng.choice([MENU, f"\t{MENU.upper()} \r", f"\x0b{LICENCE}", LICENCE.replace("É", "é"), " " + MENU, "short", ""]) for _ in range(rng.randint(0, 3))]
        rng.shuffle(lines)
        rows.append((i * 3, "\n".join(lines)))
    return [*rows, (1, None), (2, ""), (4, "\n\n"), (None, f"{MENU}\nown"), (5, MENU), (7, f"{MENU}\n" * 3000), (8, "\n".join(words(4000, 3))), (8, f"{LICENCE}\nx"), (8, f"{LICENCE}\nx")]


@pytest.mark.parametrize("broadcast", [True, False])
def test_documents_equal_a_plain_version(spark, folder, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", 0)
        monkeypatch.setattr(line_dedup, "BROADCAST_POSITIONS", 0)
    documents(spark, texts()).write.parquet(f"{folder}/documents.parquet")
    found = jobs.documents_without_repeated_lines(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == plain_rows(texts())
    assert sum(r.n_dropped for r in found) > 3000


def test_nothing_repeated_and_no_rows(spark):
    docs = documents(spark, [(1, f"{MENU}\na"), (2, f"{MENU}\nb"), (3, None)])
    assert {(r.row.doc_id, r.kept, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()} == {
        (1, f"{MENU}\na", 2, 0), (2, f"{MENU}\nb", 2, 0), (3, "", 1, 0)}
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0

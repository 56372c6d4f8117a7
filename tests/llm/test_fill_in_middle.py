"""Boundary sets against plain lists, and rearranged texts against a plain version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import boundary_set, fill_in_middle, jobs
from tests.llm.corpus import ODD_ROWS, documents, words


@pytest.mark.parametrize("density", [0.0005, 0.4, 0.9999, 1.0, 0.0])
def test_selection_in_every_container(density):
    mask = np.random.default_rng(1).random(200_000) < density
    found, places = boundary_set.BoundarySet(mask), np.flatnonzero(mask)
    assert len(found) == len(places)
    for rank in {*range(0, len(places), 997), len(places) - 1} if len(places) else ():
        assert found.select(rank) == places[rank]
    with pytest.raises(IndexError):
        found.select(len(places))


def plain_row(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        form, output = "plain", text
    elif h[3] % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    chars = (None, None) if form == "plain" else (len(prefix), len(middle))
    return doc_id, len(units), form, *chars, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text))


def test_documents_equal_a_plain_version(spark, folder):
    rows = [*ODD_ROWS, (50, "a<P>b"), (51, "<M>"), (52, "<<S"), (53, "\U0001f642" * 70_000 + "x")]
    rows += [(100 + i, "\r\n".join(words(i % 9, i)) + "<é" * (i % 4) + "P>" * (i % 3)) for i in range(120)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = [tuple(r) for r in jobs.rearranged_documents(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted((plain_row(*row) for row in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    none = fill_in_middle.rearrange(documents(spark, rows).where("false"))
    assert none.select(fill_in_middle.restore(F.col("output"), F.col("form"))).count() == 0

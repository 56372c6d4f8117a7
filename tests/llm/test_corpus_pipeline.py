"""The whole way from documents to sequences, on odd rows and on none."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from tests.llm.corpus import ODD_ROWS, documents, words


def test_odd_rows_and_no_rows(spark, folder):
    good = [(100 + i, " ".join(words(60, i))) for i in range(30)]
    secret = (200, " ".join(words(60, 99)) + " password=abcdefgh1234")  # made up for the test
    docs = documents(spark, [*ODD_ROWS, *good, secret, *good[:5], (None, good[0][1]), (300, good[1][1].upper())])
    kept = docs
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert kept.count() == len(rows) and {i for i, _ in good} | {200} <= set(rows) and not {1, 2, 3, 300, None} & set(rows)
    assert rows[200].endswith(" password=[SECRET]")

    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = run(spark, folder).collect()
    assert pieces and all(0 <= p.offset and p.offset + p.length <= 2048 for p in pieces) and {p.doc_id for p in pieces} <= set(rows)
    docs.where("false").write.parquet(f"{folder}/none/documents.parquet")
    assert run(spark, f"{folder}/none").count() == 0

"""Target weights and the sample that meets them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.llm import mixing
from tests.llm.corpus import ODD_ROWS, documents, words


def plain_targets(sizes: dict) -> dict:
    """Share out by weight, cut at twice the size, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}
    rest, open_names = 1.5 * sum(sizes.values()), set(names)
    while open_names:
        unit = rest / sum(weight[s] for s in open_names)
        full = {s for s in open_names if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_names}
        target |= {s: 2.0 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        open_names -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "c": 50, None: 400}, {"a": 10}, {"a": 5, "b": 5, "c": 5000, "d": 1, "e": 800}, {"a": 0, "b": 7}])
def test_targets(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_each_source_comes_near_its_target(spark):
    rows = [(i, " ".join(words(1 + i % 37, i))) for i in range(3000)]
    sources = ["hot" if i % 3 else (None if i % 2 else f"s{i % 5}") for i in range(3000)]
    docs = documents(spark, rows, sources)
    mixed = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies", "taken").collect()
    assert len(mixed) == 3000 and all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in mixed)
    for source in set(sources):
        own = [r for r in mixed if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 37
    again = mixing.mix_sources(docs.repartition(7)).select("row.doc_id", "taken").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.taken) for r in mixed)


def test_taking_the_mix_repeats_rows_and_keeps_columns(spark):
    docs = documents(spark, ODD_ROWS)
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    expected = mixing.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert taken.count() == expected
    assert mixing.take_mix(docs.where("false")).count() == 0 and mixing.take_mix(docs.where("text is null")).count() == 0


def test_documents_without_ids_are_drawn_apart(spark):
    docs = documents(spark, [(None, " ".join(words(6, i))) for i in range(4000)], ["a" if i % 4 else "b" for i in range(4000)])
    by_source = mixing.mix_sources(docs).groupBy("row.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(by_source) == 2 and all(abs(r.taken - r.target) <= 6 for r in by_source)


def test_long_documents_are_taken_more_often(spark):
    docs = documents(spark, [(i, " ".join(["word"] * (900 if i % 2 else 30))) for i in range(2000)], ["a" if i % 3 else "b" for i in range(2000)])
    often = {(r.source, r["size"]): r.copies for r in mixing.mix_sources(docs).groupBy("row.source", "size").agg(F.avg("copies").alias("copies")).collect()}
    assert all(often[source, 900] > often[source, 30] + 0.1 for source in "ab" if 0.1 < often[source, 900] < 1.9)

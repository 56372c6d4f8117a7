"""Exact search against a plain one."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from starload.llm import top_k

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def search(spark, rows, k=3):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = top_k.top_k(table, F.col("vec_id") % 5 == 0, k).collect()
    return sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found)


def plain(rows, k=3):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in usable if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_a_plain_search_over_blocks_and_merging_steps(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 4)
    monkeypatch.setattr(top_k, "FAN_IN", 2)
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, -0.25, 0.125, 0.75]) for _ in range(4)]) for i in range(60)]
    assert search(spark, rows) == plain(rows)


def test_rows_of_one_id_are_one_query_and_one_neighbour(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, -0.25, 0.125, 0.75]) for _ in range(4)]) for i in range(30)]
    repeated = rows + rows[:12] + rows[:6]
    assert search(spark, repeated) == plain(rows)
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 4)
    monkeypatch.setattr(top_k, "FAN_IN", 2)
    assert search(spark, repeated) == plain(rows)
    assert search(spark, [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (1, [2.0, 0.0]), (1, [0.0, 3.0]), (2, [1.0, 1.0])]) == [(5, 1, 1, 3 * 65536), (5, 2, 2, 65536)]


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.5, 0.5]),
            (7, [0.5, 0.5]), (10, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (8, [2.0 ** 30, -2.0 ** 30]), (15, [2.0 ** 20, 2.0 ** 20])]
    assert search(spark, rows) == plain(rows)
    assert search(spark, []) == [] and search(spark, [(5, [1.0])]) == []


def test_no_large_join_on_the_vector_length_alone(spark):
    """Without automatic broadcasts the blocks still meet by shard, not by the one length that all vectors share."""
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(60)], "vec_id bigint, embedding array<double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = top_k.top_k(vectors, F.col("vec_id") % 20 == 0, k=2)
        plan = found._jdf.queryExecution().toString()
        assert "SortMergeJoin [shard" in plan and "SortMergeJoin [length" not in plan
        assert {(r.query_id, r.rank, r.vec_id) for r in found.collect()} == {(0, 1, 1), (0, 2, 2), (20, 1, 59), (20, 2, 58), (40, 1, 59), (40, 2, 58)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

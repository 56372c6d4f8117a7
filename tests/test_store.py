"""The versioned table store: atomic replace, appends by name, tags and failed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.sources.store import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_replace_then_append(spark, store):
    store.replace("t", spark.createDataFrame([(1, "a")], "id bigint, v string"))
    store.append("t", spark.createDataFrame([(2, "b")], "id bigint, v string"), tag="batch-0")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    assert store.tags("t") == {"batch-0"}
    store.replace("t", spark.createDataFrame([(3, "c")], "id bigint, v string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(3, "c")]
    assert store.tags("t") == set()


def test_failed_write_keeps_previous_contents(spark, store):
    store.replace("t", spark.createDataFrame([(1,)], "id bigint"))
    bad = spark.range(0, 100).withColumn("id", F.when(F.col("id") == 42, F.raise_error(F.lit("boom")))
                                                 .otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [tuple(r) for r in store.read("t").collect()] == [(1,)]
    assert len(store.versions("t")) == 2 and len(store.live_versions("t")) == 1


def test_append_matches_columns_by_name(spark, store):
    store.create("t", "b string, a bigint")
    store.append("t", spark.createDataFrame([(1, "x")], "a bigint, b string"))
    store.append("t", spark.createDataFrame([(2,)], "a bigint"))
    assert set(tuple(r) for r in store.read("t").collect()) == {("x", 1), (None, 2)}
    with pytest.raises(ValueError):
        store.append("t", spark.createDataFrame([(1,)], "c bigint"))


def test_read_missing_table(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("missing")
    assert store.read("missing", "a bigint").count() == 0


def test_write_counts_rows_without_rereading(spark, store):
    assert store.replace("t", spark.range(0, 1234)) == 1234
    assert store.append("t", spark.range(0, 0)) == 0


def test_max_value_uses_recorded_maxima(spark, store):
    store.append("t", spark.range(5, 10), track_max="id")
    store.append("t", spark.range(20, 25))
    store.append("t", spark.range(0, 0), track_max="id")
    assert store.max_value("t", "id") == 24
    assert store.max_value("missing", "id") == 0


def test_changes_are_only_appended_and_compaction_keeps_the_latest_rows(spark, store):
    from starload.plans.sales.incremental import apply_changes, current_rows
    for day in range(40):
        rows = [(i, f"v{day if i == day % 5 else 0}") for i in range(5)]
        apply_changes(store, "copy", spark.createDataFrame(rows, "id bigint, v string"), "id")
    assert len(store.live_versions("copy")) == 40 and store.read("copy").count() < 5 + 2 * 40
    store.compact("copy")
    assert len(store.live_versions("copy")) == 1 and store.read("copy").count() == 5
    got = sorted(tuple(r) for r in current_rows(store, "copy", "id").collect())
    assert got == [(0, "v0"), (1, "v0"), (2, "v0"), (3, "v0"), (4, "v39")]


def test_many_versions_are_read_in_one_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for number in range(12):
        store.append("t", spark.createDataFrame([(number % 5, number)], "k int, n int"))
    latest = store.read_latest("t", "k")
    assert {(r.k, r.n) for r in latest.collect()} == {(0, 10), (1, 11), (2, 7), (3, 8), (4, 9)}
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Union" not in plan

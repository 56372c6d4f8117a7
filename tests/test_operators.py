"""Operators on small tables: merges, keys, diffs, joins and validation, with brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.operators.joins import left_join_fanout, lookup_key, orphans
from starload.operators.keys import append_ids, assign_keys
from starload.operators.merge import (
    DuplicateKeyError, assert_unique, changed_rows, duplicate_keys, insert_missing, snapshot_diff, upsert,
)
from starload.operators.profile import column_cardinality, frequent_values, null_counts
from starload.operators.quality import Rule, reject_report, to_reject_log, validate

TARGET = [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")]
SOURCE = [(10, "z"), (20, None), (5, "n")]


def target_df(spark):
    return spark.createDataFrame(TARGET, "key bigint, id bigint, email string")


def source_df(spark):
    return spark.createDataFrame(SOURCE, "id bigint, email string")


def test_upsert_overwrites_with_null_and_adds_new_keys(spark):
    merged = upsert(target_df(spark), source_df(spark), on="id", key="key")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 10, "z"), (2, 20, None), (3, 30, "c"), (4, 5, "n")]


def test_upsert_again_changes_nothing(spark):
    once = upsert(target_df(spark), source_df(spark), on="id", key="key")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = upsert(once, source_df(spark), on="id", key="key")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_insert_missing_never_updates(spark):
    added = insert_missing(target_df(spark), source_df(spark), "id", "key")
    assert [tuple(r) for r in added.collect()] == [(4, 5, "n")]


def test_assert_unique_refuses_null_and_repeats(spark):
    assert_unique(source_df(spark), "id")
    with pytest.raises(DuplicateKeyError):
        assert_unique(spark.createDataFrame([(1,), (1,)], "id bigint"), "id")
    with pytest.raises(DuplicateKeyError):
        assert_unique(spark.createDataFrame([(1,), (None,)], "id bigint"), "id")


def test_duplicate_keys_counts_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 2), (2, 2), (2, 2)], "a bigint, b bigint")
    assert sorted(tuple(r) for r in duplicate_keys(df, ["a", "b"]).collect()) == [(1, 1, 2), (2, 2, 3)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_assign_keys_dense_in_order_whatever_the_partitioning(spark, partitions):
    ids = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("nk")).repartition(partitions)
    keyed = assign_keys(ids, "k", ["nk"], start_after=100, partitions=partitions)
    got = sorted((r.nk, r.k) for r in keyed.collect())
    assert [k for _, k in got] == list(range(101, 2101))


def test_assign_keys_empty_input(spark):
    empty = spark.createDataFrame([], "nk bigint")
    assert assign_keys(empty, "k", ["nk"]).count() == 0


def test_append_ids_distinct_and_positive(spark):
    ids = [r.k for r in append_ids(spark.range(0, 5000).repartition(5), "k", start_after=9).collect()]
    assert len(set(ids)) == 5000 and min(ids) >= 10


def test_snapshot_diff_and_changed_rows(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "id bigint, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (5, "e")], "id bigint, v string")
    diff = sorted(tuple(r) for r in snapshot_diff(old, new, "id").collect())
    assert diff == [(3, "update"), (4, "delete"), (5, "insert")]
    changed = sorted(tuple(r) for r in changed_rows(new, old, "id").collect())
    assert changed == [(3, "C"), (5, "e")]


def test_left_join_fanout_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (4, "d")], "k bigint, l string")
    # One hot key on the right, as when one customer places most orders.
    right = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7), (3, 8), (None, 9)], "k bigint, r int")
    expected = sorted(map(tuple, left.join(right, "k", "left").select("k", "l", "r").collect()), key=repr)
    got = sorted(map(tuple, left_join_fanout(left, right, "k", ["r"]).select("k", "l", "r").collect()), key=repr)
    assert got == expected


def test_orphans_skip_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id bigint, pid bigint")
    parent = spark.createDataFrame([(10,), (None,)], "pid bigint")
    assert [tuple(r) for r in orphans(child, parent, "pid", "pid").select("id").collect()] == [(3,)]


def test_lookup_key_on_an_expression(spark):
    orders = spark.createDataFrame([(1, True), (2, None)], "o bigint, f boolean")
    dim = spark.createDataFrame([(1, "Online"), (2, "Offline")], "k bigint, name string")
    label = F.when(F.col("f"), "Online").otherwise("Offline")
    got = sorted(tuple(r) for r in lookup_key(orders, dim, label, "name", "k").select("o", "k").collect())
    assert got == [(1, 1), (2, 2)]


def test_validate_routes_each_row_once(spark):
    df = spark.createDataFrame([(None, 1), (2, None), (3, 3)], "a bigint, b bigint")
    rules = [Rule("no a", F.col("a").isNull()), Rule("no b", F.col("b").isNull())]
    valid, rejected = validate(df, rules)
    assert valid.count() + rejected.count() == df.count()
    assert sorted(r.reason for r in rejected.collect()) == ["no a", "no b"]
    import datetime as dt
    log = to_reject_log(rejected, "stg_X", "a", "reason", dt.datetime(2025, 1, 1))
    assert sorted(r.record_id for r in log.collect()) == ["2", "NULL"]
    assert sorted(tuple(r) for r in reject_report(log).collect()) == [("stg_X", "no a", 1), ("stg_X", "no b", 1)]


def test_null_counts_one_row_even_when_empty(spark):
    empty = spark.createDataFrame([], "a string, b bigint")
    assert [tuple(r) for r in null_counts(empty).collect()] == [(0, 0)]


def test_column_cardinality_exact_for_small_counts(spark):
    df = spark.range(0, 20000).select((F.col("id") % 97).alias("small"), F.col("id").alias("big"),
                                      F.lit(None).cast("string").alias("nulls"))
    got = {r.column_name: r.approx_distinct for r in column_cardinality(df).collect()}
    assert got["small"] == 97 and got["nulls"] == 0
    assert abs(got["big"] - 20000) / 20000 < 0.05


def test_frequent_values_finds_heavy_hitters(spark):
    df = spark.range(0, 10000).select(F.when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id")).alias("p"))
    got = {r.p: r.share for r in frequent_values(df, "p", 0.01).collect()}
    assert got == {7: 0.3}


def test_guard_unique_fails_the_consuming_job(spark):
    from starload.operators.merge import guard_unique
    ok = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert guard_unique(ok, "id").count() == 2
    for rows in ([(1,), (1,)], [(1,), (None,)]):
        with pytest.raises(Exception, match="NULL or repeated key"):
            guard_unique(spark.createDataFrame(rows, "id bigint"), "id").collect()


def test_frequent_values_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "p bigint")
    out = frequent_values(empty, "p", 0.01)
    assert out.count() == 0 and out.columns == ["p", "share"]

"""Jobs that continue what earlier runs stored: a warehouse, a history, order loads from mark to mark."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.jobs import incremental, warehouse
from starload.jobs.common import fresh_store, source
from starload.plans.sales import existing, history
from starload.plans.sales import warehouse as star
from tests.conftest import data_dir
from tests.test_jobs_match_sql import normalized

OPEN_KEYS = {
    "load_existing_warehouse": (warehouse.load_existing_warehouse, warehouse.LOAD_EXISTING_WAREHOUSE_SQL, "fact_key"),
    "customer_history": (incremental.customer_history, incremental.CUSTOMER_HISTORY_SQL, "version_key"),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(OPEN_KEYS))
def test_matches_sql_apart_from_its_new_keys(spark, duck_views, scale, name):
    job, query, key = OPEN_KEYS[name]
    df = job(spark, data_dir(scale))
    expected = duck_views(data_dir(scale)).sql(query)
    assert df.select(key).distinct().count() == df.count()
    assert df.drop(key).columns == expected.columns
    assert normalized(df.drop(key).collect()) == normalized(expected.fetchall())


def test_stored_rows_keep_their_keys_and_a_second_load_adds_nothing(spark):
    src, store = source(spark, data_dir("sf0.001")), fresh_store(spark, "test-existing")
    existing.adopt_warehouse(src, store)
    first = star.load_all(src, store)
    stored = src.table("sales_fact_prior").select(*star.FACT_COLUMNS)
    assert stored.exceptAll(first).isEmpty()
    before = normalized(existing.named_fact(store).collect())
    existing.adopt_warehouse(src, store)
    star.load_all(src, store)
    assert normalized(existing.named_fact(store).collect()) == before


def test_a_second_repair_changes_nothing(spark):
    src, store = source(spark, data_dir("sf0.001")), fresh_store(spark, "test-repair")
    existing.adopt_warehouse(src, store)
    star.load_dimensions(src, store)
    existing.repair_fact_keys(src, store)
    repaired = existing.named_fact(store)
    assert repaired.where("(customer_key IS NULL) != (customer_id IS NULL) OR (brand_key IS NULL) != (brand_name IS NULL)").isEmpty()
    before = normalized(repaired.collect())
    existing.repair_fact_keys(src, store)
    assert normalized(existing.named_fact(store).collect()) == before


def test_history_closes_reopens_and_ignores_repeats(spark):
    store, days = fresh_store(spark, "test-history"), [dt.date(2025, 1, d) for d in (1, 2, 3)]
    snapshots = [spark.createDataFrame(rows, "id bigint, v string")
                 for rows in ([(1, "a"), (2, None), (3, "c")], [(1, "b"), (2, None)], [(1, "b"), (2, None), (3, "c")])]
    written = [history.apply_snapshot(store, "h", s, "id", day) for s, day in zip(snapshots, days, strict=True)]
    assert written == [3, 3, 1]
    assert history.apply_snapshot(store, "h", snapshots[2], "id", days[2]) == 0
    assert history.apply_snapshot(store, "h", snapshots[0], "id", days[0]) == 0
    rows = history.read_history(store, "h").drop("version_key").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        (1, "a", days[0], days[1], False), (1, "b", days[1], None, True), (2, None, days[0], None, True),
        (3, "c", days[0], days[1], False), (3, "c", days[2], None, True)], key=repr)

"""The stored sales report: only added rows are read, and a stopped refresh is repeated without harm."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.jobs.common import fresh_store
from starload.plans.sales import report, warehouse
from tests.conftest import rows_of

LINES = [(1, 10, 1, 1, 1, "2024-01-05", 2, "5.0", "10.0"), (2, 10, 2, 2, 1, "2024-01-05", 1, "1.0", "1.0"), (3, 11, 3, None, 2, "2024-02-01", 1, "3.0", "3.0"),
         (4, 11, 4, 99, 2, "2024-02-01", 4, "1.0", "4.0"), (5, 10, 5, 1, 1, "2024-01-05", 1, "2.0", "2.0"), (6, 12, 6, 1, 1, "2024-01-09", 1, "2.0", "2.0"),
         (7, 11, 7, None, 2, "2024-02-01", 1, "1.0", "1.0")]


def fact(spark, lines):
    rows = [(k, o, d, None, b, c, at, q, p, t) for k, o, d, b, c, at, q, p, t in lines]
    text = spark.createDataFrame(rows, "k int, o int, d int, cu int, b int, c int, at string, q int, p string, t string")
    kinds = [field.split(maxsplit=1) for field in warehouse.FACT_SCHEMA.split(", ")]
    return text.select(*[F.col(old).cast(kind).alias(name) for old, (name, kind) in zip(text.columns, kinds, strict=True)])


@pytest.fixture()
def store(spark):
    store = fresh_store(spark, "test-report")
    store.replace(warehouse.DIM_BRAND, spark.createDataFrame([(1, "Bikes"), (2, "Bikes")], warehouse.DIM_BRAND_SCHEMA))
    store.replace(warehouse.DIM_CHANNEL, spark.createDataFrame([(1, "Online"), (2, "Offline")], warehouse.DIM_CHANNEL_SCHEMA))
    return store


def counts(df):
    return {(str(r.order_month), r.brand_name, r.channel_name): (r.order_count, r.quantity, float(r.sales), r.added_rows) for r in df.collect()}


def test_orders_count_once_over_many_refreshes(spark, store, monkeypatch):
    store.append(warehouse.FACT_SALES, fact(spark, LINES[:4]))
    assert counts(report.refresh_report(store)) == {("2024-01-01", "Bikes", "Online"): (1, 3, 11.0, 2), ("2024-02-01", None, "Offline"): (1, 5, 7.0, 2)}
    again = rows_of(report.refresh_report(store))
    store.append(warehouse.FACT_SALES, fact(spark, LINES[4:6]))

    replace = store.replace
    monkeypatch.setattr(store, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the report")))
    with pytest.raises(RuntimeError, match="stopped"):
        report.refresh_report(store)
    monkeypatch.setattr(store, "replace", replace)
    assert rows_of(store.read(report.REPORT)) == again

    assert counts(report.refresh_report(store)) == {("2024-01-01", "Bikes", "Online"): (2, 5, 15.0, 2), ("2024-02-01", None, "Offline"): (1, 5, 7.0, 0)}
    store.append(warehouse.FACT_SALES, fact(spark, LINES[6:]))
    assert counts(report.refresh_report(store)) == {("2024-01-01", "Bikes", "Online"): (2, 5, 15.0, 0), ("2024-02-01", None, "Offline"): (1, 6, 8.0, 1)}


def test_a_refresh_reads_only_added_fact_versions(spark, store, monkeypatch):
    store.append(warehouse.FACT_SALES, fact(spark, LINES[:4]))
    report.refresh_report(store)
    store.append(warehouse.FACT_SALES, fact(spark, LINES[4:]))
    named, read = report._named, []
    monkeypatch.setattr(report, "_named", lambda store, rows: read.append(rows.count()) or named(store, rows))
    report.refresh_report(store)
    assert read == [3]


def test_a_rewritten_fact_is_refused(spark, store):
    store.append(warehouse.FACT_SALES, fact(spark, LINES[:4]))
    report.refresh_report(store)
    store.compact(warehouse.FACT_SALES)
    with pytest.raises(RuntimeError, match="rewritten"):
        report.refresh_report(store)

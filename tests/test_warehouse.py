"""The star schema: fact contents against SQL, reruns, restarts, backfill, streaming and refusals."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from starload.jobs import streams, warehouse as jobs
from starload.jobs.common import fresh_store, source
from starload.plans.sales import backfill, warehouse
from tests.conftest import data_dir

FACT_COLUMNS = [c for c in warehouse.FACT_COLUMNS if c != "fact_key"]


def fact_rows(fact):
    return sorted((tuple(r) for r in fact.select(*FACT_COLUMNS).collect()), key=repr)


def expected_fact(duck_views, folder):
    rows = duck_views(folder).sql(jobs.FACT_WITHOUT_KEYS_SQL).fetchall()
    return sorted((tuple(r) for r in rows), key=repr)


def check_keys(fact):
    keys = [r.fact_key for r in fact.select("fact_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_all_matches_sql(spark, duck_views, scale):
    folder = data_dir(scale)
    fact = jobs.load_all(spark, folder)
    assert fact_rows(fact) == expected_fact(duck_views, folder)
    check_keys(fact)


def test_restart_after_a_stopped_fact_write(spark, duck_views):
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-restart")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    last_order = src.header.agg(F.max("sales_order_id")).first()[0]
    stop = F.when(F.col("sales_order_id") == last_order, F.raise_error(F.lit("stopped")))
    broken = warehouse.fact_candidates(src, store).withColumn("order_qty", F.coalesce(stop.cast("int"), "order_qty"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.insert_new_lines(store, broken, src.detail)
    assert not store.exists(warehouse.FACT_SALES)
    fact = warehouse.load_all(src, store, src.customer_dim_prior)
    assert fact_rows(fact) == expected_fact(duck_views, folder)
    check_keys(fact)


def test_backfill_by_month_resumes_and_equals_full_load(spark, duck_views):
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-backfill")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    first = backfill.backfill_by_month(src, store, months=["2021-01", "2021-02"])
    assert first == ["2021-01", "2021-02"]
    rest = backfill.backfill_by_month(src, store)
    assert "2021-01" not in rest and rest == sorted(rest)
    fact = store.read(warehouse.FACT_SALES)
    assert fact_rows(fact) == expected_fact(duck_views, folder)
    check_keys(fact)


def test_stream_fact_over_several_files_with_a_replay(spark, duck_views, tmp_path):
    folder = data_dir("sf0.001")
    copy = str(tmp_path / "src")
    os.makedirs(copy)
    for name in os.listdir(folder):
        if name.endswith(".parquet") and name != "sales_order_detail.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(copy, name))
    detail = spark.read.parquet(f"{folder}/sales_order_detail.parquet")
    # Three arrival files; the last repeats lines of the first.
    detail.where(F.col("sales_order_id") % 2 == 0).write.parquet(f"{copy}/sales_order_detail.parquet")
    detail.where(F.col("sales_order_id") % 2 == 1).write.parquet(f"{copy}/sales_order_detail-2.parquet")
    detail.where(F.col("sales_order_id") % 4 == 0).write.parquet(f"{copy}/sales_order_detail-3.parquet")
    fact = streams.stream_fact_sales(spark, copy)
    assert fact_rows(fact) == expected_fact(duck_views, folder)
    check_keys(fact)


def test_dimensions_rerun_changes_nothing(spark):
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-dims")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    before = {d: sorted(map(tuple, store.read(d).collect()), key=repr) for d in warehouse.DIMENSIONS}
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    after = {d: sorted(map(tuple, store.read(d).collect()), key=repr) for d in warehouse.DIMENSIONS}
    assert before == after


def write_small_sources(spark, folder, customers, lines):
    spark.createDataFrame(customers, "customer_id bigint, person_id bigint, territory_id bigint").write.parquet(
        f"{folder}/sales_customer.parquet")
    spark.createDataFrame([(1, "A", "B")], "business_entity_id bigint, first_name string, last_name string"
                          ).write.parquet(f"{folder}/person.parquet")
    spark.createDataFrame([(1, 1, "x@example.com")],
                          "business_entity_id bigint, email_address_id bigint, email_address string"
                          ).write.parquet(f"{folder}/email_address.parquet")
    spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), True)],
                          "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz, "
                          "online_order_flag boolean").write.parquet(f"{folder}/sales_order_header.parquet")
    spark.createDataFrame(lines, "sales_order_id bigint, sales_order_detail_id bigint, product_id bigint, "
                                 "order_qty int, unit_price decimal(19,4), line_total decimal(38,6)"
                          ).write.parquet(f"{folder}/sales_order_detail.parquet")
    spark.createDataFrame([(1, 1)], "product_id bigint, product_subcategory_id bigint").write.parquet(
        f"{folder}/product.parquet")
    spark.createDataFrame([(1, 1)], "product_subcategory_id bigint, product_category_id bigint").write.parquet(
        f"{folder}/product_subcategory.parquet")
    spark.createDataFrame([(1, "Bikes")], "product_category_id bigint, name string").write.parquet(
        f"{folder}/product_category.parquet")


def test_customer_dimension_refuses_repeated_ids(spark, folder):
    write_small_sources(spark, folder, [(1, 1, 1), (1, None, 2)], [(1, 1, 1, 1, decimal.Decimal(1), decimal.Decimal(1))])
    src = source(spark, folder)
    store = fresh_store(spark, "test-refuse")
    with pytest.raises(Exception, match="NULL or repeated key"):
        warehouse.load_dim_customer(src, store)
    assert not store.exists(warehouse.DIM_CUSTOMER)


def test_fact_refuses_a_repeated_line_key(spark, folder):
    lines = [(1, 1, 1, 1, decimal.Decimal(1), decimal.Decimal(1)), (1, 1, 1, 2, decimal.Decimal(1), decimal.Decimal(2))]
    write_small_sources(spark, folder, [(1, 1, 1)], lines)
    src = source(spark, folder)
    store = fresh_store(spark, "test-refuse-fact")
    warehouse.load_dimensions(src, store)
    with pytest.raises(Exception, match="repeated order line key"):
        warehouse.load_fact(src, store)
    assert not store.exists(warehouse.FACT_SALES)


def test_line_total_rounds_half_away_from_zero(spark, folder):
    lines = [(1, 1, 1, 1, decimal.Decimal("1.0000"), decimal.Decimal("2.000050")),
             (1, 2, 1, 1, decimal.Decimal("1.0000"), decimal.Decimal("-2.000050"))]
    write_small_sources(spark, folder, [(1, 1, 1)], lines)
    src = source(spark, folder)
    store = fresh_store(spark, "test-round")
    fact = warehouse.load_all(src, store)
    got = {r.sales_order_detail_id: r.line_total for r in fact.collect()}
    assert got == {1: decimal.Decimal("2.0001"), 2: decimal.Decimal("-2.0001")}


def test_replayed_stream_batch_adds_nothing(spark):
    from starload.streaming import fact as fact_stream

    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-replay")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    fact_stream.prepare(src, store)
    lines = src.detail
    first = lines.where(F.col("sales_order_id") <= lines.agg(F.expr("percentile(sales_order_id, 0.5)")).first()[0])
    added = fact_stream.insert_batch(src, store, first)
    assert added > 0
    # The same batch again, as after a restart before the stream's own commit.
    assert fact_stream.insert_batch(src, store, first) == 0
    # The whole table as a later batch: only the lines not yet loaded are added.
    fact_stream.insert_batch(src, store, lines)
    fact = store.read(warehouse.FACT_SALES)
    keys = [(r.sales_order_id, r.sales_order_detail_id) for r in fact.collect()]
    assert len(keys) == len(set(keys))
    check_keys(fact)


def test_streams_with_separate_checkpoints_fill_one_fact(spark, duck_views, tmp_path):
    from starload.streaming import fact as fact_stream

    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-two-streams")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    half = F.col("sales_order_id") % 2 == 0  # the test's own split into two deliveries
    for name, lines in (("even", src.detail.where(half)), ("odd", src.detail.where(~half))):
        lines.write.parquet(str(tmp_path / name))
        fact_stream.fact_stream(src, store, str(tmp_path / name), lines.schema, str(tmp_path / f"{name}-checkpoint")).awaitTermination()
    assert fact_rows(store.read(warehouse.FACT_SALES)) == expected_fact(duck_views, folder)


def test_backfill_loads_late_lines_and_orders_without_a_date(spark, folder):
    line = decimal.Decimal(1)
    write_small_sources(spark, folder, [(1, 1, 1)], [(1, 1, 1, 1, line, line), (1, 2, 1, 1, line, line)])
    src = source(spark, folder)
    store = fresh_store(spark, "test-late")
    warehouse.load_dimensions(src, store)
    candidates = warehouse.fact_candidates(src, store)
    warehouse.append_lines(store, candidates.where("sales_order_detail_id = 1"))
    assert len(backfill.backfill_by_month(src, store)) == 1  # the month has lines already; one of them came late
    assert store.read(warehouse.FACT_SALES).count() == 2 and backfill.backfill_by_month(src, store) == []
    other = fresh_store(spark, "test-undated")
    warehouse.load_dimensions(src, other)
    src.header.withColumn("order_date", F.lit(None).cast("timestamp_ntz")).write.parquet(f"{folder}/undated/sales_order_header.parquet")
    for name in os.listdir(folder):
        if name not in ("undated", "sales_order_header.parquet"):
            os.symlink(os.path.join(folder, name), os.path.join(folder, "undated", name))
    assert backfill.backfill_by_month(source(spark, f"{folder}/undated"), other) == [None]
    assert other.read(warehouse.FACT_SALES).count() == 2


def test_fact_needs_all_dimensions(spark):
    src = source(spark, data_dir("sf0.001"))
    store = fresh_store(spark, "test-missing-dimensions")
    warehouse.load_dim_customer(src, store)
    with pytest.raises(RuntimeError, match="missing"):
        warehouse.load_fact(src, store)
    assert not store.exists(warehouse.FACT_SALES)


def test_a_lasting_store_is_continued(spark, tmp_path):
    from starload.jobs import incremental
    from starload.jobs.common import STORE_CONF

    spark.conf.set(STORE_CONF, str(tmp_path / "store"))
    try:
        first = jobs.load_all(spark, data_dir("sf0.001")).count()
        assert jobs.load_all(spark, data_dir("sf0.001")).count() == first
        assert incremental.incremental_extract(spark, data_dir("sf0.001")).count() > incremental.incremental_extract(
            spark, data_dir("sf0.001")).count() >= 1
    finally:
        spark.conf.unset(STORE_CONF)

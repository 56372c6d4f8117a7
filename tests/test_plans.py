"""Plan checks: pruning and pushdown reach the scan, no Python in the data path, no single-task windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.jobs import lookups, marketing
from starload.jobs.common import fresh_store, source
from starload.operators.joins import left_join_fanout
from starload.plans.sales import warehouse
from starload.sources.extract import extract_since
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()




def test_table_extract_reads_only_its_columns(spark):
    text = plan_text(lookups.table_extract(spark, data_dir("sf0.001")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "comment" not in read_schema and "total_due" in read_schema


def test_mark_filter_reaches_the_scan(spark):
    header = source(spark, data_dir("sf0.001")).header
    text = plan_text(extract_since(header, "modified_date", dt.datetime(2024, 10, 1)))
    assert "PushedFilters: [IsNotNull(modified_date), GreaterThanOrEqual(modified_date" in text


def test_no_python_in_the_marketing_and_fact_plans(spark):
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    store = fresh_store(spark, "test-plans")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    for df in (marketing.customer_wide(spark, folder), warehouse.fact_candidates(src, store)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
        assert "SinglePartition" not in text


def test_hot_customer_is_split_by_adaptive_execution(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        customers = spark.range(0, 3000).select(F.col("id").alias("customer_id"))
        # One customer holds a third of all orders.
        orders = spark.range(0, 90000).select(
            F.col("id").alias("order_id"),
            F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id") % 3000).alias("customer_id"))
        joined = left_join_fanout(customers, orders, "customer_id", ["order_id"])
        rows = joined.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(joined)
        assert len(rows) == customers.join(orders, "customer_id", "left").count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

"""Streaming jobs: each streams a source table's files to the end and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import fresh_store, source
from starload.plans.sales import warehouse
from starload.streaming.fact import fact_stream
from starload.streaming.orders import order_join_stream
from starload.streaming.staging import dedupe_stream, stage_feed_stream

ORDER_COLUMNS = ["sales_order_id", "order_date", "customer_id", "total_due", "modified_date"]

STREAM_ORDER_DEDUPE_SQL = ("SELECT DISTINCT sales_order_id, order_date, customer_id, total_due, modified_date "
                           "FROM sales_order_header")


def files_of(source_dir: str, table: str) -> str:
    """The files holding ``table`` in a source folder (``<table>.parquet`` and any ``<table>-*.parquet``)."""
    return f"{source_dir.rstrip('/')}/{table}{{,-*}}.parquet"


def stream_csv_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the customer feed through cell cleaning into staging, exactly once."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "stream-csv")
    sink = store.table_path("stg_Customer_stream")
    query = stage_feed_stream(spark, files_of(source_dir, "customer_feed"), src.feed.schema, sink,
                              store.table_path("_checkpoints/csv"), files_per_batch=None)
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_order_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order headers, passing each order id on once."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "stream-dedupe")
    sink = store.table_path("orders_once")
    query = dedupe_stream(spark, files_of(source_dir, "sales_order_header"), src.header.schema, "sales_order_id",
                          ORDER_COLUMNS, sink, store.table_path("_checkpoints/dedupe"), files_per_batch=None)
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_order_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order headers and order lines to the end and return the lines joined with their headers."""
    src, store = source(spark, source_dir), fresh_store(spark, "stream-orders")
    sink = store.table_path("order_lines_stream")
    query = order_join_stream(spark, (files_of(source_dir, "sales_order_header"), src.header.schema),
                              (files_of(source_dir, "sales_order_detail"), src.detail.schema), sink, store.table_path("_checkpoints/orders"),
                              files_per_batch=None)
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions, then stream order lines into the fact insert-only; returns the fact."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "stream-fact")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    query = fact_stream(src, store, files_of(source_dir, "sales_order_detail"), src.detail.schema,
                        store.table_path("_checkpoints/fact"), files_per_batch=None)
    query.awaitTermination()
    return store.read(warehouse.FACT_SALES, warehouse.FACT_SCHEMA)

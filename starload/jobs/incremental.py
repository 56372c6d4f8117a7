"""Incremental jobs: mark-based extracts, snapshot diffs, change-only loads and snapshot replay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import fresh_store, source
from starload.operators.merge import snapshot_diff
from starload.plans.sales import history, warehouse
from starload.plans.sales import incremental as plan
from starload.plans.sales.source import CUSTOMER_COLUMNS

# The high-water mark left by the previous nightly extract of order headers.
PREVIOUS_ORDER_MARK = _dt.datetime(2024, 10, 1, 0, 0, 0)
ORDER_EXTRACT_COLUMNS = ["sales_order_id", "order_date", "online_order_flag", "customer_id", "total_due",
                         "modified_date"]
STAGED_CUSTOMERS = "stg_Customer_copy"

INCREMENTAL_EXTRACT_SQL = ("SELECT DISTINCT sales_order_id, order_date, online_order_flag, customer_id, total_due, "
                           "modified_date FROM sales_order_header WHERE modified_date >= TIMESTAMP '2024-10-01 00:00:00'")

_COMPARED = ["person_id", "store_id", "territory_id", "rowguid", "account_number", "modified_date"]
DELTA_EXTRACT_SQL = f"""
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END
       AS change_type
FROM customer_prev o FULL OUTER JOIN sales_customer n ON n.customer_id = o.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
   OR {' OR '.join(f'o.{c} IS DISTINCT FROM n.{c}' for c in _COMPARED)}
"""

INCREMENTAL_LOAD_SQL = """
SELECT * FROM sales_customer
UNION ALL
SELECT * FROM customer_prev WHERE customer_id NOT IN (SELECT customer_id FROM sales_customer)
"""

SNAPSHOT_REPLAY_SQL = INCREMENTAL_LOAD_SQL

# Customer snapshots, oldest first, with the day each was taken.
CUSTOMER_SNAPSHOTS = (("customer_prev", _dt.date(2025, 6, 30)), ("sales_customer", _dt.date(2025, 7, 1)))
CUSTOMER_HISTORY = "customer_history"

_CHANGED = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in ["customer_id", *_COMPARED])
# The history without its version keys, whose values are open.
CUSTOMER_HISTORY_SQL = f"""
SELECT n.*, CASE WHEN {_CHANGED} THEN DATE '2025-07-01' ELSE DATE '2025-06-30' END AS valid_from,
       CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM sales_customer n LEFT JOIN customer_prev o ON o.customer_id = n.customer_id
UNION ALL
SELECT o.*, DATE '2025-06-30', DATE '2025-07-01', false
FROM customer_prev o LEFT JOIN sales_customer n ON o.customer_id = n.customer_id WHERE {_CHANGED}
"""

# Where each run of the order load stops; the last takes the rest.
ORDER_CUTOFFS = (*[_dt.datetime(year, 1, 1) for year in (2022, 2023, 2024, 2025)], None)

_RUN = ("CASE WHEN modified_date < DATE '2022-01-01' THEN 1 WHEN modified_date < DATE '2023-01-01' THEN 2 "
        "WHEN modified_date < DATE '2024-01-01' THEN 3 WHEN modified_date < DATE '2025-01-01' THEN 4 "
        "WHEN modified_date IS NOT NULL THEN 5 END")
INCREMENTAL_LOAD_RUNS_SQL = f"""
WITH h AS (SELECT sales_order_id, {_RUN} AS run FROM (SELECT DISTINCT * FROM sales_order_header)),
     d AS (SELECT sales_order_id, {_RUN} AS run FROM (SELECT DISTINCT * FROM sales_order_detail)),
     f AS (SELECT greatest(h.run, d.run) AS run FROM d JOIN h ON h.sales_order_id = d.sales_order_id)
SELECT CAST(n AS INTEGER) AS run_number, (SELECT count(*) FROM h WHERE run = n) AS extracted_orders,
       (SELECT count(*) FROM d WHERE run = n) AS extracted_lines, (SELECT count(*) FROM f WHERE run = n) AS inserted_lines,
       (SELECT count(*) FROM f WHERE run <= n) AS fact_rows
FROM range(1, 6) AS r(n)
"""


def incremental_extract(spark: SparkSession, source_dir: str,
                        previous_mark: _dt.datetime = PREVIOUS_ORDER_MARK) -> DataFrame:
    """Orders new or changed at or after the last mark (late changes included); advances the mark."""
    store = fresh_store(spark, "incremental-extract")
    header = source(spark, source_dir).header.select(*ORDER_EXTRACT_COLUMNS)
    extracted, _ = plan.extract_increment(store, "orders_increment", header, "modified_date", previous_mark)
    return extracted


def delta_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers inserted, updated or deleted between yesterday's and today's extracts."""
    src = source(spark, source_dir)
    return snapshot_diff(src.customer_prev, src.customer, "customer_id")


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A staged copy of yesterday's customers brought up to date with changed rows only."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "incremental-load")
    store.replace(STAGED_CUSTOMERS, src.customer_prev.select(*CUSTOMER_COLUMNS))
    plan.apply_changes(store, STAGED_CUSTOMERS, src.customer.select(*CUSTOMER_COLUMNS), "customer_id")
    return plan.current_rows(store, STAGED_CUSTOMERS, "customer_id")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer in successive snapshots, with its period of validity."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "customer-history")
    for table, day in CUSTOMER_SNAPSHOTS:
        history.apply_snapshot(store, CUSTOMER_HISTORY, src.table(table).select(*CUSTOMER_COLUMNS), "customer_id", day)
    return history.read_history(store, CUSTOMER_HISTORY)


def incremental_load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the order load once per cut-off on one warehouse, each run from the mark the last one stored; one row per run."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "incremental-runs")
    warehouse.load_dimensions(src, store, src.customer_dim_prior)
    runs = [{"run_number": number} | plan.load_order_increment(src, store, cutoff) for number, cutoff in enumerate(ORDER_CUTOFFS, 1)]
    return spark.createDataFrame(runs, "run_number int, extracted_orders bigint, extracted_lines bigint, "
                                       "inserted_lines bigint, fact_rows bigint")


def snapshot_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily customer snapshots replayed oldest first into an empty staged copy."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "snapshot-replay")
    for day, snapshot in enumerate([src.customer_prev, src.customer], start=1):
        plan.apply_changes(store, STAGED_CUSTOMERS, snapshot.select(*CUSTOMER_COLUMNS), "customer_id",
                           tag=f"snapshot-{day}")
    return plan.current_rows(store, STAGED_CUSTOMERS, "customer_id")

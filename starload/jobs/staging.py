"""Staging jobs: table loads with a run log, CSV staging, typing and quarantine, raw staging, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs import sql
from starload.jobs.common import fresh_store, source
from starload.plans.audit import TableLoad, audited_load, log_frame
from starload.plans.sales import staging as plan
from starload.plans.sales.source import CUSTOMER_COLUMNS
from starload.session import run_clock
from starload.sources.csv import clean_cells, export_csv, read_csv

RAW_STAGE_SQL = ("SELECT customer_id, person_id, territory_id, strftime(modified_date, '%Y-%m-%d %H:%M:%S.%g') "
                 "AS modified_date FROM sales_customer")

CSV_EXPORT_SQL = ("SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(person_id AS VARCHAR) AS person_id, "
                  "CAST(store_id AS VARCHAR) AS store_id, CAST(territory_id AS VARCHAR) AS territory_id, rowguid, "
                  "account_number, strftime(modified_date, '%Y-%m-%d %H:%M:%S.%g') AS modified_date "
                  "FROM sales_customer")


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the six main staging tables with one load time; returns the run log."""
    store = fresh_store(spark, "staging")
    entries = plan.load_staging(source(spark, source_dir), store, plan.MAIN_TABLES, run_clock())
    return log_frame(spark, entries)


def load_staging_extra(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the product and product category staging tables; returns the run log."""
    store = fresh_store(spark, "staging-extra")
    entries = plan.load_staging(source(spark, source_dir), store, plan.EXTRA_TABLES, run_clock())
    return log_frame(spark, entries)


def load_staging_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the sales reason, offer, offer-product and store staging tables; returns the run log."""
    store = fresh_store(spark, "staging-offers")
    return log_frame(spark, plan.load_staging(source(spark, source_dir), store, plan.OFFER_TABLES, run_clock()))


def run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order headers into staging and return the run-log row of that load."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "run-log")
    entry = audited_load(store, TableLoad("stg_SalesOrderHeader", lambda: src.header))
    return log_frame(spark, [entry])


def load_csv_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the cleaned customer feed to stg_Customer (logged); returns the rows appended."""
    src = source(spark, source_dir)
    store = fresh_store(spark, "csv-staging")
    before = {v.path for v in store.live_versions(plan.STG_CUSTOMER)}
    audited_load(store, TableLoad(plan.STG_CUSTOMER, lambda: clean_cells(src.feed), mode="append"))
    added = [v.path for v in store.live_versions(plan.STG_CUSTOMER) if v.path not in before]
    if added:
        return spark.read.parquet(*added)
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in src.feed.columns))


def schema_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and type the customer feed into stg_Customer, first whole, then without the lines that do not convert.

    A single bad value refuses the whole first load, which is logged as failed
    and publishes nothing.  Returns what the second load staged.
    """
    src, store = source(spark, source_dir), fresh_store(spark, "conform")
    audited_load(store, TableLoad(plan.STG_CUSTOMER, lambda: plan.conform_customer(src.feed)))
    second = audited_load(store, TableLoad(plan.STG_CUSTOMER, lambda: plan.convertible_customer(src.feed)))
    if second["status"] == "Failed":
        raise RuntimeError(f"{plan.STG_CUSTOMER} was not written: {second['error_message']}")
    return store.read(plan.STG_CUSTOMER)


def load_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the six exported CSV files (or folders of files) ``<table>.csv`` in ``csv_dir``; returns a report of the staged columns."""
    store = fresh_store(spark, "csv-files")
    plan.load_csv_exports(store, {spec.source: f"{csv_dir.rstrip('/')}/{spec.source}.csv" for spec in plan.CSV_TABLES})
    return plan.column_report(store, [spec.table for spec in plan.CSV_TABLES])


def csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the feed rows that convert and quarantine the others with their reason.

    Rows are classified once (checkpointed), then valid rows are appended to
    stg_Customer and rejected lines, raw cells and reason, to the quarantine
    table; each write is logged with its row count.  Returns every feed row
    typed, with ``reject_reason`` NULL for staged rows.
    """
    src = source(spark, source_dir)
    store = fresh_store(spark, "csv-quarantine")
    raw = src.feed
    raw_names = [f"__raw_{c}" for c in raw.columns]
    with_raw = raw.select(*raw.columns, *[F.col(c).alias(f"__raw_{c}") for c in raw.columns])
    typed = plan.typed_customer(clean_cells(with_raw, keep=raw_names), keep=raw_names)
    routed = typed.withColumn("reject_reason", plan.quarantine_reason()).checkpoint(eager=True)
    valid = routed.where(F.col("reject_reason").isNull()).select(*CUSTOMER_COLUMNS)
    rejected = routed.where(F.col("reject_reason").isNotNull()).select(
        *[F.col(f"__raw_{c}").alias(c) for c in raw.columns], "reject_reason")
    for table, rows in ((plan.CSV_QUARANTINE, rejected), (plan.STG_CUSTOMER, valid)):
        entry = audited_load(store, TableLoad(table, lambda rows=rows: rows, mode="append"))
        if entry["status"] == "Failed":
            raise RuntimeError(f"{table} was not written: {entry['error_message']}")
    return routed.select(*CUSTOMER_COLUMNS, "reject_reason")


def raw_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace stg_Customer_Raw with customers whose modification date is kept as text."""
    store = fresh_store(spark, "raw-stage")
    store.replace(plan.STG_CUSTOMER_RAW, plan.raw_customer(source(spark, source_dir).customer))
    return store.read(plan.STG_CUSTOMER_RAW)


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the customer table as CSV with a header and read the files back as text."""
    store = fresh_store(spark, "csv-export")
    path = store.table_path("sales_customer_csv")
    export_csv(source(spark, source_dir).customer, path)
    return read_csv(spark, path)


def _bigint_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _timestamp_sql(c: str) -> str:
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)?"
    return f"CASE WHEN regexp_full_match({c}, '{shape}') THEN TRY_CAST({c} AS TIMESTAMP) END"


_IDS = ["customer_id", "person_id", "store_id", "territory_id"]
_BAD = {c: f"(raw_{c} IS NOT NULL AND {c} IS NULL)" for c in [*_IDS, "modified_date"]}


def _typed_feed_sql() -> str:
    typed = ", ".join([f"{_bigint_sql(c)} AS {c}" for c in _IDS]
                      + ["rowguid", "account_number", f"{_timestamp_sql('modified_date')} AS modified_date"]
                      + ["modified_date AS raw_modified_date"] + [f"{c} AS raw_{c}" for c in _IDS])
    return f"WITH cleaned AS ({sql.cleaned_feed()}), typed AS (SELECT {typed} FROM cleaned) SELECT {', '.join(CUSTOMER_COLUMNS)}"


CSV_QUARANTINE_SQL = (f"{_typed_feed_sql()}, CASE WHEN raw_customer_id IS NULL THEN 'customer_id is NULL' "
                      + " ".join(f"WHEN {bad} THEN 'bad {c}'" for c, bad in _BAD.items()) + " END AS reject_reason FROM typed")
SCHEMA_CONFORM_SQL = f"{_typed_feed_sql()} FROM typed WHERE NOT ({' OR '.join(_BAD.values())})"


def _column_report_sql() -> str:
    """Per staged column of the six exported tables, over the tables they were exported from."""
    parts = []
    for spec in plan.CSV_TABLES:
        for name, kind in (column.rsplit(" ", 1) for column in spec.columns.split(", ")):
            exported = "group_name" if name == "territory_group" else name
            value = sql.blank_null(sql.clean(exported)) if kind == "string" else exported
            value = sql.guid(value) if name == "rowguid" else value
            characters = f"CAST(coalesce(sum(length({value})), 0) AS BIGINT)" if kind == "string" else "CAST(NULL AS BIGINT)"
            parts.append(f"SELECT '{spec.table}' AS table_name, '{name}' AS column_name, '{kind}' AS data_type, count(*) AS rows_extracted, "
                         f"count({value}) AS filled_cells, {characters} AS characters FROM {spec.source}")
    return " UNION ALL ".join(parts)


CSV_COLUMN_REPORT_SQL = _column_report_sql()


STAGING_RECONCILIATION_SQL = """
WITH s(table_name, n) AS (
  SELECT 'stg_Customer', count(*) FROM sales_customer
  UNION ALL SELECT 'stg_EmailAddress', count(*) FROM email_address
  UNION ALL SELECT 'stg_Person', count(*) FROM person
  UNION ALL SELECT 'stg_SalesOrderDetail', count(*) FROM sales_order_detail
  UNION ALL SELECT 'stg_SalesOrderHeader', count(*) FROM sales_order_header
  UNION ALL SELECT 'stg_SalesTerritory', count(*) FROM sales_territory)
SELECT table_name, n AS source_rows, n AS staged_rows, n AS logged_rows, true AS reconciled FROM s
"""


def staging_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the main staging load, then compare source, staged and logged row counts per table.

    All twelve counts are computed in one job: one count per source and
    staging table, tagged and folded into one row per table.
    """
    src = source(spark, source_dir)
    store = fresh_store(spark, "staging-reconciliation")
    entries = plan.load_staging(src, store, plan.MAIN_TABLES, run_clock())
    logged = spark.createDataFrame([(e["table_name"], e["rows_extracted"]) for e in entries],
                                   "table_name string, logged_rows bigint")
    counts = None
    for spec in plan.MAIN_TABLES:
        for kind, df in (("source", src.table(spec.source)), ("staged", store.read(spec.table))):
            part = df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(spec.table).alias("table_name"), F.lit(kind).alias("kind"), "n")
            counts = part if counts is None else counts.unionByName(part)
    folded = counts.groupBy("table_name").agg(
        F.max(F.when(F.col("kind") == "source", F.col("n"))).alias("source_rows"),
        F.max(F.when(F.col("kind") == "staged", F.col("n"))).alias("staged_rows"))
    out = folded.join(logged, "table_name", "left")
    same = (F.col("source_rows") == F.col("staged_rows")) & (F.col("staged_rows") == F.col("logged_rows"))
    return out.select("table_name", "source_rows", "staged_rows", "logged_rows",
                      F.coalesce(same, F.lit(False)).alias("reconciled"))

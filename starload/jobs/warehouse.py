"""Star-schema jobs: dimensions, the sales fact, full loads, reload checks and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import fresh_store, source
from starload.operators.keys import assign_keys, max_key
from starload.operators.merge import insert_missing, upsert
from starload.plans.sales import as_of, backfill, existing, report, warehouse as plan
from starload.plans.sales.source import SalesSource
from starload.sources.store import TableStore

CUSTOMER_SOURCE_SQL = """
SELECT c.customer_id, p.first_name, p.last_name, e.email_address, c.territory_id
FROM sales_customer c
LEFT JOIN person p ON p.business_entity_id = c.person_id
LEFT JOIN (SELECT business_entity_id, email_address FROM (
             SELECT *, row_number() OVER (PARTITION BY business_entity_id ORDER BY email_address_id) AS rn
             FROM email_address) WHERE rn = 1) e
       ON e.business_entity_id = p.business_entity_id
"""

DIM_CUSTOMER_SQL = f"""
WITH s AS ({CUSTOMER_SOURCE_SQL}),
     kept AS (
       SELECT d.customer_key, d.customer_id,
              CASE WHEN s.customer_id IS NULL THEN d.first_name ELSE s.first_name END AS first_name,
              CASE WHEN s.customer_id IS NULL THEN d.last_name ELSE s.last_name END AS last_name,
              CASE WHEN s.customer_id IS NULL THEN d.email_address ELSE s.email_address END AS email_address,
              CASE WHEN s.customer_id IS NULL THEN d.territory_id ELSE s.territory_id END AS territory_id
       FROM customer_dim_prior d LEFT JOIN s ON s.customer_id = d.customer_id),
     added AS (
       SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM customer_dim_prior)
                   + row_number() OVER (ORDER BY s.customer_id) AS BIGINT) AS customer_key,
              s.customer_id, s.first_name, s.last_name, s.email_address, s.territory_id
       FROM s WHERE s.customer_id NOT IN (SELECT customer_id FROM customer_dim_prior))
SELECT * FROM kept UNION ALL SELECT * FROM added
"""

MERGE_UPSERT_SQL = """
WITH s AS (SELECT customer_id, territory_id FROM sales_customer),
     kept AS (
       SELECT d.customer_key, d.customer_id, d.first_name, d.last_name, d.email_address,
              CASE WHEN s.customer_id IS NULL THEN d.territory_id ELSE s.territory_id END AS territory_id
       FROM customer_dim_prior d LEFT JOIN s ON s.customer_id = d.customer_id),
     added AS (
       SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM customer_dim_prior)
                   + row_number() OVER (ORDER BY s.customer_id) AS BIGINT) AS customer_key,
              s.customer_id, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name,
              CAST(NULL AS VARCHAR) AS email_address, s.territory_id
       FROM s WHERE s.customer_id NOT IN (SELECT customer_id FROM customer_dim_prior))
SELECT * FROM kept UNION ALL SELECT * FROM added
"""

MERGE_INSERT_ONLY_SQL = f"""
WITH s AS ({CUSTOMER_SOURCE_SQL})
SELECT * FROM customer_dim_prior
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_key), 0) FROM customer_dim_prior)
            + row_number() OVER (ORDER BY s.customer_id) AS BIGINT),
       s.customer_id, s.first_name, s.last_name, s.email_address, s.territory_id
FROM s WHERE s.customer_id NOT IN (SELECT customer_id FROM customer_dim_prior)
"""

SURROGATE_KEYS_SQL = """
SELECT customer_id, CAST((SELECT coalesce(max(customer_key), 0) FROM customer_dim_prior)
                          + row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key
FROM (SELECT DISTINCT customer_id FROM sales_customer
      WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim_prior))
"""

BRAND_NAMES_SQL = """
SELECT DISTINCT c.name AS brand_name
FROM product p
JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
JOIN product_category c ON c.product_category_id = s.product_category_id
WHERE c.name IS NOT NULL
"""

DIM_BRAND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY brand_name) AS BIGINT) AS brand_key, brand_name FROM ({BRAND_NAMES_SQL})
"""

DIM_CHANNEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY channel_name) AS BIGINT) AS channel_key, channel_name
FROM (SELECT DISTINCT CASE WHEN online_order_flag THEN 'Online' ELSE 'Offline' END AS channel_name
      FROM sales_order_header)
"""

LOAD_DIMENSIONS_SQL = f"""
SELECT 'dim_customer' AS dimension, count(*) AS row_count
  FROM (SELECT customer_id FROM sales_customer UNION SELECT customer_id FROM customer_dim_prior)
UNION ALL SELECT 'dim_channel', count(*) FROM ({DIM_CHANNEL_SQL})
UNION ALL SELECT 'dim_brand', count(*) FROM ({BRAND_NAMES_SQL})
"""

FACT_UNRESOLVED_KEYS_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_order_header), d AS (SELECT DISTINCT * FROM sales_order_detail),
     brands AS (SELECT p.product_id, c.name FROM product p
                JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
                JOIN product_category c ON c.product_category_id = s.product_category_id),
     customers AS (SELECT customer_id FROM sales_customer UNION SELECT customer_id FROM customer_dim_prior),
     f AS (SELECT h.customer_id, b.name AS brand_name FROM d JOIN h ON h.sales_order_id = d.sales_order_id
           LEFT JOIN brands b ON b.product_id = d.product_id)
SELECT count(*) AS fact_rows,
       CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS BIGINT) AS null_customer_key,
       CAST(count(*) FILTER (WHERE brand_name IS NULL) AS BIGINT) AS null_brand_key,
       CAST(0 AS BIGINT) AS null_channel_key
FROM f
"""

RELOAD_CHECK_SQL = """
SELECT * FROM (VALUES ('dim_customer', 0::BIGINT, 0::BIGINT), ('dim_channel', 0, 0), ('dim_brand', 0, 0),
                      ('fact_sales', 0, 0)) AS t(table_name, rows_added, rows_removed)
"""


def _loaded(spark: SparkSession, source_dir: str, label: str) -> tuple[SalesSource, TableStore]:
    src = source(spark, source_dir)
    return src, fresh_store(spark, label)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fresh keys above the prior dimension's largest for customers new to it."""
    src = source(spark, source_dir)
    prior = src.customer_dim_prior
    new_ids = src.customer.select("customer_id").distinct().join(prior.select("customer_id"), "customer_id", "left_anti")
    keyed = assign_keys(new_ids, "customer_key", ["customer_id"], start_after=max_key(prior, "customer_key"))
    return keyed.select("customer_id", "customer_key")


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 upsert of customers' territories into the prior customer dimension."""
    src, store = _loaded(spark, source_dir, "merge-upsert")
    merged = upsert(src.customer_dim_prior, src.customer.select("customer_id", "territory_id"),
                    on="customer_id", key="customer_key")
    store.replace(plan.DIM_CUSTOMER, merged)
    return store.read(plan.DIM_CUSTOMER)


def merge_insert_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers missing from the prior dimension appended; existing rows never change."""
    src, store = _loaded(spark, source_dir, "merge-insert")
    prior = src.customer_dim_prior
    store.replace(plan.DIM_CUSTOMER, prior)
    target = store.read(plan.DIM_CUSTOMER)
    store.append(plan.DIM_CUSTOMER, insert_missing(target, plan.customer_source(src), "customer_id", "customer_key"))
    return store.read(plan.DIM_CUSTOMER)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after a type-1 upsert from the source into the prior dimension."""
    src, store = _loaded(spark, source_dir, "dim-customer")
    plan.load_dim_customer(src, store, src.customer_dim_prior)
    return store.read(plan.DIM_CUSTOMER)


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel dimension loaded from the labels occurring among orders."""
    src, store = _loaded(spark, source_dir, "dim-channel")
    plan.load_dim_channel(src, store)
    return store.read(plan.DIM_CHANNEL, plan.DIM_CHANNEL_SCHEMA)


def dim_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """The brand dimension loaded from the category names products reach."""
    src, store = _loaded(spark, source_dir, "dim-brand")
    plan.load_dim_brand(src, store)
    return store.read(plan.DIM_BRAND, plan.DIM_BRAND_SCHEMA)


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three dimensions; one row per dimension with its size."""
    src, store = _loaded(spark, source_dir, "dimensions")
    plan.load_dimensions(src, store, src.customer_dim_prior)
    sizes = plan.dimension_sizes(store)
    return spark.createDataFrame([(name, sizes[name]) for name in plan.DIMENSIONS],
                                 "dimension string, row_count bigint")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimensions, then every new order line inserted into the sales fact; returns the fact."""
    src, store = _loaded(spark, source_dir, "fact-sales")
    plan.load_dimensions(src, store, src.customer_dim_prior)
    plan.load_fact(src, store)
    return store.read(plan.FACT_SALES, plan.FACT_SCHEMA)


def load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole star schema in one run; returns the sales fact."""
    src, store = _loaded(spark, source_dir, "load-all")
    return plan.load_all(src, store, src.customer_dim_prior)


def reload_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star twice from unchanged sources and count rows added and removed per table."""
    src, store = _loaded(spark, source_dir, "reload-check")
    tables = [*plan.DIMENSIONS, plan.FACT_SALES]
    plan.load_all(src, store, src.customer_dim_prior)
    first = plan.published_versions(store, tables)
    plan.load_all(src, store, src.customer_dim_prior)
    second = plan.published_versions(store, tables)
    parts = [multiset_changes(spark.read.parquet(*first[t]), spark.read.parquet(*second[t]))
             .select(F.lit(t).alias("table_name"), "rows_added", "rows_removed") for t in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def multiset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows of ``after`` not in ``before`` and the reverse, counted with multiplicity."""
    tagged = before.withColumn("__d", F.lit(-1)).unionByName(after.withColumn("__d", F.lit(1)))
    per_row = tagged.groupBy(*before.columns).agg(F.sum("__d").alias("__net"))
    return per_row.agg(
        F.coalesce(F.sum(F.when(F.col("__net") > 0, F.col("__net"))), F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce(F.sum(F.when(F.col("__net") < 0, -F.col("__net"))), F.lit(0)).cast("bigint").alias("rows_removed"))


def fact_unresolved_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows after a full load, and how many lack a customer, brand or channel key."""
    fact = load_all(spark, source_dir)
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                    F.count_if(F.col("customer_key").isNull()).alias("null_customer_key"),
                    F.count_if(F.col("brand_key").isNull()).alias("null_brand_key"),
                    F.count_if(F.col("channel_key").isNull()).alias("null_channel_key"))


def fact_backfill_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimensions once, then the fact loaded one order month at a time, oldest first."""
    src, store = _loaded(spark, source_dir, "backfill")
    plan.load_dimensions(src, store, src.customer_dim_prior)
    backfill.backfill_by_month(src, store)
    return store.read(plan.FACT_SALES, plan.FACT_SCHEMA)


# The fact load_all publishes, without fact_key (whose values are open): every
# distinct line with a header, keyed against the dimensions the load publishes.
def _fact_lines_sql(customers: str, channels: str, brands: str) -> str:
    return f"""
WITH h AS (SELECT DISTINCT * FROM sales_order_header), d AS (SELECT DISTINCT * FROM sales_order_detail),
     dc AS ({customers}), dch AS ({channels}), db AS ({brands}),
     pb AS (SELECT p.product_id, c.name AS brand_name FROM product p
            LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
            LEFT JOIN product_category c ON c.product_category_id = s.product_category_id)
SELECT d.sales_order_id, d.sales_order_detail_id, dc.customer_key, db.brand_key, dch.channel_key, h.order_date,
       d.order_qty, CAST(d.unit_price AS DECIMAL(19,4)) AS unit_price,
       CAST(round(d.line_total, 4) AS DECIMAL(19,4)) AS line_total
FROM d JOIN h ON h.sales_order_id = d.sales_order_id
LEFT JOIN dc ON dc.customer_id = h.customer_id
LEFT JOIN dch ON dch.channel_name = CASE WHEN h.online_order_flag THEN 'Online' ELSE 'Offline' END
LEFT JOIN pb ON pb.product_id = d.product_id
LEFT JOIN db ON db.brand_name = pb.brand_name
"""


FACT_WITHOUT_KEYS_SQL = _fact_lines_sql(DIM_CUSTOMER_SQL, DIM_CHANNEL_SQL, DIM_BRAND_SQL)


# The same on top of a stored warehouse: its members keep their keys, new ones come after every key in use.
def _largest_sql(key: str, dimension: str) -> str:
    return (f"greatest((SELECT coalesce(max({key}), 0) FROM {dimension}), "
            f"(SELECT coalesce(max({key}), 0) FROM sales_fact_prior))")


def _continued_sql(kind: str, names: str) -> str:
    return f"""
SELECT {kind}_key, {kind}_name FROM {kind}_dim_prior
UNION ALL
SELECT CAST({_largest_sql(f'{kind}_key', f'{kind}_dim_prior')} + row_number() OVER (ORDER BY {kind}_name) AS BIGINT), {kind}_name
FROM ({names}) WHERE {kind}_name NOT IN (SELECT {kind}_name FROM {kind}_dim_prior)
"""


CONTINUED_DIMENSIONS = (
    DIM_CUSTOMER_SQL.replace("(SELECT coalesce(max(customer_key), 0) FROM customer_dim_prior)",
                             _largest_sql("customer_key", "customer_dim_prior")),
    _continued_sql("channel", DIM_CHANNEL_SQL), _continued_sql("brand", BRAND_NAMES_SQL))
_WITH_CONTINUED = """
WITH c AS ({0}), ch AS ({1}), b AS ({2})""".format(*CONTINUED_DIMENSIONS) + f", l AS ({_fact_lines_sql(*CONTINUED_DIMENSIONS)})"
_NAMED = """
SELECT f.*, c.customer_id, b.brand_name, ch.channel_name FROM f
LEFT JOIN c ON c.customer_key = f.customer_key
LEFT JOIN b ON b.brand_key = f.brand_key
LEFT JOIN ch ON ch.channel_key = f.channel_key
"""

# Without fact_key, whose values are open for new rows.
LOAD_EXISTING_WAREHOUSE_SQL = f"""{_WITH_CONTINUED},
     f AS (SELECT * EXCLUDE (fact_key) FROM sales_fact_prior
           UNION ALL
           SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM sales_fact_prior p WHERE p.sales_order_id = l.sales_order_id
                                             AND p.sales_order_detail_id = l.sales_order_detail_id))
{_NAMED}"""

FACT_KEY_REPAIR_SQL = f"""{_WITH_CONTINUED},
     f AS (SELECT p.fact_key, p.sales_order_id, p.sales_order_detail_id, coalesce(c.customer_key, l.customer_key) AS customer_key,
                  coalesce(b.brand_key, l.brand_key) AS brand_key, coalesce(ch.channel_key, l.channel_key) AS channel_key,
                  p.order_date, p.order_qty, p.unit_price, p.line_total
           FROM sales_fact_prior p
           LEFT JOIN c ON c.customer_key = p.customer_key
           LEFT JOIN b ON b.brand_key = p.brand_key
           LEFT JOIN ch ON ch.channel_key = p.channel_key
           LEFT JOIN l ON l.sales_order_id = p.sales_order_id AND l.sales_order_detail_id = p.sales_order_detail_id)
{_NAMED}"""


def load_existing_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continue the stored warehouse from today's sources; returns its fact with the names behind the keys."""
    src, store = _loaded(spark, source_dir, "existing-warehouse")
    existing.adopt_warehouse(src, store)
    plan.load_all(src, store)
    return existing.named_fact(store)


def fact_key_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored dimensions up to date, then mend the stored fact's missing and dangling keys."""
    src, store = _loaded(spark, source_dir, "key-repair")
    existing.adopt_warehouse(src, store)
    plan.load_dimensions(src, store)
    existing.repair_fact_keys(src, store)
    return existing.named_fact(store)


SALES_REPORT_REFRESH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, brand_name, channel_name, count(DISTINCT sales_order_id) AS order_count,
       CAST(sum(order_qty) AS BIGINT) AS quantity, CAST(sum(line_total) AS DECIMAL(29,4)) AS sales,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM sales_fact_prior p WHERE p.sales_order_id = r.sales_order_id
                                    AND p.sales_order_detail_id = r.sales_order_detail_id)) AS added_rows
FROM ({LOAD_EXISTING_WAREHOUSE_SQL}) r
GROUP BY ALL
"""

# Without version_key, whose values are open.
FACT_SALES_AS_OF_SQL = """
WITH v AS (SELECT customer_id, modified_date AS version_start, person_id, store_id, territory_id FROM sales_customer
           UNION ALL
           SELECT customer_id, modified_date, person_id, store_id, territory_id FROM customer_prev p
           WHERE NOT EXISTS (SELECT 1 FROM sales_customer c WHERE c.customer_id = p.customer_id AND c.modified_date = p.modified_date)),
     h AS (SELECT DISTINCT sales_order_id, customer_id, order_date FROM sales_order_header),
     d AS (SELECT DISTINCT sales_order_id, sales_order_detail_id, order_qty, line_total FROM sales_order_detail),
     e AS (SELECT customer_id, min(version_start) AS earliest FROM v GROUP BY customer_id),
     s AS (SELECT h.*, coalesce((SELECT max(version_start) FROM v WHERE v.customer_id = h.customer_id AND v.version_start <= h.order_date),
                                e.earliest) AS version_start FROM h LEFT JOIN e ON e.customer_id = h.customer_id)
SELECT s.sales_order_id, d.sales_order_detail_id, s.order_date, s.customer_id, s.version_start, v.person_id, v.store_id, v.territory_id,
       d.order_qty, CAST(round(d.line_total, 4) AS DECIMAL(19,4)) AS line_total
FROM s JOIN d ON d.sales_order_id = s.sales_order_id
LEFT JOIN v ON v.customer_id = s.customer_id AND v.version_start = s.version_start
"""


def sales_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report on the stored warehouse, load it from today's sources and count only what that added."""
    src, store = _loaded(spark, source_dir, "sales-report")
    existing.adopt_warehouse(src, store)
    report.refresh_report(store)
    plan.load_all(src, store)
    return report.refresh_report(store).drop("through_version")


def fact_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact with each line's customer as it was when ordered."""
    src, store = _loaded(spark, source_dir, "fact-as-of")
    return as_of.load_fact_as_of(src, store)


MONTHLY_SALES_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, t.name AS territory_name, b.brand_name, ch.channel_name,
       count(DISTINCT f.sales_order_id) AS order_count, CAST(sum(f.order_qty) AS BIGINT) AS quantity,
       CAST(sum(f.line_total) AS DECIMAL(29,4)) AS sales
FROM ({FACT_WITHOUT_KEYS_SQL}) f
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON c.customer_key = f.customer_key
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
LEFT JOIN ({DIM_BRAND_SQL}) b ON b.brand_key = f.brand_key
LEFT JOIN ({DIM_CHANNEL_SQL}) ch ON ch.channel_key = f.channel_key
GROUP BY ALL
"""


def monthly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and sales by month, territory, brand and channel, from a full load of the star schema."""
    src, store = _loaded(spark, source_dir, "monthly-sales")
    fact = plan.load_all(src, store, src.customer_dim_prior)
    customers = store.read(plan.DIM_CUSTOMER, plan.DIM_CUSTOMER_SCHEMA).select("customer_key", "territory_id")
    named = (fact.join(customers, "customer_key", "left").join(src.territory_names, "territory_id", "left")
             .join(store.read(plan.DIM_BRAND, plan.DIM_BRAND_SCHEMA), "brand_key", "left")
             .join(store.read(plan.DIM_CHANNEL, plan.DIM_CHANNEL_SCHEMA), "channel_key", "left"))
    return (named.groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("order_month"), "territory_name", "brand_name", "channel_name")
            .agg(F.count_distinct("sales_order_id").alias("order_count"), F.sum("order_qty").alias("quantity"),
                 F.sum("line_total").alias("sales")))

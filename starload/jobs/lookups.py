"""Lookup and filter jobs: extracts, null filters, key lookups and orphan checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import source
from starload.operators.joins import enrich, lookup_key, orphans
from starload.operators.merge import duplicate_keys
from starload.plans.sales import warehouse
from starload.sources.extract import extract

ORDER_EXTRACT_COLUMNS = ["sales_order_id", "order_date", "online_order_flag", "customer_id", "territory_id",
                         "total_due"]

TABLE_EXTRACT_SQL = ("SELECT sales_order_id, order_date, online_order_flag, customer_id, territory_id, total_due "
                     "FROM sales_order_header")

NULL_FILTER_SQL = ("SELECT * FROM sales_customer WHERE customer_id IS NOT NULL "
                   "AND (person_id IS NULL OR territory_id IS NULL)")

LEFT_LOOKUP_SQL = ("SELECT c.*, t.name AS territory_name FROM sales_customer c "
                   "LEFT JOIN sales_territory t ON t.territory_id = c.territory_id")

ORPHAN_KEYS_SQL = ("SELECT customer_id, person_id FROM sales_customer c WHERE person_id IS NOT NULL "
                   "AND NOT EXISTS (SELECT 1 FROM person p WHERE p.business_entity_id = c.person_id)")

STORE_CUSTOMERS_SQL = ("SELECT customer_id, person_id, CAST(NULL AS VARCHAR) AS email_address "
                       "FROM sales_customer WHERE person_id IS NULL")

MISSING_EMAIL_RECORD_SQL = ("SELECT customer_id, person_id, CAST(NULL AS VARCHAR) AS email_address "
                            "FROM sales_customer c WHERE person_id IS NOT NULL AND NOT EXISTS "
                            "(SELECT 1 FROM email_address e WHERE e.business_entity_id = c.person_id)")

NULL_EMAIL_VALUE_SQL = "SELECT * FROM email_address WHERE email_address IS NULL"

CUSTOMER_CONTACT_SQL = """
SELECT c.customer_id, p.first_name, p.last_name, e.email_address, c.territory_id
FROM sales_customer c
LEFT JOIN person p ON p.business_entity_id = c.person_id
LEFT JOIN email_address e ON e.business_entity_id = p.business_entity_id
"""

PRODUCT_HIERARCHY_SQL = """
SELECT p.product_id, p.product_subcategory_id, s.product_category_id, c.name AS category_name
FROM product p
LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
LEFT JOIN product_category c ON c.product_category_id = s.product_category_id
"""

ORDER_LINES_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_order_header), d AS (SELECT DISTINCT * FROM sales_order_detail)
SELECT h.sales_order_id, d.sales_order_detail_id, h.customer_id, h.online_order_flag, h.order_date,
       d.product_id, d.order_qty, d.unit_price, d.line_total
FROM h JOIN d ON d.sales_order_id = h.sales_order_id
"""

SURROGATE_LOOKUP_SQL = """
WITH h AS (SELECT DISTINCT sales_order_id, customer_id FROM sales_order_header)
SELECT h.sales_order_id, h.customer_id, d.customer_key
FROM h LEFT JOIN customer_dim_prior d ON d.customer_id = h.customer_id
"""

EMAIL_FANOUT_CHECK_SQL = """
SELECT c.customer_id, c.person_id, count(*) AS email_rows
FROM sales_customer c
JOIN person p ON p.business_entity_id = c.person_id
JOIN email_address e ON e.business_entity_id = p.business_entity_id
GROUP BY c.customer_id, c.person_id HAVING count(*) >= 2
"""

UNIQUE_KEY_CHECK_SQL = """
SELECT sales_order_id, sales_order_detail_id, count(*) AS occurrences
FROM sales_order_detail GROUP BY sales_order_id, sales_order_detail_id HAVING count(*) > 1
"""


def table_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listed order-header columns, every row."""
    return extract(source(spark, source_dir).header, ORDER_EXTRACT_COLUMNS)


def null_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with an id but without a person or without a territory."""
    c = source(spark, source_dir).customer
    return c.where(F.col("customer_id").isNotNull() & (F.col("person_id").isNull() | F.col("territory_id").isNull()))


def left_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with its territory name (NULL when missing or unknown)."""
    src = source(spark, source_dir)
    return enrich(src.customer, src.territory_names, "territory_id", ["territory_name"]).select(
        *src.customer.columns, "territory_name")


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose non-NULL person id matches no person row."""
    src = source(spark, source_dir)
    return orphans(src.customer, src.person, "person_id", "business_entity_id").select("customer_id", "person_id")


def store_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accounts: customers without a person, hence without a possible e-mail."""
    c = source(spark, source_dir).customer
    return c.where(F.col("person_id").isNull()).select(
        "customer_id", "person_id", F.lit(None).cast("string").alias("email_address"))


def missing_email_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose person id has no e-mail row at all."""
    src = source(spark, source_dir)
    return orphans(src.customer, src.email, "person_id", "business_entity_id").select(
        "customer_id", "person_id", F.lit(None).cast("string").alias("email_address"))


def null_email_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail rows whose address is NULL (blank strings are not NULL)."""
    return source(spark, source_dir).email.where(F.col("email_address").isNull())


def customer_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer -> person -> e-mail rows, as the customer dimension reads them."""
    return warehouse.customer_contact(source(spark, source_dir)).select(
        "customer_id", "first_name", "last_name", "email_address", "territory_id")


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product, subcategory and category flattened, one row per product."""
    return warehouse.product_hierarchy(source(spark, source_dir))


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct headers joined with their distinct lines."""
    return warehouse.order_lines(source(spark, source_dir)).select(
        "sales_order_id", "sales_order_detail_id", "customer_id", "online_order_flag", "order_date",
        "product_id", "order_qty", "unit_price", "line_total")


def surrogate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order's customer key from the prior customer dimension (NULL on a miss)."""
    src = source(spark, source_dir)
    orders = src.orders("sales_order_id", "customer_id")
    return lookup_key(orders, src.customer_dim_prior, "customer_id", "customer_id", "customer_key").select(
        "sales_order_id", "customer_id", "customer_key")


def email_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose (existing) person has two or more e-mail rows."""
    src = source(spark, source_dir)
    per_person = (src.email.groupBy(F.col("business_entity_id").alias("__e"))
                  .agg(F.count(F.lit(1)).alias("email_rows")).where(F.col("email_rows") >= 2))
    person = src.person.select(F.col("business_entity_id").alias("__p"))
    return (src.customer.select("customer_id", "person_id")
            .join(person, F.col("person_id") == F.col("__p"), "inner")
            .join(per_person, F.col("__p") == F.col("__e"), "inner")
            .select("customer_id", "person_id", "email_rows"))


def unique_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys held by more than one row, with their number of rows."""
    return duplicate_keys(source(spark, source_dir).detail, warehouse.LINE_KEY)

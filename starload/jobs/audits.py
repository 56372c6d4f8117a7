"""Audits of a stored warehouse: fact rows that went stale, and keys without a dimension row.

They read the published tables as they are and load nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import source
from starload.plans.sales import warehouse as plan

AUDITED_VALUES = {"order_qty": "int", "unit_price": "decimal(19,4)", "line_total": "decimal(19,4)", "order_date": "timestamp_ntz"}

FACT_CHANGE_AUDIT_SQL = """
WITH s AS (
  SELECT d.sales_order_id, d.sales_order_detail_id, d.order_qty, CAST(d.unit_price AS DECIMAL(19,4)) AS unit_price,
         CAST(round(d.line_total, 4) AS DECIMAL(19,4)) AS line_total, h.order_date
  FROM (SELECT DISTINCT * FROM sales_order_detail) d
  JOIN (SELECT DISTINCT * FROM sales_order_header) h ON h.sales_order_id = d.sales_order_id)
SELECT f.sales_order_id, f.sales_order_detail_id, f.order_qty AS fact_order_qty, s.order_qty AS source_order_qty,
       f.unit_price AS fact_unit_price, s.unit_price AS source_unit_price,
       f.line_total AS fact_line_total, s.line_total AS source_line_total,
       f.order_date AS fact_order_date, s.order_date AS source_order_date
FROM sales_fact_prior f
JOIN s ON s.sales_order_id = f.sales_order_id AND s.sales_order_detail_id = f.sales_order_detail_id
WHERE f.order_qty IS DISTINCT FROM s.order_qty OR f.unit_price IS DISTINCT FROM s.unit_price
   OR f.line_total IS DISTINCT FROM s.line_total OR f.order_date IS DISTINCT FROM s.order_date
"""

DIMENSION_ORPHANS_SQL = """
SELECT 'dim_customer' AS dimension, fact_key, customer_key AS missing_key FROM sales_fact_prior f
WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim_prior d WHERE d.customer_key = f.customer_key)
UNION ALL
SELECT 'dim_brand', fact_key, brand_key FROM sales_fact_prior f
WHERE brand_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brand_dim_prior d WHERE d.brand_key = f.brand_key)
UNION ALL
SELECT 'dim_channel', fact_key, channel_key FROM sales_fact_prior f
WHERE channel_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channel_dim_prior d WHERE d.channel_key = f.channel_key)
"""


def changed_facts(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose order line in ``lines`` now has other values, with both sets of values."""
    def values(prefix: str) -> list:
        return [F.col(name).cast(kind).alias(f"{prefix}_{name}") for name, kind in AUDITED_VALUES.items()]

    rounded = lines.withColumn("line_total", F.round("line_total", 4))
    both = (fact.select(*plan.LINE_KEY, *values("fact"))
            .join(rounded.select(*plan.LINE_KEY, *values("source")), plan.LINE_KEY))
    same = reduce(lambda a, b: a & b, [F.col(f"fact_{v}").eqNullSafe(F.col(f"source_{v}")) for v in AUDITED_VALUES])
    return both.where(~same).select(*plan.LINE_KEY, *[f"{side}_{v}" for v in AUDITED_VALUES for side in ("fact", "source")])


def orphaned_keys(fact: DataFrame, dimension: DataFrame, name: str, key: str) -> DataFrame:
    """Rows of ``fact`` whose non-NULL ``key`` is not in ``dimension``: dimension, fact_key and missing_key."""
    return (fact.select("fact_key", key).where(F.col(key).isNotNull()).join(dimension.select(key), key, "left_anti")
            .select(F.lit(name).alias("dimension"), "fact_key", F.col(key).alias("missing_key")))


def fact_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fact rows whose source line has changed since, which an insert-only fact leaves stale."""
    src = source(spark, source_dir)
    return changed_facts(src.table("sales_fact_prior"), plan.order_lines(src))


def dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fact rows whose customer, brand or channel key has no row in its dimension; a sound warehouse has none."""
    src = source(spark, source_dir)
    fact = src.table("sales_fact_prior")
    checks = [("dim_customer", "customer_dim_prior", "customer_key"), ("dim_brand", "brand_dim_prior", "brand_key"),
              ("dim_channel", "channel_dim_prior", "channel_key")]
    return reduce(DataFrame.unionByName, [orphaned_keys(fact, src.table(table), name, key) for name, table, key in checks])

"""The sales fact against customer versions: each line carries its customer as it was when ordered.

Customer versions are published with their keys before the fact.  Both tables
only grow: a version or an order line that is stored already is left alone, so
loading again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.as_of import as_of_join
from starload.operators.keys import assign_keys
from starload.plans.sales.source import CUSTOMER_COLUMNS, SalesSource
from starload.plans.sales.warehouse import LINE_KEY
from starload.sources.store import TableStore

CUSTOMER_VERSIONS, FACT_AS_OF = "dim_customer_versions", "fact_sales_as_of"
VERSION_KEY = ["customer_id", "version_start"]
VERSION_SCHEMA = ("version_key bigint, customer_id bigint, version_start timestamp_ntz, person_id bigint, store_id bigint, territory_id bigint")
FACT_SCHEMA = ("sales_order_id bigint, sales_order_detail_id bigint, order_date timestamp_ntz, customer_id bigint, version_key bigint, "
               "version_start timestamp_ntz, person_id bigint, store_id bigint, territory_id bigint, order_qty int, line_total decimal(19,4)")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def customer_versions(src: SalesSource) -> DataFrame:
    """Every state of a customer in yesterday's and today's extract; of two that begin at the same time, today's counts."""
    both = (src.customer_prev.select(*CUSTOMER_COLUMNS, F.lit(0).alias("extract"))
            .unionByName(src.customer.select(*CUSTOMER_COLUMNS, F.lit(1).alias("extract"))))
    latest = F.max_by(F.struct("person_id", "store_id", "territory_id"), "extract").alias("state")
    return (both.groupBy("customer_id", F.col("modified_date").alias("version_start")).agg(latest)
            .select("customer_id", "version_start", "state.*"))


def load_customer_versions(src: SalesSource, store: TableStore) -> int:
    """Publish the versions that are not stored yet, with new keys; returns their number."""
    new = customer_versions(src)
    if store.exists(CUSTOMER_VERSIONS):
        new = new.join(store.read(CUSTOMER_VERSIONS, VERSION_SCHEMA).select(*VERSION_KEY), VERSION_KEY, "left_anti")
    keyed = assign_keys(new, "version_key", VERSION_KEY, start_after=store.max_value(CUSTOMER_VERSIONS, "version_key"))
    return store.append(CUSTOMER_VERSIONS, keyed.select(*_names(VERSION_SCHEMA)), track_max="version_key")


def load_fact_as_of(src: SalesSource, store: TableStore) -> DataFrame:
    """Publish new customer versions, then the order lines that are not stored yet; returns the fact.

    Orders meet their versions before they fan out to lines.
    """
    load_customer_versions(src, store)
    orders = as_of_join(src.orders("sales_order_id", "customer_id", "order_date"), store.read(CUSTOMER_VERSIONS, VERSION_SCHEMA), "customer_id",
                        "order_date", "version_start", ["version_key", "version_start", "person_id", "store_id", "territory_id"], or_earliest=True)
    lines = src.detail.select(*LINE_KEY, "order_qty", F.round("line_total", 4).cast("decimal(19,4)").alias("line_total"))
    new = lines.repartition("sales_order_id").distinct().join(orders, "sales_order_id")
    if store.exists(FACT_AS_OF):
        new = new.join(store.read(FACT_AS_OF, FACT_SCHEMA).select(*LINE_KEY), LINE_KEY, "left_anti")
    store.append(FACT_AS_OF, new.select(*_names(FACT_SCHEMA)))
    return store.read(FACT_AS_OF, FACT_SCHEMA)

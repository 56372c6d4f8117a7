"""A stored sales report that is brought up to date from newly added fact rows only.

Beside the report, the distinct orders of each of its groups are stored, so
that an order whose further lines arrive later is not counted again.  Every row
of both tables names the fact version up to which it counts.  A refresh first
stores the new orders and then publishes the report; if it stops in between,
the next one ignores orders newer than the report and finds them again.

A key keeps the name it had when its fact row was counted: brands and channels
are only ever added, never renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import bounded_broadcast
from starload.plans.sales import warehouse as star
from starload.plans.sales.source import SMALL_LOOKUP_ROWS
from starload.sources.store import TableStore

REPORT, REPORT_ORDERS = "sales_report", "sales_report_orders"
GROUP = ["order_month", "brand_name", "channel_name"]
_GROUP_SCHEMA = "order_month date, brand_name string, channel_name string"
REPORT_SCHEMA = f"{_GROUP_SCHEMA}, order_count bigint, quantity bigint, sales decimal(29,4), added_rows bigint, through_version int"
ORDERS_SCHEMA = f"{_GROUP_SCHEMA}, sales_order_id bigint, through_version int"


def _named(store: TableStore, rows: DataFrame) -> DataFrame:
    """Fact rows with their month and the brand and channel that their keys name, NULL where they name nothing."""
    brands = bounded_broadcast(store.read(star.DIM_BRAND, star.DIM_BRAND_SCHEMA), SMALL_LOOKUP_ROWS)
    channels = bounded_broadcast(store.read(star.DIM_CHANNEL, star.DIM_CHANNEL_SCHEMA), SMALL_LOOKUP_ROWS)
    return (rows.join(brands, "brand_key", "left").join(channels, "channel_key", "left")
            .withColumn("order_month", F.trunc(F.col("order_date").cast("date"), "month")))


def refresh_report(store: TableStore) -> DataFrame:
    """Count the fact rows added since the stored report, or all if there is none, and publish the new report.

    ``added_rows`` says how many rows of a group this refresh counted.  Nothing
    changes if no fact version was added.
    """
    done = store.read(REPORT, REPORT_SCHEMA).agg(F.max("through_version")).first()[0] or 0
    versions = [v for v in store.live_versions(star.FACT_SALES) if v.number > done]
    if not versions:
        return store.read(REPORT, REPORT_SCHEMA)
    if done and versions[0].kind == "base":
        raise RuntimeError("the fact was rewritten since the last report; remove the stored report to count it anew")
    through = F.lit(versions[-1].number).alias("through_version")
    added = _named(store, store.spark.read.schema(star.FACT_SCHEMA).parquet(*[v.path for v in versions]))

    known = store.read(REPORT_ORDERS, ORDERS_SCHEMA).where(F.col("through_version") <= done).select(
        "sales_order_id", *[F.col(name).alias(f"known_{name}") for name in GROUP])
    same_group = [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in GROUP]
    orders = added.select(*GROUP, "sales_order_id").distinct()
    orders = orders.join(known, [orders["sales_order_id"] == known["sales_order_id"], *same_group], "left_anti")
    store.append(REPORT_ORDERS, orders.select("*", through))

    number = versions[-1].number
    new_orders = (store.read(REPORT_ORDERS, ORDERS_SCHEMA).where(F.col("through_version") == number).distinct()
                  .select(*GROUP, F.lit(1).cast("bigint").alias("order_count"), F.lit(0).cast("bigint").alias("quantity"),
                          F.lit(0).cast("decimal(19,4)").alias("sales"), F.lit(0).cast("bigint").alias("added_rows")))
    new_rows = added.select(*GROUP, F.lit(0).cast("bigint").alias("order_count"), F.col("order_qty").cast("bigint").alias("quantity"),
                            F.col("line_total").alias("sales"), F.lit(1).cast("bigint").alias("added_rows"))
    old = store.read(REPORT, REPORT_SCHEMA).drop("through_version").withColumn("added_rows", F.lit(0).cast("bigint"))
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in
            (("order_count", "bigint"), ("quantity", "bigint"), ("sales", "decimal(29,4)"), ("added_rows", "bigint"))]
    store.replace(REPORT, old.unionByName(new_orders).unionByName(new_rows).groupBy(*GROUP).agg(*sums).select("*", through))
    return store.read(REPORT, REPORT_SCHEMA)

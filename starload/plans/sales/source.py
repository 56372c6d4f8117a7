"""The order-entry source tables and the cleaned views the pipelines share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.joins import bounded_broadcast
from starload.sources.extract import read_table

# Lookup tables that do not grow with the data are broadcast after a bounded
# row count proves them small; anything above the bound is shuffle-joined.
SMALL_LOOKUP_ROWS = 100_000

CUSTOMER_COLUMNS = ["customer_id", "person_id", "store_id", "territory_id", "rowguid",
                    "account_number", "modified_date"]


class SalesSource:
    """Source tables read from a folder holding ``<name>.parquet`` files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table's DataFrame, resolved once per source (file listing and footers read once)."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def customer(self) -> DataFrame:
        return self.table("sales_customer")

    @property
    def person(self) -> DataFrame:
        return self.table("person")

    @property
    def email(self) -> DataFrame:
        return self.table("email_address")

    @property
    def territory(self) -> DataFrame:
        return self.table("sales_territory")

    @property
    def header(self) -> DataFrame:
        return self.table("sales_order_header")

    @property
    def detail(self) -> DataFrame:
        return self.table("sales_order_detail")

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def subcategory(self) -> DataFrame:
        return self.table("product_subcategory")

    @property
    def category(self) -> DataFrame:
        return self.table("product_category")

    @property
    def feed(self) -> DataFrame:
        return self.table("customer_feed")

    @property
    def customer_prev(self) -> DataFrame:
        return self.table("customer_prev")

    @property
    def customer_dim_prior(self) -> DataFrame:
        return self.table("customer_dim_prior")

    def orders(self, *columns: str) -> DataFrame:
        """Order headers projected to ``columns``, identical repeated rows once.

        Rows sharing a sales_order_id are copies, so the projection keeps
        one row per order.  The rows are clustered by order id before the
        de-duplication, so a later join on the order id reuses that shuffle.
        """
        return self.header.select(*columns).repartition("sales_order_id").distinct()

    @cached_property
    def territory_names(self) -> DataFrame:
        """territory_id with its name, broadcast once a bounded count proves it small.

        Territories are a short fixed list; joined by shuffle instead, all
        customers would crowd into as many partitions as there are
        territories.
        """
        names = self.territory.select("territory_id", F.col("name").alias("territory_name"))
        return bounded_broadcast(names, SMALL_LOOKUP_ROWS)

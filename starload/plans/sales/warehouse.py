"""The sales star schema: customer, channel and brand dimensions and the sales fact.

Dimensions load first and are published whole; the fact is insert-only.
Keys of existing dimension rows never change; new members get keys above
the current maximum, numbered in natural-key order.  A fact line already in
the fact (same order id and line id) is never inserted again, and a line
whose lookup misses keeps a NULL key for good.

Plan shape for the fact: the customer and channel lookups run on the order
headers, which are smaller than the lines; the lines are shuffled once, by
order id, and deduplicated, checked for repeated line keys and joined to
the headers on that one partitioning.  The brand lookup is a broadcast of
the product-to-brand map, whose size is bounded by the product catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.text import channel_label
from starload.operators.joins import bounded_broadcast
from starload.operators.keys import append_ids
from starload.operators.merge import guard_unique, insert_missing, upsert
from starload.plans.sales.source import SMALL_LOOKUP_ROWS, SalesSource
from starload.session import shared_dir
from starload.sources.store import TableStore

DIM_CUSTOMER = "dim_customer"
DIM_CHANNEL = "dim_channel"
DIM_BRAND = "dim_brand"
FACT_SALES = "fact_sales"
DIMENSIONS = (DIM_CUSTOMER, DIM_CHANNEL, DIM_BRAND)

DIM_CUSTOMER_SCHEMA = ("customer_key bigint, customer_id bigint, first_name string, last_name string, "
                       "email_address string, territory_id bigint")
DIM_CHANNEL_SCHEMA = "channel_key bigint, channel_name string"
DIM_BRAND_SCHEMA = "brand_key bigint, brand_name string"
FACT_SCHEMA = ("fact_key bigint, sales_order_id bigint, sales_order_detail_id bigint, customer_key bigint, "
               "brand_key bigint, channel_key bigint, order_date timestamp_ntz, order_qty int, "
               "unit_price decimal(19,4), line_total decimal(19,4)")
FACT_COLUMNS = ["fact_key", "sales_order_id", "sales_order_detail_id", "customer_key", "brand_key",
                "channel_key", "order_date", "order_qty", "unit_price", "line_total"]
LINE_KEY = ["sales_order_id", "sales_order_detail_id"]
# A batch with at most this many distinct line keys (16 bytes each) is
# broadcast to the scan of the fact's keys; a larger batch is shuffle-joined.
BATCH_KEYS_BROADCAST_ROWS = 1_000_000


# -- sources of the dimensions ------------------------------------------------
def product_hierarchy(src: SalesSource) -> DataFrame:
    """One row per product: its subcategory id, that subcategory's category id and name.

    The subcategory and category tables are small files; Spark's planner
    broadcasts them from their size estimates.
    """
    sub = src.subcategory.select(F.col("product_subcategory_id").alias("__sub"), "product_category_id")
    cat = src.category.select(F.col("product_category_id").alias("__cat"), F.col("name").alias("category_name"))
    return (src.product.select("product_id", "product_subcategory_id")
            .join(sub, F.col("product_subcategory_id") == F.col("__sub"), "left")
            .join(cat, F.col("product_category_id") == F.col("__cat"), "left")
            .select("product_id", "product_subcategory_id", "product_category_id", "category_name"))


def customer_contact(src: SalesSource) -> DataFrame:
    """Customer -> person -> that person's e-mail rows (e-mail only through an existing person)."""
    person = src.person.select(F.col("business_entity_id").alias("__p"), "first_name", "last_name")
    email = src.email.select(F.col("business_entity_id").alias("__e"), "email_address_id", "email_address")
    return (src.customer.select("customer_id", "person_id", "territory_id")
            .join(person, F.col("person_id") == F.col("__p"), "left")
            .join(email, F.col("__p") == F.col("__e"), "left"))


def customer_source(src: SalesSource) -> DataFrame:
    """One row per customer for the dimension: names, first e-mail (lowest id), territory."""
    person = src.person.select(F.col("business_entity_id").alias("__p"), "first_name", "last_name")
    first_email = (src.email.groupBy(F.col("business_entity_id").alias("__e"))
                   .agg(F.min_by("email_address", "email_address_id").alias("email_address")))
    return (src.customer.select("customer_id", "person_id", "territory_id")
            .join(person, F.col("person_id") == F.col("__p"), "left")
            .join(first_email, F.col("__p") == F.col("__e"), "left")
            .select("customer_id", "first_name", "last_name", "email_address", "territory_id"))


def channel_names(src: SalesSource) -> DataFrame:
    """The channel labels that occur among orders."""
    return src.header.select(channel_label("online_order_flag").alias("channel_name")).distinct()


def brand_names(src: SalesSource) -> DataFrame:
    """Non-NULL category names reached by some product through its subcategory."""
    return (product_hierarchy(src).where(F.col("category_name").isNotNull())
            .select(F.col("category_name").alias("brand_name")).distinct())


# -- dimension loads ------------------------------------------------------------
def _current(store: TableStore, name: str, schema: str, seed: DataFrame | None = None) -> DataFrame:
    """The published dimension, or ``seed`` (else an empty table) before the first load."""
    if store.exists(name):
        return store.read(name, schema)
    if seed is not None:
        return seed.select(*[f.split()[0] for f in schema.split(", ")])
    return store.read(name, schema)


def load_dim_customer(src: SalesSource, store: TableStore, prior: DataFrame | None = None) -> int:
    """Type-1 upsert of the customer dimension; refuses NULL or repeated source ids."""
    target = _current(store, DIM_CUSTOMER, DIM_CUSTOMER_SCHEMA, prior)
    shared_dir(store.spark)
    # The upsert reads its source twice; the joins and the guard run once.
    incoming = guard_unique(customer_source(src), "customer_id", "customer source").checkpoint()
    # A published dimension recorded its largest key when it was written.
    largest = store.max_value(DIM_CUSTOMER, "customer_key") if store.exists(DIM_CUSTOMER) else None
    merged = upsert(target, incoming, on="customer_id", key="customer_key", start_after=largest)
    return store.replace(DIM_CUSTOMER, merged, track_max="customer_key", at_least=largest or 0)


def load_dim_channel(src: SalesSource, store: TableStore) -> int:
    """Insert channel labels not yet in the dimension."""
    target = _current(store, DIM_CHANNEL, DIM_CHANNEL_SCHEMA)
    # At most two labels, so the new keys are numbered in a single partition.
    new = insert_missing(target, channel_names(src), "channel_name", "channel_key", partitions=1,
                         start_after=store.max_value(DIM_CHANNEL, "channel_key"))
    return store.append(DIM_CHANNEL, new, track_max="channel_key")


def load_dim_brand(src: SalesSource, store: TableStore) -> int:
    """Insert brand names not yet in the dimension."""
    target = _current(store, DIM_BRAND, DIM_BRAND_SCHEMA)
    # Brand names are category names, a short fixed list: one partition numbers them.
    new = insert_missing(target, brand_names(src), "brand_name", "brand_key", partitions=1,
                         start_after=store.max_value(DIM_BRAND, "brand_key"))
    return store.append(DIM_BRAND, new, track_max="brand_key")


def load_dimensions(src: SalesSource, store: TableStore, prior: DataFrame | None = None) -> None:
    """Load the customer, then the channel, then the brand dimension."""
    load_dim_customer(src, store, prior)
    load_dim_channel(src, store)
    load_dim_brand(src, store)


def dimension_sizes(store: TableStore) -> dict[str, int]:
    """Row counts of the published dimensions."""
    return {name: store.read(name, schema).count()
            for name, schema in zip(DIMENSIONS, (DIM_CUSTOMER_SCHEMA, DIM_CHANNEL_SCHEMA, DIM_BRAND_SCHEMA))}


# -- the fact -------------------------------------------------------------------
def order_lines(src: SalesSource) -> DataFrame:
    """Distinct order lines joined to their distinct headers (inner join on order id)."""
    lines = (src.detail.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty",
                               "unit_price", "line_total")
             .repartition("sales_order_id").distinct())
    headers = src.orders("sales_order_id", "customer_id", "online_order_flag", "order_date")
    return lines.join(headers, "sales_order_id", "inner")


def order_lines_with_modified(src: SalesSource) -> DataFrame:
    """Distinct order lines with their order's date and the line's own modification time."""
    lines = (src.detail.select("sales_order_id", "sales_order_detail_id", F.col("modified_date").alias("line_modified"))
             .repartition("sales_order_id").distinct())
    return lines.join(src.orders("sales_order_id", "order_date"), "sales_order_id", "inner")


def refuse_repeated_line_keys(lines: DataFrame) -> DataFrame:
    """Fail the job if two different rows share a line key; otherwise pass rows through.

    The check runs inside the load itself: the lines are already clustered
    by order id, so counting per line key needs no extra shuffle.
    """
    counted = lines.withColumn("__per_key", F.count(F.lit(1)).over(Window.partitionBy(*LINE_KEY)))
    guard = (F.when(F.col("__per_key") > 1, F.raise_error(F.lit("repeated order line key in the fact batch")))
             .otherwise(F.lit(True)))
    return counted.where(guard).drop("__per_key")


def brand_keys(src: SalesSource, store: TableStore) -> DataFrame:
    """product_id -> brand_key through subcategory, category name and the brand dimension."""
    brands = store.read(DIM_BRAND, DIM_BRAND_SCHEMA).select(F.col("brand_name").alias("category_name"), "brand_key")
    mapped = product_hierarchy(src).join(brands, "category_name", "left")
    return bounded_broadcast(mapped.select("product_id", "brand_key"), SMALL_LOOKUP_ROWS)


def keyed_headers(src: SalesSource, store: TableStore, headers: DataFrame | None = None) -> DataFrame:
    """Distinct order headers with customer and channel keys resolved (NULL on a miss)."""
    if headers is None:
        headers = src.orders("sales_order_id", "customer_id", "online_order_flag", "order_date")
    customers = store.read(DIM_CUSTOMER, DIM_CUSTOMER_SCHEMA).select(F.col("customer_id").alias("__c"), "customer_key")
    # Channel labels are only 'Online' and 'Offline', so this side has at most two rows.
    channels = store.read(DIM_CHANNEL, DIM_CHANNEL_SCHEMA).select(F.col("channel_name").alias("__ch"), "channel_key")
    return (headers.join(customers, F.col("customer_id") == F.col("__c"), "left")
            .join(F.broadcast(channels), channel_label("online_order_flag") == F.col("__ch"), "left")
            .select("sales_order_id", "customer_key", "channel_key", "order_date"))


def fact_candidates(src: SalesSource, store: TableStore, lines: DataFrame | None = None,
                    headers: DataFrame | None = None, keyed: DataFrame | None = None) -> DataFrame:
    """Every source line with its keys, in fact columns (no fact_key yet).

    ``keyed`` is an already keyed header table (see ``keyed_headers``),
    for callers that load many batches against the same headers.
    """
    if lines is None:
        lines = src.detail
    lines = (lines.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty",
                          "unit_price", "line_total")
             .repartition("sales_order_id").distinct())
    lines = refuse_repeated_line_keys(lines)
    if keyed is None:
        keyed = keyed_headers(src, store, headers)
    joined = lines.join(keyed, "sales_order_id", "inner")
    with_brand = joined.join(brand_keys(src, store), "product_id", "left")
    return with_brand.select(
        "sales_order_id", "sales_order_detail_id", "customer_key", "brand_key", "channel_key", "order_date",
        "order_qty", F.col("unit_price").cast("decimal(19,4)").alias("unit_price"),
        F.round("line_total", 4).cast("decimal(19,4)").alias("line_total"))


def unloaded_lines(store: TableStore, candidates: DataFrame, batch: DataFrame) -> DataFrame:
    """Candidate lines whose line key is not in the fact yet; ``batch`` holds the raw lines they come from.

    If the batch is small by its row count, its keys are broadcast to narrow
    the fact's keys first, so the fact is scanned for two columns but never
    shuffled.  A large batch meets the fact's keys directly.
    """
    if not store.exists(FACT_SALES):
        return candidates
    present = store.read(FACT_SALES, FACT_SCHEMA).select(*LINE_KEY)
    if batch.count() <= BATCH_KEYS_BROADCAST_ROWS:
        present = present.join(F.broadcast(batch.select(*LINE_KEY)), LINE_KEY, "left_semi")
    return candidates.join(present, LINE_KEY, "left_anti")


def append_lines(store: TableStore, lines: DataFrame, start_after: int | None = None) -> tuple[int, int]:
    """Append lines to the fact with new fact keys; returns (rows added, largest key now used).

    Keys continue above ``start_after``, by default the fact's recorded maximum.
    """
    if start_after is None:
        start_after = store.max_value(FACT_SALES, "fact_key")
    keyed = append_ids(lines, "fact_key", start_after=start_after)
    rows, largest = store.append_tracked(FACT_SALES, keyed.select(*FACT_COLUMNS), "fact_key")
    return rows, max(start_after, largest or 0)


def insert_new_lines(store: TableStore, candidates: DataFrame, batch: DataFrame) -> int:
    """Append candidate lines not yet in the fact, with new fact keys; returns rows added."""
    rows, _ = append_lines(store, unloaded_lines(store, candidates, batch))
    return rows


def load_fact(src: SalesSource, store: TableStore) -> int:
    """Insert every new order line into the fact (dimensions must be loaded first)."""
    missing = [name for name in DIMENSIONS if not store.exists(name)]
    if missing:  # keys left NULL now would stay NULL
        raise RuntimeError(f"load the dimensions before the fact; missing {missing}")
    return insert_new_lines(store, fact_candidates(src, store), src.detail)


def load_all(src: SalesSource, store: TableStore, prior: DataFrame | None = None) -> DataFrame:
    """Dimensions, then the fact; returns the published fact."""
    load_dimensions(src, store, prior)
    load_fact(src, store)
    return store.read(FACT_SALES, FACT_SCHEMA)


def published_versions(store: TableStore, tables: Iterable[str]) -> dict[str, list[str]]:
    """The version folders each table reads from now (a snapshot for later comparison)."""
    return {t: [v.path for v in store.live_versions(t)] for t in tables}

"""Continuing a warehouse that earlier loads left as plain tables, and mending its keys.

``adopt_warehouse`` publishes the stored dimensions and fact in a table
store; the ordinary loads then continue from there.  A fact loaded before its
dimensions were complete holds keys that are NULL or name no row;
``repair_fact_keys`` replaces those, and only those, by what the sources say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import bounded_broadcast
from starload.plans.sales import warehouse as star
from starload.plans.sales.source import SMALL_LOOKUP_ROWS, SalesSource
from starload.sources.store import TableStore

# Per key of the fact: its dimension, that table's schema, the stored table and the column that names a member.
MEMBERS = {
    "customer_key": (star.DIM_CUSTOMER, star.DIM_CUSTOMER_SCHEMA, "customer_dim_prior", "customer_id"),
    "brand_key": (star.DIM_BRAND, star.DIM_BRAND_SCHEMA, "brand_dim_prior", "brand_name"),
    "channel_key": (star.DIM_CHANNEL, star.DIM_CHANNEL_SCHEMA, "channel_dim_prior", "channel_name"),
}


def adopt_warehouse(src: SalesSource, store: TableStore) -> None:
    """Publish the stored dimensions and fact in ``store``, unless it has a fact already.

    Each dimension records the largest key that it or the fact holds, so that
    a key which only the fact still names is never given to a new member.
    The fact comes last: an adoption that was stopped is simply repeated.
    """
    if store.exists(star.FACT_SALES):
        return
    fact = src.table("sales_fact_prior").select(*star.FACT_COLUMNS)
    used = fact.agg(*[F.max(key).alias(key) for key in MEMBERS]).first()
    for key, (name, schema, table, _) in MEMBERS.items():
        columns = [field.split()[0] for field in schema.split(", ")]
        store.replace(name, src.table(table).select(*columns), track_max=key, at_least=used[key] or 0)
    store.replace(star.FACT_SALES, fact, track_max="fact_key")


def _members(store: TableStore, key: str) -> DataFrame:
    """The keys of a dimension with what they name; brands and channels are few and broadcast after a count."""
    name, schema, _, label = MEMBERS[key]
    rows = store.read(name, schema).select(key, label)
    return rows if key == "customer_key" else bounded_broadcast(rows, SMALL_LOOKUP_ROWS)


def named_fact(store: TableStore) -> DataFrame:
    """The published fact with the customer, brand and channel that its keys name, NULL where they name nothing."""
    named = store.read(star.FACT_SALES, star.FACT_SCHEMA)
    for key in MEMBERS:
        named = named.join(_members(store, key), key, "left")
    return named.select(*star.FACT_COLUMNS, *[label for *_, label in MEMBERS.values()])


def repair_fact_keys(src: SalesSource, store: TableStore) -> int:
    """Republish the fact with its NULL and dangling keys replaced; returns its rows.

    A key that names a row stays, even if the source now says otherwise.  The
    others become the key that the fact load would give the line today, or
    NULL if the line, its order or the dimension row is missing.
    """
    repaired = store.read(star.FACT_SALES, star.FACT_SCHEMA)
    for key in MEMBERS:
        repaired = repaired.join(_members(store, key).select(key, F.col(key).alias(f"known_{key}")), key, "left")
    today = star.fact_candidates(src, store).select(*star.LINE_KEY, *[F.col(key).alias(f"new_{key}") for key in MEMBERS])
    columns = [F.coalesce(f"known_{c}", f"new_{c}").alias(c) if c in MEMBERS else F.col(c) for c in star.FACT_COLUMNS]
    return store.replace(star.FACT_SALES, repaired.join(today, star.LINE_KEY, "left").select(*columns), track_max="fact_key")

"""Backfilling the sales fact one order month at a time.

The keyed lines not yet in the fact are built once and written partitioned
by order month, so each monthly batch reads only its own partition and is
appended as it is.  Every batch is a committed append of the fact.  A rerun
stages only lines that the fact still lacks, so it resumes where the last
one stopped and also loads lines that have arrived late for earlier months.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.sales import warehouse as plan
from starload.plans.sales.source import SalesSource
from starload.sources.store import TableStore

STAGE = "fact_backfill_stage"
MONTH = "order_month"


def stage_monthly_lines(src: SalesSource, store: TableStore) -> DataFrame:
    """Write the keyed lines not yet in the fact, partitioned by order month, and read them back.

    A line belongs to one order and so to one month, so checking the lines
    against the fact once here is the same as checking each month's batch
    against the fact as it grows.
    """
    candidates = plan.fact_candidates(src, store)
    fresh = plan.unloaded_lines(store, candidates, src.detail)
    path = f"{store.table_path(STAGE)}/run-{uuid.uuid4().hex}"
    by_month = fresh.withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    by_month.write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    return store.spark.read.schema(by_month.schema).parquet(path)  # the schema is given because there may be no lines


def backfill_by_month(src: SalesSource, store: TableStore, months: list[str | None] | None = None) -> list[str | None]:
    """Load the fact month by month, oldest first; returns the months loaded by this run.

    Lines of orders without a date form the last batch, month None.
    """
    staged = stage_monthly_lines(src, store)
    if months is None:
        # One row per month: bounded by the calendar, not by the data.
        months = sorted((r[0] for r in staged.select(MONTH).distinct().collect()), key=lambda m: (m is None, m or ""))
    largest = store.max_value(plan.FACT_SALES, "fact_key")
    loaded = []
    for month in months:
        batch = staged.where(F.col(MONTH).eqNullSafe(month)).drop(MONTH)
        _, largest = plan.append_lines(store, batch, start_after=largest)
        loaded.append(month)
    return loaded

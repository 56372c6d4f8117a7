"""Audited loads: a run-log row per table load, failures isolated per table.

A load's row count comes from an observation on the write itself, so the
input is never read a second time to count it.  A failing table is logged
as 'Failed' with 0 rows and its message; because the store publishes a
version only when the write commits, the table keeps its previous contents,
and the remaining tables still load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starload.sources.store import TableStore

RUN_LOG = "etl_log"
RUN_LOG_SCHEMA = ("table_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
                  "rows_extracted bigint, status string, error_message string")


@dataclass
class TableLoad:
    """One table of a load: its target name and how to build its rows."""

    table: str
    build: Callable[[], DataFrame]
    mode: str = "replace"
    tag: str | None = None


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(tzinfo=None)


def audited_load(store: TableStore, load: TableLoad) -> dict:
    """Run one table load and append its run-log row; never raises for the load itself."""
    start = _now()
    try:
        df = load.build()
        if load.mode == "replace":
            rows = store.replace(load.table, df)
        else:
            rows = store.append(load.table, df, tag=load.tag)
        entry = dict(table_name=load.table, start_time=start, end_time=_now(), rows_extracted=rows,
                     status="Success", error_message=None)
    except Exception as exc:
        entry = dict(table_name=load.table, start_time=start, end_time=_now(), rows_extracted=0,
                     status="Failed", error_message=str(exc).strip() or type(exc).__name__)
    store.append(RUN_LOG, store.spark.createDataFrame([entry], RUN_LOG_SCHEMA))
    return entry


def load_tables(store: TableStore, loads: Sequence[TableLoad],
                after_each: Callable[[dict], None] | None = None) -> list[dict]:
    """Load tables one after another; returns this run's log rows in load order.

    ``after_each`` is called with each log row once it is written, for
    progress reporting.
    """
    entries = []
    for load in loads:
        entry = audited_load(store, load)
        entries.append(entry)
        if after_each is not None:
            after_each(entry)
    return entries


def log_frame(spark: SparkSession, entries: Sequence[dict]) -> DataFrame:
    """A run's log rows as a DataFrame."""
    return spark.createDataFrame(list(entries), RUN_LOG_SCHEMA)

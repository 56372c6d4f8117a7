"""Incremental loads: high-water-mark extracts, snapshot diffs and change-only upserts.

A change-only upsert appends just the inserted and changed rows as a new
version of the staged copy; readers see, for each key, the row of the
latest version that holds it.  Unchanged rows are never rewritten.  When the
versions pile up, ``TableStore.compact`` folds them into one that keeps each
key's latest row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.convert import ntz_literal
from starload.operators.merge import changed_rows
from starload.plans.sales import warehouse as star
from starload.plans.sales.source import SalesSource
from starload.sources.extract import extract_since
from starload.sources.store import TableStore

HEADER_COPY, LINE_COPY = "order_headers_copy", "order_lines_copy"
ORDER_RUNS = "order_runs"
MARKS = "extract_marks"
MARKS_SCHEMA = "source string, mark timestamp_ntz, recorded_at timestamp_ntz"


def current_rows(store: TableStore, name: str, key: str) -> DataFrame:
    """The staged copy as readers see it: per key, the row from the latest version."""
    return store.read_latest(name, key)


def apply_changes(store: TableStore, name: str, incoming: DataFrame, key: str, tag: str | None = None) -> int:
    """Insert new and update changed rows (NULL-safe comparison); returns rows written."""
    store.record_key(name, key)
    if store.exists(name):
        changes = changed_rows(incoming, current_rows(store, name, key), key)
    else:
        changes = incoming
    return store.append(name, changes, tag=tag)


def last_mark(store: TableStore, source: str, default: _dt.datetime | None) -> _dt.datetime | None:
    """The high-water mark the last successful extract of ``source`` stored."""
    if not store.exists(MARKS):
        return default
    row = store.read(MARKS).where(F.col("source") == source).agg(F.max("mark")).first()
    return row[0] if row and row[0] is not None else default


def extract_increment(store: TableStore, table: str, df: DataFrame, modified_column: str,
                      default_mark: _dt.datetime) -> tuple[DataFrame, _dt.datetime]:
    """Write the rows changed since the stored mark, then store the next mark.

    The mark advances only after the extract is committed, so a failed run
    is simply repeated from the same mark and gives the same rows.
    """
    mark = last_mark(store, table, default_mark)
    store.replace(table, extract_since(df, modified_column, mark))
    extracted = store.read(table)
    newest = extracted.agg(F.max(modified_column)).first()[0]
    next_mark = newest if newest is not None and newest > mark else mark
    store_mark(store, table, next_mark)
    return extracted, next_mark


def store_mark(store: TableStore, source: str, mark: _dt.datetime) -> None:
    """Remember how far ``source`` has been extracted."""
    store.append(MARKS, store.spark.createDataFrame([(source, mark, _dt.datetime.now())], MARKS_SCHEMA))


def load_order_increment(src: SalesSource, store: TableStore, cutoff: _dt.datetime | None = None) -> dict[str, int]:
    """Stage orders and lines changed since the stored mark and before ``cutoff``, and insert the fact lines now complete.

    Only orders touched by this run are looked at again: a line staged before
    its header is inserted by the run that brings the header.  The mark is
    stored last, so a run that was stopped extracts the same rows again, and
    lines already in the fact are not inserted twice.  Without a cut-off the
    newest change extracted becomes the mark.
    """
    mark = last_mark(store, ORDER_RUNS, None)
    extracted, versions = {}, []
    for name, rows, key in ((HEADER_COPY, src.header, ["sales_order_id"]), (LINE_COPY, src.detail, star.LINE_KEY)):
        if mark is not None:
            rows = rows.where(F.col("modified_date") >= ntz_literal(mark))
        if cutoff is not None:
            rows = rows.where(F.col("modified_date") < ntz_literal(cutoff))
        store.record_key(name, key)
        extracted[name] = store.append(name, rows.distinct())
        versions.append(store.spark.read.parquet(store.live_versions(name)[-1].path).select("sales_order_id", "modified_date"))
    new = versions[0].unionByName(versions[1])
    touched = new.select("sales_order_id").distinct()
    lines = store.read_latest(LINE_COPY, star.LINE_KEY).join(touched, "sales_order_id", "left_semi")
    headers = (store.read_latest(HEADER_COPY, "sales_order_id").join(touched, "sales_order_id", "left_semi")
               .select("sales_order_id", "customer_id", "online_order_flag", "order_date"))
    inserted = star.insert_new_lines(store, star.fact_candidates(src, store, lines, headers), lines)
    next_mark = cutoff or new.agg(F.max("modified_date")).first()[0]
    if next_mark is not None:
        store_mark(store, ORDER_RUNS, next_mark)
    return {"extracted_orders": extracted[HEADER_COPY], "extracted_lines": extracted[LINE_COPY], "inserted_lines": inserted,
            "fact_rows": store.read(star.FACT_SALES, star.FACT_SCHEMA).count()}

"""Row history: one row per version of a member with its period of validity, instead of overwriting.

Each snapshot appends only what it changes: versions it closes and versions
it opens.  Readers see, per version key, the latest row, so unchanged history
is never rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.sources.store import TableStore

VERSION_KEY = "version_key"


def _history_schema(snapshot: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(VERSION_KEY, T.LongType()), *snapshot.schema.fields,
                         T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
                         T.StructField("is_current", T.BooleanType())])


def version_changes(current: DataFrame, snapshot: DataFrame, on: str, day: _dt.date, start_after: int) -> DataFrame:
    """The versions that ``snapshot`` closes and opens on ``day``, found in one join with the current versions.

    ``on`` is unique on both sides.  A member whose columns are all equal
    (NULL equals NULL) has no change; one that is gone only closes.  New
    versions get distinct keys above ``start_after``.
    """
    columns = snapshot.columns
    old, new = current.select(F.struct("*").alias("old")), snapshot.select(F.struct("*").alias("new"))
    both = old.join(new, F.col(f"old.{on}") == F.col(f"new.{on}"), "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))

    def version(side: str, key: F.Column, start: F.Column, end: F.Column, is_current: bool) -> F.Column:
        row = F.struct(key.alias(VERSION_KEY), *[F.col(f"{side}.{c}").alias(c) for c in columns],
                       start.alias("valid_from"), end.alias("valid_to"), F.lit(is_current).alias("is_current"))
        return F.when(F.col(side).isNotNull(), row)

    closed = version("old", F.col(f"old.{VERSION_KEY}"), F.col("old.valid_from"), F.lit(day), False)
    opened = version("new", F.lit(None).cast("bigint"), F.lit(day), F.lit(None).cast("date"), True)
    changes = both.where(~same).select(F.inline(F.array_compact(F.array(closed, opened))))
    fresh = F.lit(start_after + 1).cast("bigint") + F.monotonically_increasing_id()
    return changes.withColumn(VERSION_KEY, F.coalesce(VERSION_KEY, fresh))


def read_history(store: TableStore, name: str) -> DataFrame:
    """All versions of all members."""
    return store.read_latest(name, VERSION_KEY)


def apply_snapshot(store: TableStore, name: str, snapshot: DataFrame, on: str, day: _dt.date) -> int:
    """Bring the history up to ``snapshot``, taken on ``day``; returns the version rows written.

    Snapshots come oldest first.  One that is older than the last change in
    the history is passed over, so a run can be repeated on a lasting store.
    """
    store.record_key(name, VERSION_KEY)
    if store.exists(name):
        history = read_history(store, name)
        last = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if last is not None and day < last:
            return 0
        current = history.where("is_current")
    else:
        current = store.spark.createDataFrame([], _history_schema(snapshot))
    changes = version_changes(current, snapshot, on, day, store.max_value(name, VERSION_KEY))
    return store.append(name, changes, track_max=VERSION_KEY)

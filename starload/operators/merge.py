"""Merges and key constraints: type-1 upsert, insert-only merge, snapshot diff.

Spark's Parquet tables have no MERGE, identity columns or unique
constraints, so these operators express them as joins whose result is then
published whole by the table store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import assign_keys, max_key


class DuplicateKeyError(ValueError):
    """A load would store a key more than once, or a NULL key."""


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def duplicate_keys(df: DataFrame, on: str | Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Key values held by more than one row, with their number of rows."""
    keys = _keys(on)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def assert_unique(df: DataFrame, on: str | Sequence[str], what: str = "source") -> None:
    """Raise ``DuplicateKeyError`` if a key is NULL or repeated; reads the keys once."""
    keys = _keys(on)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
           .where((F.col("__n") > 1) | any_null).take(1))
    if bad:
        row = bad[0].asDict()
        raise DuplicateKeyError(f"{what} has a NULL or repeated key {keys}: {row}")


def guard_unique(df: DataFrame, on: str | Sequence[str], what: str = "source") -> DataFrame:
    """``df`` unchanged, but evaluating it fails on a NULL or repeated key.

    The check runs inside the job that consumes ``df``: a write of the
    result fails before it commits, so nothing is published.  The count is
    a window over the key, so a later join or aggregation on the same key
    reuses its shuffle.
    """
    keys = _keys(on)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.withColumn("__key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    message = F.lit(f"{what} has a NULL or repeated key {keys}")
    guard = F.when(any_null | (F.col("__key_rows") > 1), F.raise_error(message)).otherwise(F.lit(True))
    return counted.where(guard).drop("__key_rows")


def _null_safe_equal(left_cols: Sequence[Column], right_cols: Sequence[Column]) -> Column:
    same = F.lit(True)
    for a, b in zip(left_cols, right_cols):
        same = same & a.eqNullSafe(b)
    return same


def upsert(target: DataFrame, source: DataFrame, on: str, key: str, start_after: int | None = None) -> DataFrame:
    """Type-1 upsert: the whole target after merging ``source`` into it.

    Matched rows take every source column's value, NULL included, keep their
    key and keep the target columns the source lacks; source rows without a
    match are added with new keys above the target's largest, in ``on``
    order, NULL in the columns the source lacks; target rows without a match
    stay unchanged.  Both inputs must hold each ``on`` value at most once.
    ``start_after`` is the target's largest key when the caller knows it.
    """
    columns = [c for c in target.columns if c != key]
    values = [c for c in columns if c != on]
    updated = [c for c in values if c in source.columns]
    types = dict(target.dtypes)
    s = source.select(on, *[F.col(c).alias(f"__s_{c}") for c in updated]).withColumn("__in_source", F.lit(True))

    def merged(c: str) -> Column:
        if c not in updated:
            return F.col(c)
        return F.when(F.col("__in_source"), F.col(f"__s_{c}")).otherwise(F.col(c))

    # Existing rows: a left join keeps every target row and takes the source's values where matched.
    kept = target.select(key, *columns).join(s, on, "left").select(key, on, *[merged(c).alias(c) for c in values])
    # New rows: only the target's key column is needed to find them.
    new_rows = source.join(target.select(on), on, "left_anti").select(
        on, *[(F.col(c) if c in updated else F.lit(None).cast(types[c])).alias(c) for c in values])
    if start_after is None:
        start_after = max_key(target, key)
    keyed = assign_keys(new_rows, key, [on], start_after=start_after)
    return kept.unionByName(keyed.select(key, on, *values)).select(key, *columns)


def insert_missing(target: DataFrame, source: DataFrame, on: str | Sequence[str], key: str,
                   order_by: Sequence[Column | str] | None = None, partitions: int | None = None,
                   start_after: int | None = None) -> DataFrame:
    """Rows of ``source`` whose ``on`` value is absent from ``target``, with new keys.

    Existing rows are never changed; the caller appends the result.  Keys
    continue above the target's largest key (or ``start_after`` when the
    caller knows it), in ``order_by`` order; ``partitions`` fixes how many
    range partitions number them.
    """
    keys = _keys(on)
    missing = source.join(target.select(*keys), keys, "left_anti")
    if start_after is None:
        start_after = max_key(target, key)
    keyed = assign_keys(missing, key, order_by or keys, start_after=start_after, partitions=partitions)
    return keyed.select(key, *source.columns)


def changed_rows(source: DataFrame, target: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Source rows that are new to ``target`` or differ from its row (NULL equals NULL)."""
    keys = _keys(on)
    values = [c for c in source.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in values]).withColumn("__present", F.lit(True))
    joined = source.join(t, keys, "left")
    same = _null_safe_equal([F.col(c) for c in values], [F.col(f"__t_{c}") for c in values])
    return joined.where(F.col("__present").isNull() | ~same).select(*source.columns)


def snapshot_diff(old: DataFrame, new: DataFrame, on: str | Sequence[str],
                  change_column: str = "change_type") -> DataFrame:
    """Keys inserted, updated or deleted between two snapshots (NULL equals NULL).

    Unchanged keys do not appear.  Each snapshot must hold a key at most once.
    """
    keys = _keys(on)
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"__o_{c}") for c in values]).withColumn("__in_old", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in values]).withColumn("__in_new", F.lit(True))
    joined = o.join(n, keys, "full_outer")
    same = _null_safe_equal([F.col(f"__o_{c}") for c in values], [F.col(f"__n_{c}") for c in values])
    change = (F.when(F.col("__in_old").isNull(), F.lit("insert"))
              .when(F.col("__in_new").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    return joined.select(*keys, change.alias(change_column)).where(F.col(change_column).isNotNull())

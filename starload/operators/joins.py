"""Lookups and key joins.

All joins are equi-joins on ``==``, so NULL keys never match.  Broadcasts
are used only for sides whose size is proven small by a bounded count;
everything else is left to Spark's size estimates and adaptive execution,
which also splits skewed partitions of the side a join may split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so the join falls back to a shuffle join instead of sending an
    unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enrich(df: DataFrame, other: DataFrame, on: str | Sequence[str], columns: Sequence[str],
           how: str = "left") -> DataFrame:
    """Add ``columns`` of ``other`` to ``df`` by key, keeping unmatched rows of ``df``."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys, *columns), keys, how)


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL key matches no ``parent`` row (an anti-join)."""
    keys = parent.select(F.col(parent_key).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("__parent_key"), "left_anti"))


def lookup_key(df: DataFrame, dim: DataFrame, on: Column | str, natural: str, key: str,
               key_alias: str | None = None) -> DataFrame:
    """Resolve a natural key (a column or an expression) to a dimension's surrogate key.

    A miss gives NULL and keeps the row; a natural key held by several
    dimension rows gives one row per match.
    """
    probe = F.col(on) if isinstance(on, str) else on
    right = dim.select(F.col(natural).alias("__natural"), F.col(key).alias(key_alias or key))
    joined = df.join(right, probe == F.col("__natural"), "left")
    return joined.drop("__natural")


def left_join_fanout(left: DataFrame, right: DataFrame, key: str, right_columns: Sequence[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` when ``right`` is the skewed, many side.

    A left outer join can only split skewed partitions of its left side, but
    here the hot keys are on the right (one customer with a large share of
    all orders).  The join is therefore written as an inner join, whose
    skewed partitions adaptive execution can split on either side, plus the
    left rows without a match, found against the right's distinct keys
    (pre-aggregated map-side, so a hot key shrinks to one row per task).
    """
    right = right.select(key, *right_columns)
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti")
    for name, dtype in right.select(*right_columns).dtypes:
        unmatched = unmatched.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(unmatched)

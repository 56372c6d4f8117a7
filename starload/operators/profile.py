"""Profiling aggregates: null counts, value frequencies, shapes, cardinalities.

Each profile is one aggregation over the whole input with map-side partial
aggregation, so a hot value costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.keys import assign_keys


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, prefix: str = "null_") -> DataFrame:
    """One row with the number of NULLs in each column, zeros included."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in columns])


def frequencies(df: DataFrame, expr: Column | str, name: str | None = None,
                count_name: str = "occurrences") -> DataFrame:
    """Rows per distinct value of ``expr`` (NULL is a group of its own)."""
    value = F.col(expr) if isinstance(expr, str) else expr
    if name is not None:
        value = value.alias(name)
    return df.groupBy(value).agg(F.count(F.lit(1)).alias(count_name))


def pattern_violations(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Rows whose non-NULL ``column`` does not match ``regex``."""
    return df.where(~F.col(column).rlike(regex))


def violation_count(df: DataFrame, column: str, regex: str, name: str) -> DataFrame:
    """One row: the number of non-NULL values of ``column`` that do not match ``regex``."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNotNull() & ~c.rlike(regex)).alias(name))


def distinct_count(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``expr``."""
    return df.agg(F.count_distinct(expr).alias(name))


def members(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """The distinct values of ``expr``."""
    return df.select(expr.alias(name)).distinct()


def distribution(df: DataFrame, lookup: DataFrame, on: str, label: str, counted: str,
                 label_name: str, count_name: str) -> DataFrame:
    """Counts of non-NULL ``counted`` per matched ``label``; unmatched rows form a NULL group."""
    labels = lookup.select(on, F.col(label).alias(label_name))
    return (df.select(on, counted).join(labels, on, "left")
            .groupBy(label_name).agg(F.count(counted).alias(count_name)))


def ranked(df: DataFrame, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` with a 1-based ``position`` in ``order_by`` order, numbered without a single task."""
    return assign_keys(df, position, order_by)


def sketchable(name: str, dtype: str) -> Column:
    """Column ``name`` in a type that sketches of distinct values take."""
    c = F.col(name)
    if dtype in ("bigint", "int"):
        return c
    if dtype in ("smallint", "tinyint"):
        return c.cast("int")
    return F.concat(F.lit("="), c.cast("string"))  # sketches ignore empty strings


def column_cardinality(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every column, in one pass.

    Uses HLL sketches (lg_config_k=14: about 0.8% relative standard error).
    The sketch keeps exact hashes while a column has few values, so small
    counts come out exact.  Columns of other types are sketched as text.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(n, t), lg_config_k)).alias(n)
            for n, t in df.dtypes]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("approx_distinct"))
                      for n in df.columns])
    return wide.select(F.inline(pairs))


def frequent_values(df: DataFrame, column: str, min_share: float, share_name: str = "share") -> DataFrame:
    """Values of ``column`` held by at least ``min_share`` of all rows, with their share.

    Counts are exact: a grouped count with map-side partial aggregation,
    divided by the table's row count.
    """
    total = df.count()
    if total == 0:
        schema = f"`{column}` {dict(df.dtypes)[column]}, `{share_name}` double"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return (counts.where(F.col("__n") >= F.lit(min_share * total))
            .select(column, (F.col("__n") / F.lit(float(total))).alias(share_name)))

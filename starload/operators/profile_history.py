"""Column profiles kept over many loads.

The profile of a load holds a sketch of each column's distinct values.
Sketches merge, so the distinct values over all loads so far follow from the
stored profiles, and the rows of old loads are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.profile import sketchable
from starload.sources.store import TableStore

#: Log2 of the values a sketch keeps: counts below 16,384 are exact, others have a standard error of 0.8%.
LOG_SKETCH_VALUES = 14


def load_profiles(rows: DataFrame, load: Column) -> DataFrame:
    """One row per load and column: its rows, its NULLs and a sketch of its distinct values, all loads in one pass."""
    cells = [F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("null_count"),
                      F.theta_sketch_agg(sketchable(name, kind), LOG_SKETCH_VALUES).alias("sketch")) for name, kind in rows.dtypes]
    return (rows.groupBy(load.alias("load")).agg(F.count(F.lit(1)).alias("row_count"), F.array(*cells).alias("cells"))
            .select("load", "row_count", F.inline("cells")))


def add_profiles(store: TableStore, table: str, rows: DataFrame, load: Column) -> None:
    """Store the profiles of newly arrived loads; a load that arrives again replaces its earlier profile."""
    store.append(table, load_profiles(rows, load))


def profile_history(store: TableStore, table: str) -> DataFrame:
    """Per load and column: rows, NULLs and distinct values up to and with that load, from the stored profiles alone."""
    so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return store.read_latest(table, ["load", "column_name"]).select(
        "load", "column_name", F.sum("row_count").over(so_far).alias("rows_so_far"), F.sum("null_count").over(so_far).alias("nulls_so_far"),
        F.theta_sketch_estimate("sketch").alias("distinct_in_load"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", LOG_SKETCH_VALUES).over(so_far)).alias("distinct_so_far"))

"""Finding references between tables from their values.

Every value is mapped to the set of columns that hold it.  Columns are few, so
there are few different sets; counting values per set gives every overlap at
once, without comparing columns pair by pair.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import shared_dir


def _cells(name: str, table: DataFrame, kind: str) -> DataFrame:
    """Each value of the table's columns of type ``kind``, with a hash of its row."""
    columns = [column for column, dtype in table.dtypes if dtype == kind]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]))
    return (table.select(F.xxhash64(*[F.col(f"`{c}`") for c in table.columns], *[F.col(f"`{c}`").isNull() for c in table.columns]).alias("row"), cells.alias("cell"))
            .select(F.struct(F.lit(name).alias("table_name"), "cell.column_name").alias("held_by"), "cell.value", "row"))


def column_references(tables: Mapping[str, DataFrame], kind: str = "bigint") -> DataFrame:
    """Pairs of a column and a key column that have values in common, over all columns of type ``kind``.

    A key column is never NULL and holds no value in two different rows of its
    table; identical rows count once.  NULL matches nothing.
    """
    cells = None
    for name, table in tables.items():
        if kind in dict(table.dtypes).values():
            part = _cells(name, table, kind)
            cells = part if cells is None else cells.unionByName(part)
    if cells is None:
        raise ValueError(f"no table has a column of type {kind}")
    shared_dir(cells.sparkSession)
    values = (cells.groupBy("held_by", "value").agg((F.min("row") != F.max("row")).alias("repeats")).checkpoint())
    columns = (values.groupBy("held_by").agg(F.count("value").alias("n"), F.max(F.col("repeats") | F.col("value").isNull()).alias("no_key")).checkpoint())

    sets = (values.where(F.col("value").isNotNull()).groupBy("value").agg(F.array_sort(F.collect_set("held_by")).alias("holders"))
            .groupBy("holders").agg(F.count("*").alias("n")))
    pairs = (sets.select("n", "holders", F.explode("holders").alias("left")).select("n", "left", F.explode("holders").alias("right"))
             .where("left != right").groupBy("left", "right").agg(F.sum("n").alias("matched_values")))
    keys = columns.where(~F.col("no_key")).select(F.col("held_by").alias("right"), F.col("n").alias("key_values"))
    found = pairs.join(F.broadcast(keys), "right").join(F.broadcast(columns.select(F.col("held_by").alias("left"), F.col("n").alias("distinct_values"))), "left")
    return found.select("left.table_name", "left.column_name", F.col("right.table_name").alias("key_table"), F.col("right.column_name").alias("key_column"),
                        "distinct_values", "matched_values", "key_values")

"""Source extraction: Parquet tables, JSON and XML files, JDBC databases."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.convert import ntz_literal


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The source table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def extract(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row of ``df``, the listed columns only, in that order.

    Spark prunes the scan to these columns.
    """
    return df.select(*columns)


def extract_since(df: DataFrame, modified_column: str, mark: _dt.datetime) -> DataFrame:
    """Rows changed at or after ``mark`` (identical repeats once).

    The filter on the modification column reaches the Parquet scan, so row
    groups entirely older than the mark are skipped.
    """
    return df.where(F.col(modified_column) >= ntz_literal(mark)).distinct()


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines with a declared schema (no inference pass over the files)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | str) -> DataFrame:
    """XML files, one row per ``row_tag`` element, with a declared schema."""
    return (spark.read.schema(schema).option("rowTag", row_tag).option("mode", "FAILFAST")
            .option("ignoreSurroundingSpaces", False).xml(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table read in parallel slices of a numeric column.

    Without ``partition_column`` the read is a single query in one task,
    which suits only small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               query_timeout_s: int = 120, properties: dict[str, str] | None = None) -> None:
    """Write by column name to a database table in batches, one connection per partition.

    ``mode='overwrite'`` truncates the table instead of dropping it.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("queryTimeout", str(query_timeout_s))
              .option("truncate", "true"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()

"""As-of join: each row meets the last row of its key that was valid at the row's time.

Both sides are merged per key in time order and the last version is carried
forward.  To keep a key with a large share of the rows out of a single task,
the merge runs per key and period (a month, say); what held when a period
began comes from a table with one row per key and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str, columns: Sequence[str],
               or_earliest: bool = False, period: str = "month") -> DataFrame:
    """``left`` with ``columns`` of the ``right`` row that has the same ``on`` and the latest time not after the left row's.

    ``right`` has one row per key and time.  Without such a row the columns
    are NULL, or those of the key's earliest row if ``or_earliest``.  A NULL key
    or time matches nothing.  ``period`` (week, month, quarter or year) should
    be short enough for one task to sort a key's rows of one period.
    """
    versions = right.where(F.col(on).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(on).alias("key"), F.col(right_time).alias("at"), F.struct(*columns).alias("version"))
    rows = left.select(F.col(on).alias("key"), F.col(left_time).alias("at"), F.struct(*left.columns).alias("row"))
    merged = (versions.withColumn("row", F.lit(None).cast(rows.schema["row"].dataType))
              .unionByName(rows.withColumn("version", F.lit(None).cast(versions.schema["version"].dataType)))
              .withColumn("period", F.trunc(F.col("at").cast("date"), period)))

    in_period = Window.partitionBy("key", "period").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = merged.withColumn("found", F.last("version", ignorenulls=True).over(in_period)).where(F.col("row").isNotNull())

    known = F.when(F.col("version").isNotNull(), F.col("at"))
    periods = merged.groupBy("key", "period").agg(F.max_by("version", known).alias("latest"), F.min_by("version", known).alias("first"))
    by_period = Window.partitionBy("key").orderBy("period")
    carried = periods.select(
        F.col("key").alias("of_key"), F.col("period").alias("of_period"),
        F.last("latest", ignorenulls=True).over(by_period.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", ignorenulls=True).over(by_period.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("earliest"))
    joined = within.join(carried, (F.col("key") == F.col("of_key")) & (F.col("period") == F.col("of_period")), "left")
    choices = [F.col("found"), F.col("before"), *([F.col("earliest")] if or_earliest else [])]
    matched = F.when(F.col("key").isNotNull() & F.col("at").isNotNull(), F.coalesce(*choices))
    return joined.select("row", matched.alias("version")).select("row.*", "version.*")

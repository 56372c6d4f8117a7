"""Surrogate keys.

``assign_keys`` numbers rows densely in a sort order without ever moving all
rows into one task: the rows are range-partitioned and sorted, checkpointed
so both passes see the same partitions, counted per partition, and then
numbered with per-partition offsets.  ``append_ids`` gives cheaper keys that
are distinct but not dense, for append-only logs and facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import shared_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def max_key(df: DataFrame, key: str) -> int:
    """The largest value of ``key``, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(rows: DataFrame, key: str, order_by: Sequence[Column | str], start_after: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``start_after`` + 1, 2, ... to ``rows`` in ``order_by`` order.

    Ties in ``order_by`` get distinct keys in no fixed order.  ``partitions=1``
    is for inputs known to be tiny: they are numbered in a single task.
    """
    ordering = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if partitions == 1:
        # The caller knows the rows are few (a handful of labels): one ordered
        # pass numbers them without a checkpoint or a counting job.
        number = F.row_number().over(Window.orderBy(*ordering))
        return rows.withColumn(key, F.lit(start_after).cast("bigint") + number)
    shared_dir(rows.sparkSession)
    if partitions is None:
        ranged = rows.repartitionByRange(*ordering)
    else:
        ranged = rows.repartitionByRange(partitions, *ordering)
    staged = ranged.sortWithinPartitions(*ordering).checkpoint(eager=True)
    counts = dict(staged.groupBy(F.spark_partition_id().alias("p")).count().collect())
    if not counts:  # no rows: nothing to number
        return staged.withColumn(key, F.lit(None).cast("bigint"))
    offsets, total = [], 0
    for index in range(max(counts) + 1):
        offsets.append(total)
        total += counts.get(index, 0)
    pid = F.spark_partition_id()
    rank = F.monotonically_increasing_id() - pid.cast("bigint") * F.lit(_PARTITION_SHIFT)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    return staged.withColumn(key, F.lit(start_after).cast("bigint") + offset + rank + 1)


def append_ids(rows: DataFrame, key: str, start_after: int = 0) -> DataFrame:
    """Add distinct positive ``key`` values above ``start_after`` in one pass.

    Keys are unique within the write because each partition draws from its
    own range; they are not dense and their order is not meaningful.
    """
    return rows.withColumn(key, F.lit(start_after + 1).cast("bigint") + F.monotonically_increasing_id())

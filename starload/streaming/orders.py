"""Order headers and order lines joined while both arrive as streams.

Either side of an order may come first, by any number of batches.  Headers and
lines are kept as streaming state until their partners come and after that, so
that a later line still finds its header; the keys seen so far keep repeated
rows out.  No watermark limits the wait, so the state grows with the orders: it
lives in RocksDB on the executors' disks and is checkpointed with the stream's
progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.streaming.staging import arriving_files, prefer_rocksdb_state

HEADER_COLUMNS = ("sales_order_id", "customer_id", "online_order_flag", "order_date")
LINE_COLUMNS = ("sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "unit_price", "line_total")


def order_join_stream(spark: SparkSession, headers: tuple[str, StructType], lines: tuple[str, StructType], sink: str, checkpoint: str,
                      files_per_batch: int | None = 1, once: bool = True) -> StreamingQuery:
    """Start a stream that writes each order line with its header's columns to ``sink`` as soon as both are there.

    ``headers`` and ``lines`` are the files of either side and their schema.
    A restart from ``checkpoint`` neither loses nor repeats rows.
    """
    def arriving(side: tuple[str, StructType], columns: Sequence[str], key: list[str]) -> DataFrame:
        files, schema = side
        return arriving_files(spark, files, schema, files_per_batch).select(*columns).dropDuplicates(key)

    prefer_rocksdb_state(spark)
    joined = (arriving(headers, HEADER_COLUMNS, ["sales_order_id"])
              .join(arriving(lines, LINE_COLUMNS, ["sales_order_id", "sales_order_detail_id"]), "sales_order_id"))
    writer = (joined.select(*HEADER_COLUMNS[:1], LINE_COLUMNS[1], *HEADER_COLUMNS[1:], *LINE_COLUMNS[2:])
              .writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(sink)

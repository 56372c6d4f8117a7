"""Streaming fact load: order lines inserted into the sales fact batch by batch.

The static order headers are keyed against the published dimensions once,
before the stream starts; each micro-batch of lines joins that table and is
inserted with the same insert-only step as the batch load.  The anti-join on
line keys drops lines that the fact already holds, whether they are repeated
across batches, replayed after a restart or loaded by another stream.

Headers are static: lines whose order header arrives after the stream was
started are not loaded by it.  Load them with a new stream or a batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.plans.sales import warehouse
from starload.plans.sales.source import SalesSource
from starload.sources.store import TableStore
from starload.streaming.staging import arriving_files


KEYED_HEADERS = "fact_stream_headers"


def insert_batch(src: SalesSource, store: TableStore, batch: DataFrame) -> int:
    """Insert the lines of one micro-batch that the fact lacks; returns the rows added (0 for a replayed batch)."""
    candidates = warehouse.fact_candidates(src, store, lines=batch, keyed=store.read(KEYED_HEADERS))
    return warehouse.insert_new_lines(store, candidates, batch)


def prepare(src: SalesSource, store: TableStore) -> None:
    """Key the static order headers once against the published dimensions."""
    missing = [d for d in warehouse.DIMENSIONS if not store.exists(d)]
    if missing:
        raise RuntimeError(f"load the dimensions before streaming the fact; missing {missing}")
    store.replace(KEYED_HEADERS, warehouse.keyed_headers(src, store))


def fact_stream(src: SalesSource, store: TableStore, files: str, schema: StructType, checkpoint: str,
                files_per_batch: int | None = 1, once: bool = True) -> StreamingQuery:
    """Start a stream of order-line files into the fact; the dimensions must be published."""
    prepare(src, store)
    stream = arriving_files(src.spark, files, schema, files_per_batch)
    writer = (stream.writeStream.foreachBatch(lambda batch, _: insert_batch(src, store, batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()

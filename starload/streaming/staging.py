"""Streaming staging: feed files cleaned cell by cell and appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.sources.csv import clean_cells

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# Waiting files are taken together up to this size.  Every batch commits the state of each partition,
# however few rows it brings, so one batch per file would cost more than the rows themselves.
BATCH_BYTES = 1 << 30


def arriving_files(spark: SparkSession, files: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """A stream of Parquet files, so many in a batch, or with None as many as come to ``BATCH_BYTES``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(files)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled) unless a provider was chosen.

    The default provider holds every key in executor memory, which does not
    survive a key set as large as all order ids.  A batch then checkpoints
    what it changed in the state instead of whole snapshots.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_CONF, "true")


def stage_feed_stream(spark: SparkSession, files: str, schema: StructType, sink: str, checkpoint: str,
                      files_per_batch: int | None = 1, once: bool = True) -> StreamingQuery:
    """Start a stream that cleans every cell of arriving feed files and appends them.

    The Parquet file sink records committed batches in its own log, so a
    restart from ``checkpoint`` appends each input line exactly once.
    ``once`` processes what is available and stops.
    """
    stream = arriving_files(spark, files, schema, files_per_batch)
    writer = (clean_cells(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def dedupe_stream(spark: SparkSession, files: str, schema: StructType, key: str, columns: list[str],
                  sink: str, checkpoint: str, files_per_batch: int | None = 1, once: bool = True) -> StreamingQuery:
    """Start a stream that passes on rows whose ``key`` has not been seen before.

    The keys seen so far are streaming state, checkpointed with the query.
    """
    prefer_rocksdb_state(spark)
    stream = arriving_files(spark, files, schema, files_per_batch)
    deduped = stream.select(*columns).dropDuplicates([key])
    writer = (deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(sink)

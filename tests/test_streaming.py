"""Streaming staging and de-duplication: several arrival files, restarts add nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starload.jobs import lookups, streams
from starload.jobs.common import STORE_CONF, source
from starload.jobs.streams import ORDER_COLUMNS, files_of
from starload.sources.csv import clean_cells
from starload.streaming.orders import order_join_stream
from starload.streaming.staging import dedupe_stream, stage_feed_stream
from tests.conftest import data_dir, rows_of, sql_rows


def split_into_files(spark, folder, table, parts, target):
    df = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("__part", F.monotonically_increasing_id() % parts)
    for i in range(parts):
        name = f"{table}.parquet" if i == 0 else f"{table}-{i}.parquet"
        df.where(F.col("__part") == i).drop("__part").write.parquet(os.path.join(target, name))
    return spark.read.parquet(f"{folder}/{table}.parquet")


def test_feed_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    folder = data_dir("odd")
    landing = str(tmp_path / "landing")
    feed = split_into_files(spark, folder, "customer_feed", 3, landing)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    stage_feed_stream(spark, files_of(landing, "customer_feed"), feed.schema, sink, checkpoint).awaitTermination()
    stage_feed_stream(spark, files_of(landing, "customer_feed"), feed.schema, sink, checkpoint).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()), key=repr)
    assert got == sorted(map(tuple, clean_cells(feed).collect()), key=repr)


def test_dedupe_stream_passes_each_order_once(spark, tmp_path):
    folder = data_dir("odd")
    landing = str(tmp_path / "landing")
    header = split_into_files(spark, folder, "sales_order_header", 4, landing)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    dedupe_stream(spark, files_of(landing, "sales_order_header"), header.schema, "sales_order_id", ORDER_COLUMNS,
                  sink, checkpoint).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == header.select("sales_order_id").distinct().count()
    assert got.count() == got.select("sales_order_id").distinct().count()


def test_feed_stream_stopped_after_its_first_batch(spark, tmp_path):
    import time

    folder = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    feed = split_into_files(spark, folder, "customer_feed", 3, landing)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    query = stage_feed_stream(spark, files_of(landing, "customer_feed"), feed.schema, sink, checkpoint, once=False)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    first = spark.read.parquet(sink).count()
    assert 0 < first < feed.count()
    stage_feed_stream(spark, files_of(landing, "customer_feed"), feed.schema, sink, checkpoint).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()), key=repr)
    assert got == sorted(map(tuple, clean_cells(feed).collect()), key=repr)


def test_dedupe_stream_keeps_seen_ids_across_a_restart(spark, tmp_path):
    import time

    folder = data_dir("odd")
    landing = str(tmp_path / "landing")
    header = split_into_files(spark, folder, "sales_order_header", 3, landing)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    files = files_of(landing, "sales_order_header")
    query = dedupe_stream(spark, files, header.schema, "sales_order_id", ORDER_COLUMNS, sink, checkpoint, once=False)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    dedupe_stream(spark, files, header.schema, "sales_order_id", ORDER_COLUMNS, sink, checkpoint).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("sales_order_id").distinct().count()
    assert got.count() == header.select("sales_order_id").distinct().count()


def test_order_join_finds_partners_across_batches_and_restarts(spark, tmp_path, duck_views):
    """All lines come before the first header, some headers only after a restart, and one file of each comes twice."""
    folder = data_dir("sf0.001")
    src = source(spark, folder)
    sides = {}
    for table in ("sales_order_header", "sales_order_detail"):
        split_into_files(spark, folder, table, 3, str(tmp_path / table))
        sides[table] = sorted((tmp_path / table).glob("*.parquet"))
    late = tmp_path / "late"
    late.mkdir()
    for file in sides["sales_order_header"][1:]:
        file.rename(late / file.name)

    def run():
        query = order_join_stream(spark, (f"{tmp_path}/sales_order_header/*.parquet", src.header.schema),
                                  (f"{tmp_path}/sales_order_detail/*.parquet", src.detail.schema), f"{tmp_path}/out", f"{tmp_path}/progress")
        query.awaitTermination()
        return rows_of(spark.read.parquet(f"{tmp_path}/out"))

    expected = sql_rows(duck_views(folder), lookups.ORDER_LINES_SQL)
    first = run()
    assert 0 < len(first) < len(expected)
    for file in late.iterdir():
        shutil.copytree(file, tmp_path / "sales_order_header" / file.name)
    shutil.copytree(sides["sales_order_header"][0], tmp_path / "sales_order_header" / "again.parquet")
    shutil.copytree(sides["sales_order_detail"][0], tmp_path / "sales_order_detail" / "again.parquet")
    assert run() == expected


@pytest.mark.parametrize(("job", "table", "progress"), [
    (streams.stream_csv_staging, "customer_feed", "csv"),
    (streams.stream_order_dedupe, "sales_order_header", "dedupe"),
    (streams.stream_order_join, "sales_order_detail", "orders"),
    (streams.stream_fact_sales, "sales_order_detail", "fact"),
])
def test_small_files_that_wait_share_a_batch(spark, tmp_path, job, table, progress):
    folder, copy = data_dir("sf0.001"), tmp_path / "source"
    copy.mkdir()
    for name in os.listdir(folder):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(folder, name), copy / name)
    spark.read.parquet(f"{folder}/{table}.parquet").repartition(5).write.parquet(f"{copy}/{table}.parquet")
    spark.conf.set(STORE_CONF, str(tmp_path / "store"))
    try:
        assert not job(spark, str(copy)).isEmpty()
    finally:
        spark.conf.unset(STORE_CONF)
    commits = [f for f in os.listdir(tmp_path / "store" / "_checkpoints" / progress / "commits") if f.isdigit()]
    assert commits == ["0"]

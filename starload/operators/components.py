"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import shared_dir

LINKS_PER_TASK = 500_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a task's links, linked with the smallest one that these links reach (which may be itself)."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    ends = pa.chunked_array([batch.column(i) for i in (0, 1) for batch in batches]).combine_chunks().dictionary_encode()
    nodes = ends.dictionary.take(pc.array_sort_indices(ends.dictionary))
    rank = pc.index_in(ends.dictionary, nodes).to_numpy()[ends.indices.to_numpy()]
    a, b = np.split(rank, 2)
    least = np.arange(len(nodes))
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
        a, b = a[a != b], b[a != b]
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(least))], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) for each node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable.  Every task first connects
    its own share of the links, which settles links that fit in one task.
    With more of them, each round points every
    node and its neighbours at the smallest of them (first the larger
    neighbours, then the smaller ones), which turns every component into a
    star in a logarithmic number of rounds.  The minima are aggregated
    before rows move and joined back, so that no node's neighbours are ever
    gathered in one place.  Links are checkpointed after each round.
    """
    shared_dir(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    tasks = 1 + links.count() // LINKS_PER_TASK
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in links.schema)
    links = links.coalesce(tasks).mapInArrow(_stars, kinds).checkpoint()
    if tasks == 1:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    before = None
    while True:
        # The links are checkpointed, so counting them is cheap; few links need few tasks.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, links = now, links.coalesce(1 + now[0] // LINKS_PER_TASK)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = (both.join(least, "a").where(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a")
        links = (near.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())

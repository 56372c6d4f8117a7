"""Near-duplicate join: documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

1. Every text becomes a set of hashed five-word shingles; equal sets count
   as one node from here on, however many documents hold them.
2. Candidates meet in cells: a cell is three of a set's minima under random
   hash functions, and each set has 38 cells.  A pair at the threshold shares
   no cell with a probability of 1e-9, a more similar pair with less.
3. Within a cell, a signature tree finds the similar pairs, compared exactly.
   A cell of any size is dealt out in blocks of bounded size.  First each set
   is compared in its most crowded cell, then clusters in large cells through
   one set each; at last every cell that still holds unconnected sets is
   compared in full, block against block.  In these later steps the sets'
   bitmaps go first, and tokens follow only where a bitmap leaves a pair open.
4. Components of the links give each document the smallest id it reaches.

Defined results: a NULL or wordless text has an empty set and links with
nothing; a text with fewer than five words is one shingle; rows with equal
texts are always linked; rows with a NULL id take part but never name a
component; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.signature_tree import outline, possible_pairs, similar_links
from starload.llm.words import hash_words, mix, shingle_sets, text_slices, unused_name, word_count
from starload.operators.components import connected_components
from starload.operators.joins import bounded_broadcast
from starload.session import shared_dir

SHINGLE_WORDS, PERCENT = 5, 75
CELL_ROWS, CELLS = 3, 38
#: Sets of one cell that are compared by one task at a time.
BLOCK = 1024
#: Ids of documents with candidates are sent to every executor up to this number, so that texts need not move.
BROADCAST_IDS = 1_000_000
#: Bytes of rows that a Python worker gets at once: texts and token sets are long, and both sides hold a batch whole.
BATCH_BYTES = 4 << 20
#: Bytes of text whose words are hashed at once: several 64-bit numbers for each are held meanwhile.
SLICE_BYTES = 1 << 18
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PAIRS = 1 << 16
_MULTIPLIERS = mix(np.arange(1, CELL_ROWS * CELLS + 1, dtype=np.uint64)) | np.uint64(1)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand rows to Python in batches of ``BATCH_BYTES``, unless the session sets a limit itself."""
    given = spark.conf.get(_BATCH_CONF, None)
    if given is None:
        spark.conf.set(_BATCH_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(_BATCH_CONF)


def _sets_of(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    texts = batch.column(1)
    for first, last in text_slices(texts, SLICE_BYTES):
        yield first, shingle_sets(hash_words(texts.slice(first, last - first)), SHINGLE_WORDS)


def _node(tokens: np.ndarray) -> bytes | None:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None


def _cells(sets: list[np.ndarray]) -> list[np.ndarray | None]:
    """Per set its cells, as hashes of the minima; None for an empty set."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return [None] * len(sets)
    tokens = np.concatenate(filled)
    first = np.concatenate(([0], np.cumsum([len(s) for s in filled])[:-1]))
    cells = np.zeros((len(filled), CELLS), dtype=np.uint64) + mix(np.arange(CELLS, dtype=np.uint64))
    for i, multiplier in enumerate(_MULTIPLIERS):
        cells[:, i // CELL_ROWS] = mix(cells[:, i // CELL_ROWS] ^ np.minimum.reduceat(tokens * multiplier, first))
    rows = iter(cells.view(np.int64))
    return [next(rows) if len(s) else None for s in sets]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _sets_of(batch):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), batch.column(2).slice(first, len(sets)),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) for s in sets], pa.binary()),
                 pa.array(_cells(sets), pa.list_(pa.int64()))],
                names=["id", "row_key", "n_shingles", "node", "cells"])


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets in _sets_of(batch):
            filled = [s for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in filled], pa.binary()),
                                              pa.array([s.tobytes() for s in filled], pa.binary()),
                                              pa.array([len(s) for s in filled], pa.int64()),
                                              pa.array([outline(s) for s in filled], pa.binary()),
                                              pa.array([c.astype(np.int32).tobytes() for c in _cells(filled)], pa.binary())],
                                             names=["node", "tokens", "n", "outline", "marks"])


def _possible_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tile that may have a similar set of another cluster there, judged by outlines.

    Two sets that share several cells stay in the first of them only, found
    from their ``marks``, unless the tile names no ``cell``; two sets of one
    block stay only where that block meets itself.
    """
    current, rows = None, {}

    def possible() -> pa.RecordBatch:
        nodes = list(rows)
        cluster, cell, block, n, outlines, marks = zip(*rows.values(), strict=True)
        a, b = possible_pairs(outlines, np.array(n), np.unique(cluster, return_inverse=True)[1], PERCENT)
        blocks = np.array(block)
        keep = (blocks[a] != blocks[b]) | (blocks.min() == blocks.max())
        a, b = a[keep], b[keep]
        if cell[0] is not None and len(a):
            cells, here = np.frombuffer(b"".join(marks), dtype=np.int32).reshape(-1, CELLS), np.int64(cell[0]).astype(np.int32)
            first = np.concatenate([np.argmax(cells[a[i:i + _PAIRS]] == cells[b[i:i + _PAIRS]], axis=1) for i in range(0, len(a), _PAIRS)])
            keep = cells[a, first] == here
            a, b = a[keep], b[keep]
        left = np.unique(np.concatenate((a, b))).tolist()
        return pa.RecordBatch.from_arrays([pa.array([current] * len(left), pa.int64()), pa.array([nodes[i] for i in left], pa.binary()),
                                           pa.array([cluster[i] for i in left], pa.binary())], names=["tile", "node", "cluster"])

    for batch in batches:
        for tile, node, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if tile != current:
                if len(rows) > 1:
                    yield possible()
                current, rows = tile, {}
            rows[node] = row
    if len(rows) > 1:
        yield possible()


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each tile; the rows (tile, node, cluster, tokens) arrive sorted by tile."""
    current, rows = None, {}

    def links() -> pa.RecordBatch:
        nodes = sorted(rows)
        clusters = np.unique([rows[n][0] for n in nodes], return_inverse=True)[1]
        found = similar_links([np.frombuffer(rows[n][1], dtype=np.uint64) for n in nodes], clusters, PERCENT)
        return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], pa.binary()),
                                           pa.array([nodes[j] for _, j in found], pa.binary())], names=["a", "b"])

    for batch in batches:
        for tile, node, cluster, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if tile != current:
                if len(rows) > 1:
                    yield links()
                current, rows = tile, {}
            rows[node] = (cluster, tokens)
    if len(rows) > 1:
        yield links()


def _links(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the sets of each tile; ``tiles`` has node, cluster and tile."""
    rows = (tiles.join(sets, "node").select("tile", "node", "cluster", "tokens")
            .repartition("tile").sortWithinPartitions("tile"))
    return rows.mapInArrow(_compare_tiles, "a binary, b binary").checkpoint()


def _narrowed(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """``tiles`` (node, cluster, cell, block and tile) without the sets that outlines rule out, before any tokens move."""
    rows = (tiles.join(sets.select("node", "n", "outline", "marks"), "node")
            .select("tile", "node", "cluster", "cell", "block", "n", "outline", "marks")
            .repartition("tile").sortWithinPartitions("tile"))
    return rows.mapInArrow(_possible_in_tiles, "tile bigint, node binary, cluster binary").checkpoint()


def _blocks(size: F.Column) -> F.Column:
    return F.ceil(size / F.lit(BLOCK)).cast("int")


def _part(blocks: F.Column, seed: int = 0) -> F.Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.greatest(blocks, F.lit(1))).cast("int")


def _clustered(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Node, cluster (the node itself if ``clusters`` has none), size and cell for each cell of ``members``."""
    return (members.join(clusters, "node", "left")
            .select("node", F.coalesce("cluster", "node").alias("cluster"), F.inline("cells")))


def _mixed(clustered: DataFrame) -> DataFrame:
    """The rows of cells that hold several clusters, with the largest of these as ``main``."""
    groups = clustered.groupBy("cell", "cluster").agg(F.count("*").alias("n"))
    mixed = (groups.groupBy("cell").agg(F.max(F.struct("n", "cluster")).alias("main"), F.count("*").alias("clusters"))
             .where("clusters > 1").drop("clusters"))
    return clustered.join(mixed, "cell").checkpoint()


def _representatives(clustered: DataFrame) -> DataFrame:
    """One node of each cluster of a cell, for cells that hold several ``clusters``."""
    groups = clustered.groupBy("cell", "cluster").agg(F.min("node").alias("node"))
    several = groups.groupBy("cell").agg(F.count("*").alias("clusters")).where("clusters > 1")
    return groups.join(several, "cell").checkpoint()


def _through_representatives(representatives: DataFrame, seed: int) -> DataFrame:
    """Tiles that compare the representatives of each cell, dealt out anew for each ``seed``."""
    return representatives.select("node", "cluster", F.lit(None).cast("bigint").alias("cell"), F.lit(0).alias("block"),
                                  F.xxhash64("cell", _part(_blocks(F.col("clusters")), seed)).alias("tile"))


def _merged(members: DataFrame, links: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and clusters after comparing clusters in the cells too large for one task through one node each.

    ``links`` are stars around the smallest node of each cluster.  A round
    handles one row for each cluster of a cell, however many nodes that has,
    and leaves out the cells that hold a single cluster by then.
    """
    clusters = links.select(F.col("a").alias("node"), F.col("b").alias("cluster"))
    large = members.select("node", F.filter("cells", lambda c: c["size"] > BLOCK).alias("cells")).where(F.size("cells") > 0)
    left, seed = _representatives(_clustered(large, clusters)), 1
    while crowd := left.agg(F.max("clusters")).first()[0]:
        more = _links(_narrowed(_through_representatives(left, seed), sets), sets)
        if more.isEmpty():
            break
        links, seed = links.unionByName(more), seed + 1
        clusters = connected_components(links).withColumnRenamed("component", "cluster")
        if crowd <= BLOCK:  # all representatives of each cell have met
            break
        now = clusters.select(F.col("node").alias("cluster"), F.col("cluster").alias("now"))
        left = _representatives(left.join(now, "cluster", "left").select("cell", "node", F.coalesce("now", "cluster").alias("cluster")))
    return links, clusters


def _in_full(mixed: DataFrame) -> DataFrame:
    """Tiles in which every two nodes of a cell meet, unless both belong to the cell's largest cluster."""
    in_main, others = F.col("cluster") == F.col("main.cluster"), _blocks(F.col("size") - F.col("main.n"))
    blocks = others + _blocks(F.col("main.n"))
    small = F.col("size") <= BLOCK
    block = F.when(small, 0).when(in_main, others + _part(_blocks(F.col("main.n")))).otherwise(_part(others))
    last = F.when(small, 0).when(in_main, others - 1).otherwise(blocks - 1)
    return (mixed.select("cell", "node", "cluster", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .select("node", "cluster", "cell", "block",
                    F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("tile")))


def _members(nodes: DataFrame) -> DataFrame:
    """Node, id and ``cells`` (size and cell), for cells that several nodes of similar size share.

    Sets can only reach the similarity if the smaller has ``PERCENT`` per cent
    of the larger one's size.  Sizes are put in classes, three to that
    ratio, and a node without another one within three classes is left out.
    There are at most a few hundred classes, so a cell's counts by class fit in a row.
    """
    step = math.log(100 / PERCENT) / 3 * 1.0001
    cells = nodes.select("node", "id", F.floor(F.log("n") / step).cast("int").alias("class"), F.explode("cells").alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    members = cells.join(shared, "cell").checkpoint()
    near = (members.groupBy("cell", "class").agg(F.count("*").alias("n"))
            .groupBy("cell").agg(F.collect_list(F.struct("class", "n")).alias("all"))
            .withColumn("near", F.expr("filter(all, x -> exists(all, y -> abs(x.class - y.class) <= 3 and (x.class != y.class or x.n > 1)))"))
            .where(F.size("near") > 0)
            .select("cell", F.col("near.class").alias("classes"), F.expr("aggregate(near, 0L, (sum, x) -> sum + x.n)").alias("size")))
    return (members.join(near, "cell").where(F.array_contains("classes", F.col("class")))
            .groupBy("node", "id").agg(F.collect_list(F.struct("size", "cell")).alias("cells")).checkpoint())


def _row_key(id_col: str, text_col: str) -> F.Column:
    """A hash that tells rows apart by id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: id, row_key, n_shingles, component (NULL for an empty set) and component_id."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = (texts.withColumn("row_key", _row_key("id", "text"))
                .mapInArrow(_sketch, f"id {id_type}, row_key bigint, n_shingles bigint, node binary, cells array<bigint>").checkpoint())

    filled = sketches.where(F.col("node").isNotNull())
    nodes = filled.groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("cells").alias("cells"))
    members = _members(nodes)
    wanted = bounded_broadcast(members.select("id").distinct(), BROADCAST_IDS)
    sets = (texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]), "left_semi")
            .mapInArrow(_token_sets, "node binary, tokens binary, n bigint, outline binary, marks binary").checkpoint())

    crowded = members.select("node", F.array_max("cells").alias("c"))
    links = _links(crowded.select("node", F.col("node").alias("cluster"),
                                  F.xxhash64("c.cell", _part(_blocks(F.col("c.size")))).alias("tile")), sets)
    # Each set was in one tile, so these links are clusters already: stars around their smallest node.
    links, clusters = _merged(members, links, sets)
    links = links.unionByName(_links(_narrowed(_in_full(_mixed(_clustered(members, clusters))), sets), sets))

    least = (nodes.select("node", "id").join(connected_components(links), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    named = least.groupBy("component").agg(F.min("id").alias("component_id"))
    result = (sketches.select("id", "row_key", "n_shingles", "node")
              .join(least.join(named, "component").select("node", "component", "component_id"), "node", "left"))
    return result.select("id", "row_key", "n_shingles", "component", F.coalesce("component_id", "id").alias("component_id"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    with _small_batches(docs.sparkSession):
        rows = _grouped(docs, id_col, text_col)
    return rows.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Columns are unchanged.  Different texts under one id are different
    documents.  A row with a NULL id stays only if no row of its group has an
    id.  Texts without words form no group: rows that repeat both id and text
    count as one document, and all rows with a NULL id stay.
    """
    key, leader = unused_name(docs, "key"), unused_name(docs, "leader")
    with _small_batches(docs.sparkSession):
        rows = _grouped(docs, id_col, text_col)
    # Rows without a component lead themselves; among the others NULL ids come last.
    group = F.coalesce("component", F.col("row_key").cast("string").cast("binary"))
    leaders = (rows.where(F.col("component").isNotNull() | F.col("id").isNotNull()).groupBy(group.alias("group"))
               .agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("least")).select(F.col("least.row_key").alias(leader)))
    keyed = docs.withColumn(key, _row_key(id_col, text_col))
    kept = keyed.join(leaders, F.col(key) == F.col(leader), "left_semi").dropDuplicates([key]).drop(key)
    return kept.unionByName(docs.where(F.col(id_col).isNull() & (word_count(F.col(text_col)) == 0)))

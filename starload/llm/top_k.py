"""Exact top-k search by tiled matrix products.

Vectors are packed into blocks of bounded size.  Each query block meets each
block of candidates in one tile, whose scores are one matrix product; the
tile keeps the k best candidates of each query, and the short lists are
merged in steps of bounded fan-in.

Components x count as the integers floor(scale * x) and scores are integer
inner products, so results do not depend on the order of additions.  Defined
results: vectors that are NULL, empty or hold NULL or non-finite components
take no part; vectors of different lengths are not compared; a row is never
compared with rows of its own id; equal scores go to the smaller id.  Rows
with a NULL id take no part.  Rows that share an id are one query and one
neighbour, with the best score that any of their vectors reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import shared_dir

SCALE = 256
#: Vectors in a block; a tile holds at most this number squared of scores.
BLOCK_VECTORS = 2048
#: Partial lists of a query that one merging step brings together.
FAN_IN = 32
#: Shards that a query block meets in one step of the join; their list, 12 bytes each, is broadcast while it is one step.
SHARDS_AT_ONCE = 100_000
_EXACT_DOUBLE, _EXACT_LONG = 2.0 ** 53, 2.0 ** 63


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (id, vector) into rows (length, ids, values) of at most BLOCK_VECTORS vectors."""
    waiting: dict[int, tuple[list, list]] = {}

    def block(length: int, ids: list, vectors: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([length], pa.int32()), pa.array([np.array(ids, dtype=np.int64).tobytes()], pa.binary()),
             pa.array([np.array(vectors, dtype=np.float64).tobytes()], pa.binary())], names=["length", "ids", "vectors"])

    for batch in batches:
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False), strict=True):
            scaled = np.floor(np.asarray(vector, dtype=np.float64) * SCALE)
            ids, vectors = waiting.setdefault(len(scaled), ([], []))
            ids.append(key)
            vectors.append(scaled)
            if len(ids) == BLOCK_VECTORS:
                yield block(len(scaled), *waiting.pop(len(scaled)))
    for length, (ids, vectors) in waiting.items():
        yield block(length, ids, vectors)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: as doubles where every sum stays exact, otherwise as Python integers within a long."""
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest < _EXACT_DOUBLE:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    scores = whole(queries) @ whole(vectors).T
    return np.clip(scores, -int(_EXACT_LONG), int(_EXACT_LONG) - 1).astype(np.int64)


def _best_of_each_id(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids``, and for each the largest of its rows of ``scores``."""
    distinct, counts = np.unique(ids, return_counts=True)
    if len(distinct) == len(ids):
        return ids, scores
    return distinct, np.maximum.reduceat(scores[np.argsort(ids, kind="stable")], np.cumsum(counts) - counts)


def _tile_search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)[order]
                scores = _inner_products(np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1), vectors)
                query_ids, scores = _best_of_each_id(query_ids, scores)
                ids, by_id = _best_of_each_id(ids, scores.T)
                scores = by_id.T
                found: list[tuple[np.ndarray, ...]] = []
                for query, line in zip(query_ids, scores, strict=True):
                    allowed = np.flatnonzero(ids != query)
                    line = line[allowed]
                    if len(line) > k:  # all that reach the k-th best score, so that ties are cut by id
                        reach = np.partition(line, len(line) - k)[len(line) - k]
                        allowed, line = allowed[line >= reach], line[line >= reach]
                    best = np.argsort(-line.astype(object) if len(line) and line.min() == -2 ** 63 else -line, kind="stable")[:k]
                    found.append((np.full(len(best), query), ids[allowed[best]], line[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)],
                                                 names=["query_id", "vec_id", "score"])
    return search


def _best(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("vec_id"))
    # Dealt by the keys first, so that dropping repeated neighbours and ranking share one shuffle.
    lists = lists.repartition(*keys).groupBy(*keys, "vec_id").agg(F.max("score").alias("score"))
    return lists.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each row that satisfies ``is_query``: query_id, rank, vec_id, score."""
    shared_dir(vectors.sparkSession)
    limit = float(np.finfo(np.float64).max) / SCALE
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) <= F.lit(limit), F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    row = [F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    schema = "length int, ids binary, vectors binary"
    blocks = usable.select(*row).mapInArrow(_blocks, schema).withColumn("shard", F.monotonically_increasing_id()).checkpoint()
    # Queries are gathered before they are packed, so that their blocks are full.
    count = usable.where(is_query).count()
    queries = (usable.where(is_query).select(*row).repartition(max(1, -(-count // BLOCK_VECTORS)), "id").mapInArrow(_blocks, schema)
               .select("length", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))
    parts = blocks.count()
    steps = 1 + parts // SHARDS_AT_ONCE
    shards = blocks.select("length", "shard", F.pmod(F.xxhash64("shard"), F.lit(steps)).alias("step"))
    queries = queries.withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(steps - 1).cast("bigint"))))
    tiles = (queries.join(F.broadcast(shards) if steps == 1 else shards, ["length", "step"])
             .join(blocks.drop("length"), "shard").repartition("shard", F.xxhash64("query_ids")))
    lists = (tiles.select("query_ids", "query_vectors", "ids", "vectors")
             .mapInArrow(_tile_search(k), "query_id bigint, vec_id bigint, score bigint"))
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        lists = _best(lists.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))), ["query_id", "part"], k).drop("part", "rank")
    return _best(lists, ["query_id"], k).select("query_id", "rank", "vec_id", "score")

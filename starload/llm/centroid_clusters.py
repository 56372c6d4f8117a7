"""Clusters of vectors around centroids (k-means) in exact integers, with an incremental distance matrix.

Vectors lie in blocks beside their inner products with every centroid, which
are never computed anew: a round adds, for each centroid, only the components
that changed, and then takes the nearest centroid by
|x|^2 - 2 x.c + |c|^2.  The first round starts from centroids of zeros, whose
products are zero.  When no centroid changes any more, the rounds end early.

Each round is one pass over the blocks, written to the shared folder, so a
lost executor repeats a part of one round.  The driver sees sums per cluster,
never vectors.

Components x count as the integers floor(scale * x), cut at 2**27 on both
sides so that products stay exact.  Defined results: vectors of another length
and those that are NULL or hold NULL or non-finite components take no part, nor
do rows with a NULL id; ties go to the centroid with the smaller number; rows
that share an id are vectors of their own; fewer vectors than clusters are a
cluster each to start with; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import new_run_dir

SCALE, LARGEST = 256, 1 << 27
CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
BLOCK_VECTORS = 4096
_STATE = "ids binary, vectors binary, products binary"
_EXACT_DOUBLE = 2.0 ** 53


@dataclass(frozen=True)
class Assignment:
    """What one pass found: centroids, and per cluster its vectors' component sums, number and summed distances."""

    centroids: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    inertia: np.ndarray

    def moved(self) -> np.ndarray:
        """The floor of each cluster's mean; an empty cluster keeps its centroid."""
        means = self.sums // np.maximum(self.counts, 1)[:, None]
        return np.where(self.counts[:, None] > 0, means, self.centroids)


def _to_integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` exactly, in doubles where these are exact because they are several times faster."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT_DOUBLE:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _blocks(dimensions: int, clusters: int):
    """Pack rows (id, vector) into blocks whose products with centroids of zeros are zero."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                vectors = _to_integers(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], pa.binary()),
                     pa.array([vectors.astype(np.int32).tobytes()], pa.binary()),
                     pa.array([bytes(8 * part.num_rows * clusters)], pa.binary())], names=["ids", "vectors", "products"])
    return pack


def update_products(products: np.ndarray, vectors: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Products with the centroids ``after``, from those with ``before``: only components that changed are multiplied."""
    products, change = products.copy(), after - before
    for cluster in np.flatnonzero(change.any(axis=1)):
        parts = np.flatnonzero(change[cluster])
        products[:, cluster] += _product(vectors[:, parts], change[cluster, parts][:, None])[:, 0]
    return products


def nearest(products: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the number of its nearest centroid and the squared distance."""
    distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + (centroids * centroids).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _opened(row: dict, clusters: int, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int32).astype(np.int64).reshape(-1, dimensions),
            np.frombuffer(row["products"], np.int64).reshape(-1, clusters))


def _step(before: np.ndarray, after: np.ndarray):
    """Bring the products of each block up to date and add its totals: per cluster component sums, number and distances."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            _, vectors, products = _opened(row, *after.shape)
            products = update_products(products, vectors, before, after)
            cluster, distance = nearest(products, vectors, after)
            totals = np.zeros((len(after), after.shape[1] + 2), dtype=np.int64)
            np.add.at(totals, cluster, np.column_stack((vectors, np.ones_like(distance), distance)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["ids"]], pa.binary()), pa.array([row["vectors"]], pa.binary()), pa.array([products.tobytes()], pa.binary()),
                 pa.array([totals.ravel().tolist()], pa.list_(pa.int64()))], names=["ids", "vectors", "products", "totals"])
    return step


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, vectors, products = _opened(row, *centroids.shape)
            cluster, distance = nearest(products, vectors, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])
    return assign


def _remove(df: DataFrame, folder: str) -> None:
    """Remove a folder that an earlier round of this run wrote."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Assignment]:
    """Rows (id, cluster, distance) for each vector after ``rounds`` rounds, and the last pass with its centroids.

    The centroids start as the vectors whose ids have the smallest hashes.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    usable = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) == dimensions) & finite)
              .select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    start = [row["vector"] for row in usable.orderBy(order, "vector").limit(clusters).collect()]
    after = _to_integers(np.array(start, dtype=np.float64).reshape(len(start), dimensions))
    before, state, path = np.zeros_like(after), usable.mapInArrow(_blocks(dimensions, len(start)), _STATE), None
    for number in range(rounds + 1):
        old, path = path, f"{folder}/{number}"
        state.mapInArrow(_step(before, after), f"{_STATE}, totals array<bigint>").write.parquet(path)
        state = spark.read.parquet(path)
        if old:
            _remove(state, old)
        found = state.select(F.posexplode("totals").alias("at", "total")).groupBy("at").agg(F.sum("total").alias("total")).collect()
        totals = np.zeros(len(after) * (dimensions + 2), dtype=np.int64)
        for row in found:
            totals[row["at"]] = row["total"]
        totals = totals.reshape(len(after), dimensions + 2)
        last = Assignment(after, totals[:, :dimensions], totals[:, dimensions], totals[:, dimensions + 1])
        before, after = after, last.moved()
        if (before == after).all():
            break
    return state.select("ids", "vectors", "products").mapInArrow(_assigned(last.centroids), "id bigint, cluster int, distance bigint"), last


def describe(assigned: DataFrame, last: Assignment) -> DataFrame:
    """``assigned`` with cluster_inertia, inertia and a checksum of the cluster's centroid."""
    rows = [(number, int(own), int(last.inertia.sum()), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
            for number, (own, centroid) in enumerate(zip(last.inertia, last.centroids, strict=True))]
    about = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster")

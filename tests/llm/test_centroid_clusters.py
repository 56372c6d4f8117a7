"""Clusters against a plain version with whole distances."""

from __future__ import annotations

import hashlib
import math
import random

from starload.llm import centroid_clusters, jobs

SCHEMA = "vec_id bigint, embedding array<float>, id int, cluster string"


def plain_clusters(rows: list[tuple], clusters: int = 40, rounds: int = 5) -> set[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found, strict=True) if cluster == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    inertia = [sum(d for d, cluster in found if cluster == n) for n in range(len(centroids))]
    checks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, inertia[n], sum(inertia), checks[n]) for (i, _), (d, n) in zip(kept, found, strict=True)}


def vectors(count: int) -> list[tuple]:
    """Vectors in eighths, so that float and double agree, with many ties."""
    rng = random.Random(count)
    return [(i * 7, [rng.randint(-9, 9) / 8 * (1 + i % 3) for _ in range(64)]) for i in range(count)]


def test_clusters_equal_a_plain_version(spark, folder):
    rows = vectors(300)
    rows += [(5000 + i, rows[i % 4][1]) for i in range(40)]
    rows += [(1, None), (2, []), (3, [1.0] * 63), (4, [None] + [1.0] * 63), (5, [math.nan] * 64), (6, [math.inf] + [0.0] * 63), (None, [1.0] * 64)]
    spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    assert {tuple(r) for r in jobs.vector_clusters(spark, folder).collect()} == plain_clusters(rows)


def test_few_vectors_and_none(spark, folder):
    rows = vectors(5)
    spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    assert {tuple(r) for r in jobs.vector_clusters(spark, folder).collect()} == plain_clusters(rows)
    assigned, last = centroid_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert centroid_clusters.describe(assigned, last).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2 ** 18 * (1 - 2 * (i % 2)) + i)] * 64, 1, "x") for i in range(6)]
    assigned, last = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=2)
    found = assigned.collect()
    assert len({r.cluster for r in found}) == 2 and len({r.cluster for r in found if r.id % 2}) == 1
    assert sum(r.distance for r in found) == last.inertia.sum() > 0

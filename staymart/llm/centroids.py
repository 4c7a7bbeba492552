"""Exact k-means over whole-number vectors that skips most distances.

A vector remembers, for every centroid, its distance and the round it was taken in. All earlier
positions of the centroids are kept, so the bound on a distance is loosened by how far the
centroid is from where it stood in that round: the norm of its total displacement, which is
never more than the sum of its moves. Only centroids whose bound can't rule them out are
measured again, exactly, so every assignment is the one that plain k-means makes.

Each round is one pass that rewrites the vectors with their bounds to the shared folder and
adds up the new centroids on the way; the version before is deleted. What every task holds are
the centroids of all rounds: rounds * k * components numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.storage import Latest
from staymart.llm.vectors import is_finite, scaled

#: What a vector carries from round to round; rows with ``size`` hold sums of a task's clusters instead.
_STATE = "id long, vector array<long>, cluster int, seen array<int>, far array<double>, size long, sums array<long>"
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
#: Bounds are double precision; distances closer than this share of them are measured.
_MARGIN = 1e-9


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    away = vectors - centroid
    return np.einsum("ij,ij->i", away, away)


def nearest(vectors: np.ndarray, cluster: np.ndarray, seen: np.ndarray, far: np.ndarray,
            history: np.ndarray) -> int:
    """Move every vector to its nearest centroid, ties to the smaller number; updates all but ``vectors``.

    ``history`` is (rounds, k, components), the present centroids last. Returns how many distances
    were measured.
    """
    now, rows, numbers = len(history) - 1, np.arange(len(vectors)), np.arange(history.shape[1])
    moved = np.linalg.norm((history - history[now]).astype(float), axis=2)  # by round and centroid
    loose = moved[seen, numbers]
    most = far[rows, cluster] + loose[rows, cluster]
    margin = _MARGIN * (far + loose + most[:, None] + 1)
    doubtful = (far - loose <= most[:, None] + margin).sum(1) > 1  # its own centroid always is
    at = rows[doubtful]
    exact = np.full((len(at), len(numbers)), np.iinfo(np.int64).max)
    own = cluster[at]
    for j in numbers:
        mine = own == j
        exact[mine, j] = _squared(vectors[at[mine]], history[now, j])
    most = np.sqrt(exact[np.arange(len(at)), own].astype(float))
    measure = far[at] - loose[at] <= most[:, None] + margin[at]
    measure[np.arange(len(at)), own] = False
    for j in numbers:
        near = measure[:, j]
        exact[near, j] = _squared(vectors[at[near]], history[now, j])
    measure[np.arange(len(at)), own] = True
    cluster[at] = exact.argmin(1)
    which, j = np.nonzero(measure)
    far[at[which], j] = np.sqrt(exact[which, j].astype(float))
    seen[at[which], j] = now
    return int(measure.sum())


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def _assign(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """One round: new assignments and bounds of all rows, then each task's sums by cluster."""
    known = rows.sparkSession.sparkContext.broadcast(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = known.value
        _, k, width = history.shape
        sums, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, width)
            if width * (2 * max(int(np.abs(vectors).max()), int(np.abs(history).max()))) ** 2 >= 1 << 63:
                raise ValueError("vector components are too large for 64-bit distances")
            cluster = batch.column("cluster").to_numpy().copy()
            seen = batch.column("seen").flatten().to_numpy().reshape(-1, k).copy()
            far = batch.column("far").flatten().to_numpy().reshape(-1, k).copy()
            nearest(vectors, cluster, seen, far, history)
            for j in range(k):
                sums[j] += vectors[cluster == j].sum(0)
            sizes += np.bincount(cluster, minlength=k)
            none = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cluster), _lists(seen), _lists(far),
                 pa.nulls(none, pa.int64()), pa.nulls(none, pa.list_(pa.int64()))], _names())
        filled = np.flatnonzero(sizes)
        if len(filled):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(filled), pa.int64()), pa.nulls(len(filled), pa.list_(pa.int64())),
                 pa.array(filled.astype(np.int32)), pa.nulls(len(filled), pa.list_(pa.int32())),
                 pa.nulls(len(filled), pa.list_(pa.float64())), pa.array(sizes[filled]), _lists(sums[filled])], _names())

    return rows.mapInArrow(assign, _STATE)


def _names() -> list[str]:
    return [part.split()[0] for part in _STATE.split(", ")]


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The clusters' means, rounded down; an empty cluster keeps its centroid."""
    parts = assigned.where("size is not null").select("cluster", "size", F.posexplode("sums").alias("at", "part"))
    whole = parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"),
                                               F.sum("size").alias("size"))
    centroids = centroids.copy()
    for row in whole.collect():  # one row per centroid and component
        centroids[row.cluster, row.at] = int(row.total) // row.size
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", width: int = 64, factor: int = 1024, seed: str = "3") -> DataFrame:
    """Cluster, squared distance to its centroid and inertia of every usable vector.

    Usable vectors have ``width`` components, none NULL or non-finite; components are multiplied
    by ``factor`` and rounded down. The first centroids are the vectors whose ids hash lowest
    together with ``seed``. Repeated rows count as often as they occur; a row without an id takes
    part but never starts a cluster. Fewer vectors than ``clusters`` give as many clusters as there
    are vectors, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(vector_col) & (F.size(vector_col) == width)).select(
        F.col(id_col).cast("long").alias("id"), scaled(vector_col, factor).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.where("id is not null").orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], _RESULT)
    k = len(first)
    history = np.array([[row.vector for row in first]], np.int64)
    rows = usable.select(
        "id", "vector", F.lit(0).alias("cluster"), F.array_repeat(F.lit(0), k).alias("seen"),
        F.array_repeat(F.lit(0.0), k).alias("far"))
    table = Latest(spark, "clusters")
    for _ in range(rounds):
        assigned = table.write(_assign(rows, history))
        rows = assigned.where("size is null").drop("size", "sums")
        centroids = _means(assigned, history[-1])
        if (centroids == history[-1]).all():
            break  # all further rounds would repeat this one
        history = np.concatenate([history, centroids[None]])
    rows = table.write(_assign(rows, history)).where("size is null")
    return _described(rows, history[-1])


def _described(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Distances and inertia of the final assignment."""
    spark = rows.sparkSession
    final = spark.createDataFrame(
        [(j, c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for j, c in enumerate(centroids)], "cluster int, centroid array<long>, centroid_sha256 string")
    away = F.zip_with("vector", "centroid", lambda x, c: (x - c) * (x - c))
    placed = rows.join(F.broadcast(final), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", F.aggregate(away, F.lit(0).cast("long"), lambda s, x: s + x).alias("distance"),
        "centroid_sha256")
    per_cluster = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = spark.createDataFrame([(r.cluster, r.cluster_inertia, sum(p.cluster_inertia for p in per_cluster))
                                     for r in per_cluster], "cluster int, cluster_inertia long, inertia long")
    return placed.join(F.broadcast(inertia), "cluster").select(*[part.split()[0] for part in _RESULT.split(", ")])

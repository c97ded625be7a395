"""Vectors grouped around centroids that are found by the threshold algorithm.

Every dimension keeps the centroids sorted by their value there. From a
vector's own value the lists are walked outward, one centroid a dimension and
step. The values last met in all dimensions bound from below how far any
centroid not met yet can be; once that bound exceeds the best distance, the
search for that vector ends. Distances are exact whole numbers, so results do
not depend on how Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import read, staged

COMPONENTS = 64
# Components are multiplied by this and rounded down.
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
# Components below this size keep squared distances of 64 of them within a long.
LARGEST = 1 << 27


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it for each point; ties go to the smaller number."""
    count, dims = centroids.shape
    axes = np.arange(dims)
    by_value = centroids.argsort(axis=0, kind="stable")
    # A wall on either side of each list is farther away than any centroid.
    wall = np.full((1, dims), 1 << 40)
    values = np.vstack([-wall, np.take_along_axis(centroids, by_value, 0), wall])
    numbers = np.vstack([by_value[:1], by_value, by_value[-1:]])
    above = np.column_stack([values[1:-1, d].searchsorted(points[:, d]) for d in axes]) + 1
    below = above - 1
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.zeros(len(points), np.int64)
    met = np.zeros((len(points), count), bool)
    open_ = np.arange(len(points))
    for _ in range(count):
        if not len(open_):
            break
        here = points[open_]
        down, up = here - values[below[open_], axes], values[above[open_], axes] - here
        left = down <= up
        found = np.zeros((len(open_), count), bool)
        np.put_along_axis(found, numbers[np.where(left, below[open_], above[open_]), axes], True, axis=1)
        found &= ~met[open_]
        met[open_] |= found
        for c in np.flatnonzero(found.any(axis=0)):
            rows = found[:, c]
            distance = ((here[rows] - centroids[c]) ** 2).sum(axis=1)
            who = open_[rows]
            better = (distance < best[who]) | ((distance == best[who]) & (c < number[who]))
            best[who[better]], number[who[better]] = distance[better], c
        below[open_] -= left
        above[open_] += ~left
        frontier = np.where(left, down, up)
        open_ = open_[(frontier ** 2).sum(axis=1) <= best[open_]]
    return number, best


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def whole_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", dims: int = COMPONENTS,
                  scale: int = SCALE) -> DataFrame:
    """(``key``, ``point``) of the vectors that have ``dims`` usable components, each scaled and rounded down.

    Left out are null vectors and those of another length or with a component
    that is null, not finite or, once scaled, ``LARGEST`` or more in size.
    """
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return vectors.where((F.size(column) == dims) & usable).select(
        key, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point"))


def first_centroids(points: DataFrame, key: str, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The points whose keys have the least hashes, in that order; equal keys follow by their components."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col(key)).cast("binary"), 256)
    rows = points.select("point", digest.alias("digest")).orderBy("digest", "point").limit(clusters).collect()
    return np.array([r["point"] for r in rows], np.int64)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its points, rounded down; one without points stays.

    Tasks send one row of sums per centroid, so the driver gets as many numbers as the centroids have, for any input.
    """
    count, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            here = _matrix(batch, dims)
            number, _ = nearest(here, centroids)
            order = number.argsort(kind="stable")
            found, starts = np.unique(number[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(here[order], starts, axis=0)
                members += np.bincount(number, minlength=count)
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(np.arange(count), dims), "axis": np.tile(np.arange(dims), count),
                                          "total": sums.ravel(), "members": np.repeat(members, dims)})

    parts = points.select("point").mapInArrow(add_up, "cluster long, axis long, total long, members long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "axis").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                  F.sum("members").alias("members")).where("members > 0").collect():
        moved[r["cluster"], r["axis"]] = int(r["total"]) // r["members"]
    return moved


def clustered(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", dims: int = COMPONENTS, scale: int = SCALE,
              clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(``key``, ``cluster``, ``distance``) per usable vector, and the final centroids.

    Repeated rows and null keys are vectors like any other. With fewer vectors
    than ``clusters`` each starts one; without any the result is empty.
    """
    points = whole_vectors(vectors, key, column, dims, scale)
    centroids = first_centroids(points, key, clusters, seed).reshape(-1, dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_matrix(batch, dims), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(number, pa.int32()), pa.array(distance)],
                                             [key, "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    return points.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per usable vector of ``embeddings``: its cluster, how far it lies from the centroid and how tight the clusters are."""
    assigned, centroids = clustered(read(spark, root, "embeddings"))
    assigned = staged(assigned, "clusters")
    # One row per cluster, however many vectors there are.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                for i, c in enumerate(centroids.tolist())]
    facts = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))

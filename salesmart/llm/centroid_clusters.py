"""Cluster vectors around centroids, in whole numbers, so that any run gives the same clusters.

Each vector's distances to a few fixed pivots are stored once.  By the
triangle inequality, the difference of two distances to one pivot is a lower
bound of the distance between vector and centroid.  In each round these bounds
rule out most centroids, and only those left get an exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import checkpointed

CLUSTERS, ROUNDS, PIVOTS = 40, 5, 12
# Components become whole numbers of 1/SCALE; larger ones than LARGEST would overflow a squared distance.
SCALE, LARGEST = 256, 1 << 19
_ROWS = 2048


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, length: int) -> DataFrame:
    """``id`` and ``point``, the vector in whole numbers, of the rows that take part."""
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (source.where((F.size("vector") == length) & fits)
            .select("id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")).alias("point")))


def spread_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Some of the points, each as far as possible from those chosen before it."""
    chosen = [0]
    nearest = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((a - row) ** 2).sum(1) for row in b], 1).astype(float))


@dataclass(frozen=True)
class Centroids:
    """Centroids in whole numbers, and their distances to the pivots."""

    points: np.ndarray
    apart: np.ndarray

    def nearest(self, points: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest centroid, the smaller one of equals, and the squared distance to it."""
        least = np.zeros((len(points), len(self.points)))
        for pivot in range(apart.shape[1]):
            np.maximum(least, np.abs(apart[:, pivot, None] - self.apart[:, pivot]), out=least)
        likely = ((points - self.points[least.argmin(1)]) ** 2).sum(1)
        slack = 1e-9 * (1 + apart.max(1, initial=0))  # bounds are rounded
        row, left = np.nonzero(least <= (np.sqrt(likely) + slack)[:, None])
        exact = np.full(least.shape, np.iinfo(np.int64).max)
        exact[row, left] = ((points[row] - self.points[left]) ** 2).sum(1)
        number = exact.argmin(1)
        return number, exact[np.arange(len(points)), number]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the stored table, with their points and pivot distances as matrices."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            matrix = lambda name: part[name].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            yield part, matrix("point").astype(np.int64), matrix("apart")


def next_centroids(stored: DataFrame, now: Centroids) -> np.ndarray:
    """The mean of each centroid's points, rounded down; a centroid without points stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(now.points.shape, np.int64), np.zeros(len(now.points), np.int64)
        for _, points, apart in _parts(batches):
            number, _ = now.nearest(points, apart)
            np.add.at(total, number, points)
            count += np.bincount(number, minlength=len(count))
        number, part = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (number, part, total.ravel(), count[number])],
                                         ["number", "part", "total", "n"])

    sums = (stored.select("point", "apart").mapInArrow(add_up, "number long, part long, total long, n long")
            .groupBy("number", "part").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    points = now.points.copy()
    for row in sums.collect():  # one row for each component of each centroid
        points[row.number, row.part] = row.total // row.n
    return points


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_col: str = "vec_id",
                    vector_col: str = "embedding", length: int = 64, seed: int = 2) -> DataFrame:
    """``id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Distances are squared, in units of ``1 / SCALE``, and exact; the two
    inertias sum them over the vector's cluster and over all.  The first
    centroids are the vectors whose seed and id have the smallest SHA-256.
    Left out are vectors that are null, of another length, or hold parts that
    are null, not finite or at least ``LARGEST``.  Repeated rows each count;
    a null id is hashed as an empty one.  Fewer vectors than ``clusters`` give
    fewer centroids, and an empty table an empty result.
    """
    kept = checkpointed(whole_vectors(vectors, id_col, vector_col, length), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    drawn = kept.select("point", name.alias("name")).orderBy("name", "point").limit(clusters).collect()
    points = np.array([r.point for r in drawn], np.int64).reshape(-1, length)
    pivots = spread_pivots(points) if len(points) else points

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(batch["point"].flatten().to_numpy().reshape(len(batch), -1).astype(np.int64), pivots)
            ends = pa.array(np.arange(len(batch) + 1) * len(pivots), pa.int32())
            yield batch.append_column("apart", pa.ListArray.from_arrays(ends, pa.array(apart.ravel())))

    kind = kept.schema["id"].dataType.simpleString()
    stored = checkpointed(kept.mapInArrow(measure, f"id {kind}, point array<int>, apart array<double>") if len(points)
                          else kept.withColumn("apart", F.array().cast("array<double>")), "pivot-distances")
    for _ in range(rounds if len(points) else 0):
        points = next_centroids(stored, Centroids(points, _distances(points, pivots)))
    final = Centroids(points, _distances(points, pivots)) if len(points) else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, apart in _parts(batches):
            number, distance = final.nearest(own, apart)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(number, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    found = checkpointed(stored.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = vectors.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), points[number].tolist()) for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


"""Exact k-means over whole-number vectors, with most centroids ruled out by distances to a few pivots.

The distances between the pivots fix a simplex.  A vector's distances to them, measured once and
stored, place it as the apex over that simplex: coordinates in the pivots' plane and a height above
it.  Two vectors are at least as far apart as their apexes, and at most as far as if one lay below
the plane.  Centroids whose lower bound exceeds another's upper bound can't be nearest; the others
are compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved, table

#: Larger components could overflow a distance of 64 bits.
LARGEST = 1 << 27
PIVOTS = 10


class Simplex:
    """Pivots in general position, with coordinates that follow from the distances between them."""

    def __init__(self, pivots: np.ndarray) -> None:
        """Pivots that lie (almost) in the plane of those before them are left out."""
        self.pivots, self.base = pivots[:1], np.zeros((1, 0))
        for pivot in pivots[1:]:
            *foot, height = self.apexes(self.distances(pivot[None]))[0]
            if height > 1e-3 * (1 + np.linalg.norm(foot)):
                self.pivots = np.vstack([self.pivots, pivot])
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), [*foot, height]])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.sqrt(((vectors - pivot) ** 2).sum(1)) for pivot in self.pivots], 1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' plane and the height above it, from distances to the pivots."""
        squares, corners = distances**2, self.base[1:]
        known = (squares[:, :1] - squares[:, 1:] + (corners**2).sum(1)) / 2
        foot = np.linalg.solve(corners, known.T).T if len(corners) else known
        height = np.sqrt(np.maximum(squares[:, 0] - (foot**2).sum(1), 0))
        return np.column_stack([foot, height])


def bounds(apexes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds on the squared distance of each vector to each of the others, with room for rounding."""
    foot = ((apexes[:, None, :-1] - others[None, :, :-1]) ** 2).sum(2)
    height, their = apexes[:, -1:], others[:, -1]
    slack = 1e-6 * (1 + (apexes**2).sum(1, keepdims=True) + (others**2).sum(1).max())
    return foot + (height - their) ** 2 - slack, foot + (height + their) ** 2 + slack


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """(number, squared distance) of each vector's nearest centroid, and how many distances that took.

    Of equally near centroids the smallest number counts.  The centroid with the lowest bound is
    measured first, since its distance rules out more of the others than their upper bounds do.
    """
    lower, upper = bounds(apexes, simplex.apexes(simplex.distances(centroids.astype(float))))
    best = lower.argmin(1)
    least = ((vectors - centroids[best]) ** 2).sum(1)
    open_pairs = lower <= np.minimum(upper.min(1), least)[:, None]
    open_pairs[np.arange(len(best)), best] = False
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_pairs[:, number])
        distance = ((vectors[rows] - centroid) ** 2).sum(1)
        nearer = (distance < least[rows]) | (distance == least[rows]) & (number < best[rows])
        best[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
    return best, least, len(best) + int(open_pairs.sum())


def whole_vectors(vectors: DataFrame, key: str, vector: str, length: int, scale: int) -> DataFrame:
    """(``key``, vector) with each component x as floor(``scale`` * x).

    Vectors that are null, of another length, or hold a null, non-finite or far too large component
    are left out.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where((F.size("vector") == length) & good)
    return rows.select("key", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def cluster_vectors(whole: DataFrame, k: int, first: Column, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Assign whole-number vectors (``key``, ``vector``) to ``k`` centroids: (key, cluster, distance) and the centroids.

    The starting centroids are the ``k`` vectors for which ``first`` is smallest (fewer, if there are
    fewer vectors), and also give the pivots.  Each round replaces every centroid by the floor of its
    vectors' mean; one without vectors stays.  Vectors are then assigned once more.  ``distance`` is
    squared.  Of the vectors only ``k`` and the sums of the clusters come to the driver.
    """
    spark = whole.sparkSession
    kind = whole.schema["key"].dataType.simpleString()
    seeds = whole.orderBy(first, "key", "vector").limit(k).collect()
    if not seeds:
        return spark.createDataFrame([], f"key {kind}, cluster int, distance long"), np.zeros((0, 0), np.int64)
    centroids = np.array([row["vector"] for row in seeds], np.int64)
    length = centroids.shape[1]
    simplex = Simplex(centroids[:PIVOTS].astype(float))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = simplex.apexes(simplex.distances(_matrix(batch["vector"], len(batch)).astype(float)))
                apexes = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, apexes], names=["key", "vector", "apex"])

    placed = saved(whole.mapInArrow(place, f"key {kind}, vector array<int>, apex array<double>"), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, len(batch), 4096)):
                vectors = _matrix(part["vector"], len(part)).astype(np.int64)
                cluster, distance, _ = nearest(vectors, _matrix(part["apex"], len(part)), centroids, simplex)
                yield part["key"], vectors, cluster, distance

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((len(centroids), length), np.int64), np.zeros(len(centroids), np.int64)
            for _, vectors, cluster, _ in assigned(batches, centroids):
                for number in np.unique(cluster):
                    total[number] += vectors[cluster == number].sum(0)
                    count[number] += (cluster == number).sum()
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total), dtype=np.int32), "n": count, "total": total.tolist()})

        by_task = placed.mapInArrow(sums, "cluster int, n long, total array<long>").where("n > 0")
        total = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(length)])
        centroids = centroids.copy()
        for row in by_task.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).collect():
            centroids[row["cluster"]] = np.array(row["total"], np.int64) // row["n"]

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([keys, pa.array(cluster, pa.int32()), pa.array(distance)], names=["key", "cluster", "distance"])

    return placed.mapInArrow(last, f"key {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """All embeddings of 64 components in ``k`` clusters, with the inertia of each cluster and of all."""
    whole = whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 64, 256)
    seed = F.sha2(F.concat(F.lit("2:"), F.col("key").cast("string")).cast("binary"), 256)
    found, centroids = cluster_vectors(whole, k, seed)
    found = saved(found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = [(number, total, digest(centroids[number])) for number, total in sorted(inertia.items())]
    # One row a cluster.
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256"
    )

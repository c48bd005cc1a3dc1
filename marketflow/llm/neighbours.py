"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each quantised by a codebook of its own, and indexed under the pair
of their centroids.  A query visits centroid pairs by growing sum of distances until it has met a
share of the index that reached the wanted recall on a sample; what it meets is ranked by exact
inner products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.common import below_share, saved, table

#: Index rows that a task holds at once, queries compared with them at once, visits
#: sent on at once, and tasks that share the tiles.
TILE = 4096
BLOCK = 256
VISITS = 8192
MOST_TASKS = 10_000
#: Centroids of a half: enough for pairs of about ``TILE`` rows, but no more than a sample can place.
LEAST_CENTROIDS, MOST_CENTROIDS = 4, 128


@dataclass
class MultiIndex:
    """Two codebooks, the sample they were fitted on, the share of the index to visit, and tiles and rows per centroid pair."""

    books: tuple[np.ndarray, np.ndarray]
    keys: np.ndarray
    sample: np.ndarray
    share: float
    tiles: np.ndarray | None = None
    sizes: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Of each vector's halves to the centroids: half the squared distance, less a constant of the vector."""
        half = vectors.shape[1] // 2
        return [(book**2).sum(1) / 2 - part @ book.T for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books, strict=True)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = (x.argmin(1) for x in self.distances(vectors))
        return one * len(self.books[1]) + two


def kmeans(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's rounds from evenly spaced rows; an empty cluster keeps its centroid."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = ((centroids**2).sum(1) / 2 - rows @ centroids.T).argmin(1)
        for i in np.unique(near):
            centroids[i] = rows[near == i].mean(0)
    return centroids


def by_distance(one: np.ndarray, two: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by growing sum of their distances, from a heap of the next candidates."""
    first, second = np.argsort(one, kind="stable").tolist(), np.argsort(two, kind="stable").tolist()
    one, two = one.tolist(), two.tolist()
    heap = [(one[first[0]] + two[second[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield first[i], second[j]
        if j + 1 < len(second):
            heapq.heappush(heap, (one[first[i]] + two[second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (one[first[i + 1]] + two[second[0]], i + 1, 0))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) of all rows that can be compared: of the commonest length, finite, and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(F.col(vector).isNotNull() & ~bad)
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def fit_index(rows: DataFrame, neighbours: int, max_sample: int = 8192, recall: float = 0.97) -> MultiIndex | None:
    """Fit codebooks and the share to visit on about ``max_sample`` rows, chosen by a hash of their key.

    The number of centroids grows with the square root of the rows.
    """
    total = rows.count()
    centroids = min(MOST_CENTROIDS, max(LEAST_CENTROIDS, math.ceil(math.sqrt(total / TILE))))
    chosen = rows.where(below_share("key", min(1.0, max_sample / max(total, 1)))).toArrow().sort_by("key")
    if not len(chosen):
        return None
    keys = chosen["key"].to_numpy()
    sample = np.array(chosen["vector"].combine_chunks().values).reshape(len(keys), -1)
    half = sample.shape[1] // 2
    index = MultiIndex((kmeans(sample[:, :half], centroids), kmeans(sample[:, half:], centroids)), keys, sample, 1.0)
    cells, probes = index.cells(sample), np.linspace(0, len(keys) - 1, min(len(keys), 400)).astype(int)
    sizes = np.bincount(cells, minlength=len(index.books[0]) * len(index.books[1]))
    met = []
    for i, one, two in zip(probes, *index.distances(sample[probes]), strict=True):
        likeness = sample @ sample[i]
        likeness[i] = -np.inf
        order = [a * len(two) + b for a, b in by_distance(one, two)]
        reached = np.empty(len(sizes))
        reached[order] = np.cumsum(sizes[order]) / len(keys)
        met.extend(reached[cells[np.argsort(-likeness)[: min(neighbours, len(keys) - 1)]]])
    index.share = float(np.quantile(met, recall)) if met else 1.0
    return index


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: (query_id, rank, ``key``, score).

    A query never meets the vector of its own key.  Equal scores rank by key.  Vectors that are
    null, zero, of another length than most, or hold null or non-finite components take no part.
    Of equal vectors only the ``k + 1`` smallest keys can be results, and only they are compared.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, key, vector)
    index = fit_index(rows, k)
    kind = rows.schema["key"].dataType.simpleString()
    if index is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = shared.value.cells(np.array(batch["vector"].flatten()).reshape(len(batch), -1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=["key", "vector", "cell"])

    copies = Window.partitionBy("vector").orderBy("key")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    placed = saved(distinct.mapInArrow(place, f"key {kind}, vector array<double>, cell int"), "vectors")
    index.sizes = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        index.sizes[cell] = n
    # Tiles are numbered through all cells; ``tiles`` holds the first of each cell and the end.
    index.tiles = np.concatenate([[0], np.cumsum(-(-index.sizes // TILE))])
    sized = spark.sparkContext.broadcast(index)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = sized.value
        wanted, sample_cells = max(index.share * index.sizes.sum(), k + 1), index.cells(index.sample)
        for batch in batches:
            for asked in (batch.iloc[top : top + BLOCK] for top in range(0, len(batch), BLOCK)):
                vectors, keys = np.stack(asked["vector"]), asked["key"].to_numpy()
                likeness = vectors @ index.sample.T
                likeness[keys[:, None] == index.keys] = -np.inf
                for i, (one, two) in enumerate(zip(*index.distances(vectors), strict=True)):
                    met, seen = 0, np.zeros(len(index.sizes), bool)
                    for a, b in by_distance(one, two):
                        cell = a * len(two) + b
                        seen[cell] = True
                        met += index.sizes[cell]
                        if met >= wanted:
                            break
                    # The sample's rows in the visited cells give a lower bound for the k-th result.
                    known = likeness[i, seen[sample_cells]]
                    floor = np.partition(known, -k)[-k] if len(known) >= k else -np.inf
                    tiles = np.flatnonzero(np.repeat(seen, np.diff(index.tiles)))
                    for top in range(0, len(tiles), VISITS):
                        some = tiles[top : top + VISITS]
                        yield pd.DataFrame({"key": keys[i], "vector": [asked["vector"].iloc[i]] * len(some), "floor": floor, "tile": some, "asks": True})

    def compare(asked: pd.DataFrame, items: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
        vectors, own = np.stack(asked["vector"]), asked["key"].to_numpy()
        likeness = vectors @ items.T
        likeness[own[:, None] == keys] = -np.inf
        least = np.partition(likeness, -k, 1)[:, -k] if len(keys) > k else np.full(len(own), -np.inf)
        # The slack covers the rounding of the block product; each score is then summed alike.
        i, j = np.nonzero((likeness >= np.maximum(least, asked["floor"].to_numpy())[:, None] - 1e-9) & (likeness > -np.inf))
        return pd.DataFrame({"query_id": own[i], "key": keys[j], "score": (vectors[i] * items[j]).sum(1)})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come tile by tile, the tile's index rows before the queries that visit it."""
        tile, held, items, keys = None, [], None, None
        for batch in batches:
            for (number, asks), rows in batch.groupby(["tile", "asks"]):
                if number != tile:
                    tile, held, items = number, [], None
                if not asks:
                    held.append(rows)
                    continue
                if items is None:
                    items, keys = np.stack(pd.concat([x["vector"] for x in held])), np.concatenate([x["key"] for x in held])
                for top in range(0, len(rows), BLOCK):
                    yield compare(rows.iloc[top : top + BLOCK], items, keys)

    first, count = (F.array(*map(F.lit, x.tolist())) for x in (index.tiles[:-1], np.maximum(np.diff(index.tiles), 1)))
    of_cell = lambda numbers: F.element_at(numbers, F.col("cell") + 1)
    tile = (of_cell(first) + F.pmod(F.xxhash64("key"), of_cell(count))).cast("int")
    index_rows = placed.select("key", "vector", F.lit(0.0).alias("floor"), tile.alias("tile"), F.lit(False).alias("asks"))
    visits = usable(queries, key, vector).mapInPandas(visit, f"key {kind}, vector array<double>, floor double, tile int, asks boolean")
    tasks = int(min(index.tiles[-1], MOST_TASKS, 1 + index.sizes.sum() // (TILE // 4)))
    met = index_rows.union(visits).repartitionById(tasks, F.col("tile") % tasks).sortWithinPartitions("tile", "asks")
    found = met.mapInPandas(rank, f"query_id {kind}, key {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")

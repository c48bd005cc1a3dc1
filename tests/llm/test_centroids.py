"""Exact clustering against comparing every vector with every centroid, on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm.centroids import Simplex, bounds, cluster_vectors, nearest, whole_vectors


def test_bounds_enclose_every_distance():
    random = np.random.default_rng(3)
    # The third pivot lies on the line through the first two and adds nothing.
    pivots = random.normal(size=(6, 9)) * 50
    pivots[2] = 2 * pivots[1] - pivots[0]
    simplex = Simplex(pivots)
    assert len(simplex.pivots) == 5
    vectors, others = random.normal(size=(200, 9)) * 60, random.normal(size=(20, 9)) * 60
    one, two = (simplex.apexes(simplex.distances(x)) for x in (vectors, others))
    exact = ((vectors[:, None] - others) ** 2).sum(2)
    lower, upper = bounds(one, two)
    assert (lower <= exact).all() and (exact <= upper).all()


@pytest.mark.parametrize("spread", [1, 1000])
def test_nearest_with_ties(spread):
    random = np.random.default_rng(spread)
    vectors = random.integers(-2, 3, (500, 4)) * spread
    centroids = np.vstack([vectors[:7], vectors[:3]])
    simplex = Simplex(centroids[:5].astype(float))
    number, distance, _ = nearest(vectors, simplex.apexes(simplex.distances(vectors.astype(float))), centroids, simplex)
    exact = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (number == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def test_vectors_near_a_centroid_are_compared_with_few_others():
    random = np.random.default_rng(5)
    centroids = random.integers(-200, 200, (40, 16))
    vectors = centroids[random.integers(0, 40, 900)] + random.integers(-9, 10, (900, 16))
    simplex = Simplex(centroids[:10].astype(float))
    _, _, measured = nearest(vectors, simplex.apexes(simplex.distances(vectors.astype(float))), centroids, simplex)
    assert measured < 900 * 40 / 10


@pytest.mark.parametrize(("rows", "k"), [(300, 12), (5, 12), (1, 3)])
def test_clusters(spark, rows, k):
    random = np.random.default_rng(rows)
    vectors = np.floor(random.normal(size=(rows, 3)) * 40).astype(int)
    vectors[rows // 2 :] = vectors[0]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "key long, vector array<int>").repartition(3)
    found, centroids = cluster_vectors(table, k, -F.col("key"), rounds=3)
    wanted = vectors[::-1][:k].copy()
    for _ in range(3):
        near = ((vectors[:, None] - wanted) ** 2).sum(2).argmin(1)
        for i in np.unique(near):
            wanted[i] = vectors[near == i].sum(0) // (near == i).sum()
    exact = ((vectors[:, None] - wanted) ** 2).sum(2)
    assert (centroids == wanted).all()
    assert sorted(found.collect()) == list(zip(range(rows), exact.argmin(1).tolist(), exact.min(1).tolist(), strict=True))


def test_rows_that_are_no_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (7, [1e300, 1.0]), (None, [2.0, 0.0]), (1, [0.5, -0.001])]
    whole = whole_vectors(spark.createDataFrame(rows, "id int, vector array<double>"), "id", "vector", 2, 256)
    assert sorted(whole.collect(), key=str) == sorted([(1, [128, -1]), (1, [128, -1]), (None, [512, 0])], key=str)
    found, _ = cluster_vectors(whole, 5, F.col("key"))
    assert found.count() == 3
    assert cluster_vectors(whole.limit(0), 5, F.col("key"))[0].count() == 0

"""Exact k-means clustering of integer vectors with an incremental distance matrix.

Every vector keeps its inner product with each centroid. When a centroid moves, only the components that changed are
multiplied and added to those products, and the nearest centroid is chosen anew. All numbers are integers, so the updated
products equal those computed from scratch, whatever the order of rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import run_folder

STATE = "id long, weights array<long>, products array<long>, cluster int, distance long"
CLUSTERED = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def arrays(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32()), pa.array(values.ravel()))


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The vectors with their products brought from the centroids `before` to those `after`, and their nearest centroid."""
    changes, lengths = after - before, (after * after).sum(axis=1)
    count, width = after.shape
    largest = isqrt((1 << 62) // max(width, 1)) // 2

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, products = matrix(batch.column("weights"), width), matrix(batch.column("products"), count).copy()
            if vectors.max(initial=0) > largest or vectors.min(initial=0) < -largest:
                raise ValueError(f"a vector has a component beyond {largest}, too large for exact distances")
            for centroid, change in enumerate(changes):
                at = np.flatnonzero(change)
                products[:, centroid] += vectors[:, at] @ change[at]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + lengths
            cluster = distances.argmin(axis=1)
            columns = [batch.column("id"), batch.column("weights"), arrays(products), pa.array(cluster, pa.int32()), pa.array(distances.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "weights", "products", "cluster", "distance"])

    return state.mapInArrow(update, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.get("weights", F.lit(i))).alias(str(i)) for i in range(centroids.shape[1])]
    centroids = centroids.copy()
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():  # one row for each centroid
        centroids[cluster] = [total // count for total in totals]
    return centroids


def cluster_vectors(vectors: DataFrame, count: int, rounds: int, seed: int = 1) -> DataFrame:
    """id, cluster, distance, cluster_inertia, inertia and centroid of each vector after so many rounds of k-means.

    `vectors` has id and weights array<long>, all of one length and without nulls. The first centroids are the vectors
    whose ids have the smallest hashes with the seed, fewer than `count` if there are fewer; a vector with a null id is
    never one of them. Distances are squared, and ties go to the smaller cluster. An inertia is the sum of distances,
    over the cluster or all vectors. Repeated rows count as often as they stand. Without vectors the result is empty.
    Components too large for exact distances raise an error.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("id", "weights")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [row.weights for row in vectors.where("id is not null").orderBy(order, "weights").limit(count).collect()]
    if not first:
        return spark.createDataFrame([], CLUSTERED)
    before, centroids = np.zeros((len(first), len(first[0])), np.int64), np.array(first, np.int64).reshape(len(first), -1)
    zeros = F.array_repeat(F.lit(0).cast("long"), len(first))
    state, folder = vectors.withColumn("products", zeros), run_folder(spark, "centroids")
    for number in range(rounds + 1):
        if number:
            before, centroids = centroids, means(state, centroids)
        moved(state, before, centroids).write.parquet(f"{folder}/{number}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{number}")
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    found = [(cluster, own, sum(inertia.values()), centroids[cluster].tolist()) for cluster, own in inertia.items()]
    found = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select("id", "cluster", "distance").join(F.broadcast(found), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

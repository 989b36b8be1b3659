"""Clusters of vectors by exact integer k-means with a Walsh-Hadamard progressive search.

Vectors and centroids are whole numbers, and so are their Walsh-Hadamard transforms. Squared
differences of coefficients, added up from coarse to fine, never exceed 64 times the squared
distance of two vectors of 64 components. So a centroid whose partial sum is larger than the
whole sum of another one is out, and only centroids that may still win are searched to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline.sources.workspace import saved

#: Components of a vector, a power of two, and how many stand for one unit of its values.
SIZE, SCALE = 64, 64
#: Coefficients after which centroids that can't win any more are dropped.
STEPS = (8, 16, 32, SIZE)
#: Largest whole component, so that no sum of squared coefficient differences leaves 64 bits.
LARGEST = 1 << 24
#: Vectors searched at a time.
ROWS = 8192


def _signs() -> np.ndarray:
    """Rows of the Hadamard matrix, from the fewest changes of sign to the most."""
    signs = np.ones((1, 1), dtype=np.int64)
    while len(signs) < SIZE:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))]


_SIGNS = _signs().astype(np.float64)


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of whole vectors. They stay far below 2^53, so the product of
    floating-point matrices is exact."""
    return (vectors.astype(np.float64) @ _SIGNS.T).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance; of equally near ones the
    smallest number."""
    own, others = transformed(vectors), transformed(centroids)
    first = STEPS[0]
    partial = ((own[:, None, :first] - others[None, :, :first]) ** 2).sum(axis=2)
    leader = partial.argmin(axis=1)
    bound = ((own - others[leader]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(partial <= bound[:, None])
    partial = partial[row, centroid]
    for start, end in zip(STEPS, STEPS[1:]):
        partial = partial + ((own[row, start:end] - others[centroid, start:end]) ** 2).sum(axis=1)
        alive = partial <= bound[row]
        row, centroid, partial = row[alive], centroid[alive], partial[alive]
    order = np.lexsort((centroid, partial, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return centroid[best].astype(np.int32), partial[best] // SIZE


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The whole components of a batch of vectors."""
    values = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False) * float(SCALE)).reshape(-1, SIZE)
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} have no exact distance in 64 bits")
    return values.astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def _summer(centroids: np.ndarray):
    """Count and component sums of each cluster, over one task's vectors."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros((len(centroids), SIZE), dtype=np.int64)
        for batch in _slices(batches):
            vectors = _whole(batch)
            member = np.arange(len(centroids))[:, None] == nearest(vectors, centroids)[0]
            count += member.sum(axis=1)
            total += (member.astype(np.float64) @ vectors).astype(np.int64)
        full = np.flatnonzero(count)
        yield pa.record_batch([pa.array(full.astype(np.int32)), pa.array(count[full]), *map(pa.array, total[full].T.copy())],
                              names=["cluster", "n", *(f"s{k}" for k in range(SIZE))])

    return sums


def _assigner(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            cluster, distance = nearest(_whole(batch), centroids)
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    return assign


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded digests come first."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    rows = vectors.orderBy(digest, "vec_id", "vector").limit(clusters).select("vector").toArrow().combine_chunks()
    return np.concatenate([_whole(b) for b in rows.to_batches()] or [np.empty((0, SIZE), dtype=np.int64)])


def clustered(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster of every vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    `embeddings` has vec_id and embedding. A component x counts as the whole number
    floor(64 * x). Vectors without exactly 64 components, or with a null, infinite or NaN one,
    are left out; a component beyond 2^18 fails the job, since no distance to it fits. Each of
    `rounds` rounds assigns the vectors and moves every centroid to the floor of its vectors'
    mean; then they are assigned once more. distance is squared, cluster_inertia and inertia are
    its sums over the cluster and over all vectors, and centroid_sha256 is the digest of the
    centroid's components, written in decimal and joined by commas. Of fewer vectors than
    clusters each starts one. Repeated rows and null vec_ids count like others, and other columns
    are ignored.

    Tasks add up their own vectors, so a round moves one row per task and cluster, and the driver
    sees the centroids alone.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = (embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
               .where((F.size(vector) == SIZE) & fine))
    centroids = first_centroids(vectors, clusters, seed)
    sums = [f"s{k}" for k in range(SIZE)]
    for _ in range(rounds if len(centroids) else 0):
        found = (vectors.mapInArrow(_summer(centroids), ", ".join(["cluster int", "n long", *(f"{s} long" for s in sums)]))
                 .groupBy("cluster").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).collect())
        for row in found:
            centroids[row["cluster"]] = [row[s] // row["n"] for s in sums]
    placed = vectors.mapInArrow(_assigner(centroids), "vec_id long, cluster int, distance long") if len(centroids) else \
        vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    placed = saved(placed, "clustered")
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = placed.sparkSession.createDataFrame(
        [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()],
        T.StructType.fromDDL("cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Clustering of vectors around centroids, with whole numbers throughout.

Vectors are put in the order of a Hilbert curve over their most varied components
(transform by Skilling, 2004), so neighbours on the curve are neighbours in space. Runs of
them form blocks, each with the least and greatest value of every component: a zone map.
The distances from a centroid to the nearest and farthest corner of that box bound its
distance to every vector of the block. A centroid whose nearest corner is farther than
another's farthest corner cannot win there, and only the others are compared exactly.

The blocks are written once and read in every round; a round returns one sum a cluster and
component from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize

BLOCK_VECTORS = 512
#: The curve runs over this many components, each cut into 2 ** CURVE_BITS steps.
CURVE_AXES, CURVE_BITS = 8, 7
#: Largest component after scaling: squared distances of 64 of them fit 64 bits.
LIMIT = 1 << 27


class VectorClusters(NamedTuple):
    """``members`` (vec_id, cluster, distance) and ``clusters`` (cluster, centroid, size, inertia)."""

    members: DataFrame
    clusters: DataFrame


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of ``cells``, whole numbers below ``2 ** bits``."""
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(upper, below, swapped)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> bit & 1
    return key


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((outside ** 2).sum(1) <= (across ** 2).sum(1).min())


def _whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id, point`` of all vectors that can be compared, as whole numbers."""

    def step(x: Column) -> Column:
        # Spark may compute this before it leaves out what is too large.
        return F.floor(x.cast("double") * scale).try_cast("int")

    def usable(x: Column) -> Column:
        # NaN is greater than any number.
        return x.isNotNull() & (F.abs(x.cast("double")) * scale < LIMIT)

    return (vectors.where((F.size("embedding") == dims) & F.forall("embedding", usable))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", step).alias("point")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(False).astype(np.int64).reshape(-1, width)


def _blocks(points: DataFrame, dims: int) -> DataFrame:
    """``points`` in curve order as blocks: ids, components one after the other, and the box."""
    spans = (points.select(F.posexplode("point").alias("axis", "x")).groupBy("axis")
             .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("spread"))
             .orderBy(F.desc("spread"), "axis").limit(CURVE_AXES).collect())
    axes = [r["axis"] for r in spans]
    low = np.array([r["low"] for r in spans], np.int64)
    width = np.array([r["high"] - r["low"] + 1 for r in spans], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("point"), dims)[:, axes] - low << CURVE_BITS) // width
            yield batch.append_column("key", pa.array(hilbert_keys(cells, CURVE_BITS)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column("point"), dims)
            at = np.arange(0, batch.num_rows, BLOCK_VECTORS)
            ends = np.append(at, batch.num_rows).astype(np.int32)
            boxes = [f.reduceat(whole, at).astype(np.int32) if len(at) else whole.astype(np.int32)
                     for f in (np.minimum, np.maximum)]
            corners = np.arange(len(at) + 1, dtype=np.int32) * dims
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, batch.column("vec_id")),
                 pa.ListArray.from_arrays(ends * dims, whole.astype(np.int32).ravel()),
                 *(pa.ListArray.from_arrays(corners, b.ravel()) for b in boxes)],
                ["ids", "points", "low", "high"])

    # Equal vectors have equal keys; the id lets a very common one fill several partitions.
    ordered = (points.mapInArrow(place, "vec_id long, point array<int>, key long")
               .repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id"))
    return materialize(ordered.mapInArrow(
        gather, "ids array<long>, points array<int>, low array<int>, high array<int>"), "zones")


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray
             ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroid (the first of equals) and its distance, for every block."""
    dims = centroids.shape[1]
    for batch in batches:
        low, high = (_matrix(batch.column(c), dims) for c in ("low", "high"))
        for i in range(batch.num_rows):
            near = candidates(low[i], high[i], centroids)
            points = batch.column("points")[i].values.to_numpy(False).astype(np.int64)
            points = points.reshape(-1, dims)
            distance = np.stack([((points - c) ** 2).sum(1) for c in centroids[near]], 1)
            best = distance.argmin(1)
            yield (batch.column("ids")[i].values, points, near[best],
                   distance[np.arange(len(best)), best])


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of vectors, number of vectors and sum of distances of every cluster."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count vectors and add up distances.
        sums = np.zeros((k, dims + 2), np.int64)
        for _, points, cluster, distance in _nearest(batches, centroids):
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += [*points[own].sum(0), own.sum(), distance[own].sum()]
        used = np.flatnonzero(sums[:, dims])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "sums"])

    rows = (blocks.mapInArrow(run, "cluster long, sums array<long>")
            .select("cluster", F.posexplode("sums").alias("place", "x"))
            .groupBy("cluster", "place").agg(F.sum("x").alias("x")).collect())
    sums = np.zeros((k, dims + 2), np.int64)
    for cluster, place, x in rows:
        sums[cluster, place] = x
    return sums[:, :dims], sums[:, dims], sums[:, dims + 1]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64,
                    scale: int = 64, seed: int = 1) -> VectorClusters:
    """Cluster ``vectors`` (vec_id, embedding) around ``k`` centroids.

    A component x becomes ``floor(scale * x)``. The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``; each round assigns every vector to the nearest
    centroid (of equals that with the smaller number) and moves every centroid that has
    vectors to the floor of their mean. ``distance`` and ``inertia`` are squared distances
    to the last centroids.

    Vectors that are null, have another length, or hold a null, a NaN or a component of
    ``LIMIT`` or more after scaling take no part. Repeated rows count each time; rows
    without ``vec_id`` become first centroids only if there are no others. With fewer than
    ``k`` vectors there are fewer clusters. Other columns are not read.
    """
    spark = vectors.sparkSession
    points = _whole_vectors(vectors, dims, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, dims)
    blocks = _blocks(points, dims)
    size = inertia = np.zeros(len(centroids), np.int64)
    if len(centroids):
        for _ in range(rounds):
            sums, size, _ = _totals(blocks, centroids)
            centroids = np.where(size[:, None] > 0, sums // np.maximum(size, 1)[:, None], centroids)
        _, size, inertia = _totals(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    clusters = spark.createDataFrame(
        [(i, c.tolist(), int(size[i]), int(inertia[i])) for i, c in enumerate(centroids)],
        "cluster int, centroid array<long>, size long, inertia long")
    return VectorClusters(
        blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), clusters)

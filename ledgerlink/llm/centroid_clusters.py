"""Centroid clustering over a vector-approximation file.

Each vector is stored beside its approximation: for every dimension the number
of the cell, out of ``2 ** bits``, that its component lies in.  To find the
nearest centroid, tables give for each dimension, cell and centroid the least
and the greatest share that the dimension can have in the squared distance.
Their sums bound the distance to every centroid.  The vector itself is only
compared with centroids whose bounds reach below the smallest upper bound;
where there is one such centroid, it is not compared at all.

Cells are of equal width around the mean of a dimension; the outer ones take in
what lies beyond.  They decide how much work is saved, never the result.

Distances and means are exact integers (see :mod:`.vectors`).  A round reads
the file once and shuffles one row per centroid and dimension from each task.
Vectors that are null, of another length or hold null, NaN or infinite
components are left out; rows repeating an id are vectors of their own.  An
empty table stays empty.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import lists, matrix, usable, whole, written

CHUNK = 256


@dataclass(frozen=True)
class Cells:
    """Where the cells of each dimension begin, and the least and greatest component in it."""

    starts: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component."""
        return np.stack([np.searchsorted(s, v, side="right") for s, v in zip(self.starts, vectors.T)], axis=1).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> np.ndarray:
        """Least and greatest squared difference to each centroid, by dimension and cell: the lookup tables."""
        ends = self.least[:, None], self.greatest[:, None]
        first = np.clip(np.hstack([ends[0], self.starts]), *ends)[:, :, None]
        last = np.clip(np.hstack([self.starts - 1, ends[1]]), *ends)[:, :, None]
        at = centroids.T[:, None, :]
        least = np.maximum(0, np.maximum(first - at, at - last)) ** 2
        greatest = np.maximum(np.abs(at - first), np.abs(last - at)) ** 2
        short = greatest.max(axis=(1, 2)).sum() < 1 << 31
        return np.concatenate([least, greatest], axis=2).astype(np.int32 if short else np.int64)


def fit_cells(vectors: DataFrame, size: int, scale: int, bits: int) -> Cells:
    """Cells that span five standard deviations of each dimension of all vectors."""
    def moments(batches):
        for batch in batches:
            if batch.num_rows:
                x = whole(batch.column(0), size, scale)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(np.full(size, len(x))), pa.array(x.sum(axis=0, dtype=np.float64)),
                     pa.array((x * x).sum(axis=0, dtype=np.float64)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))],
                    names=["dimension", "n", "total", "squares", "least", "greatest"])

    found = (vectors.select("vector")
             .mapInArrow(moments, "dimension long, n long, total double, squares double, least long, greatest long")
             .groupBy("dimension").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("least"), F.max("greatest")).toArrow()
             .sort_by("dimension"))
    _, n, total, squares, least, greatest = (c.to_numpy() for c in found.columns)
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean ** 2, 1.0))
    starts = np.floor(mean[:, None] + spread[:, None] * np.linspace(-2.5, 2.5, (1 << bits) - 1)).astype(np.int64)
    return Cells(starts, least, greatest)


def nearest(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of each vector, the first of equally near ones, and the number of vectors compared."""
    k, compared = len(centroids), 0
    chosen = np.empty(len(vectors), dtype=np.int64)
    for at in range(0, len(vectors), CHUNK):
        part = cells[at:at + CHUNK]
        reach = np.zeros((len(part), 2 * k), dtype=bounds.dtype)
        for dimension, table in enumerate(bounds):
            reach += table[part[:, dimension]]
        possible = reach[:, :k] <= reach[:, k:].min(axis=1, keepdims=True)
        choice = possible.argmax(axis=1)
        several = np.flatnonzero(possible.sum(axis=1) > 1)
        if len(several):
            x, open_ = vectors[at + several], possible[several]
            distance = np.full(open_.shape, np.iinfo(np.int64).max)
            for j, centroid in enumerate(centroids):
                rows = np.flatnonzero(open_[:, j])
                distance[rows, j] = ((x[rows] - centroid) ** 2).sum(axis=1)
            choice[several] = distance.argmin(axis=1)
            compared += len(several)
        chosen[at:at + CHUNK] = choice
    return chosen, compared


def _next_centroids(stored: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down means of the vectors nearest to each centroid; an empty one stays."""
    k, size = centroids.shape

    def sums(batches):
        bounds, count, total = cells.bounds(centroids), np.zeros(k, dtype=np.int64), np.zeros((k, size), dtype=np.int64)
        for batch in batches:
            x = matrix(batch.column(0), size)
            chosen, _ = nearest(x, _cells_of(batch.column(1), size), centroids, bounds)
            count += np.bincount(chosen, minlength=k)
            order = np.argsort(chosen, kind="stable")
            used, first = np.unique(chosen[order], return_index=True)
            if len(used):
                total[used] += np.add.reduceat(x[order], first, axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
             pa.array(np.repeat(count[used], size)), pa.array(total[used].ravel())], names=["cluster", "dimension", "n", "total"])

    found = (stored.select("components", "cells").mapInArrow(sums, "cluster long, dimension long, n long, total long")
             .groupBy("cluster", "dimension").agg(F.sum("n"), F.sum("total")).toArrow())
    cluster, dimension, n, total = (c.to_numpy() for c in found.columns)
    moved = centroids.copy()
    moved[cluster, dimension] = total // n
    return moved


def _cells_of(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, size)


@dataclass(frozen=True)
class Clustering:
    """``members`` has one row (vec_id, cluster, distance) per vector; ``distance`` is squared."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2, bits: int = 6, vec_id: str = "vec_id", vector: str = "embedding") -> Clustering:
    """Assign vectors to the nearest of ``k`` centroids, moved ``rounds`` times to the mean of their vectors.

    Centroids start as the vectors with the smallest SHA-256 of ``seed:id``;
    with fewer vectors there are fewer centroids.  Of equally near centroids
    the first is taken.
    """
    kept = embeddings.where(usable(F.col(vector), size)).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()
    id_type = kept.schema["vec_id"].dataType.simpleString()
    if not first.num_rows:
        return Clustering(kept.selectExpr("vec_id", "0 as cluster", "0L as distance"), np.zeros((0, size), dtype=np.int64))
    centroids = whole(first["vector"].combine_chunks(), size, scale)
    cells = fit_cells(kept, size, scale, bits)

    def store(batches):
        for batch in batches:
            x = whole(batch.column(1), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(x), pa.array([row.tobytes() for row in cells.of(x)], pa.binary())],
                                             names=["vec_id", "components", "cells"])

    stored = written(kept.mapInArrow(store, f"vec_id {id_type}, components array<int>, cells binary"), "vector-cells")
    for _ in range(rounds):
        centroids = _next_centroids(stored, cells, centroids)

    def assign(batches):
        bounds = cells.bounds(centroids)
        for batch in batches:
            x = matrix(batch.column(1), size)
            chosen, _ = nearest(x, _cells_of(batch.column(2), size), centroids, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chosen.astype(np.int32)), pa.array(((x - centroids[chosen]) ** 2).sum(axis=1))],
                names=["vec_id", "cluster", "distance"])

    return Clustering(stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids)


def with_inertia(clustering: Clustering) -> DataFrame:
    """Members with the distance summed over their cluster and over all (null beyond 64 bits),
    and a digest of their centroid."""
    members = written(clustering.members, "clusters")
    sums = {r["cluster"]: r["total"] for r in members.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    everything = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    rows = [(c, sums[c], everything, hashlib.sha256(",".join(map(str, clustering.centroids[c].tolist())).encode()).hexdigest())
            for c in sorted(sums)]
    totals = members.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row per centroid
    return members.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

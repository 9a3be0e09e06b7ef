"""Short codes for vectors: product quantization trained by ball k-means.

A vector is cut into equal consecutive parts.  Each part position has a
codebook, and the code of a vector names the nearest entry for every part.

The codebooks are trained together.  After the first assignment, which compares
every part with every entry, the parts of an entry form a ball around it:

* Its *neighbours* are the entries less than two radii away; no other entry can
  be nearer to any part in the ball.  A ball whose entry and neighbours have
  not moved is left as it is.
* A part less than half as far from its entry as the nearest neighbour lies in
  the *stable core* and keeps its entry without a comparison.
* The others lie in *rings*: one beyond half the distance of m neighbours is
  compared with these m and no others.

Distances and means are exact integers (see :mod:`.vectors`), so the result is
that of comparing everything.  Of equally near entries the first is taken.
Each round reads the vectors twice and shuffles one row per entry and component
from each task; codebooks and radii are all that the driver holds.

Vectors that are null, of another length or hold null, NaN or infinite
components are left out; rows repeating an id are coded one by one.  An empty
table stays empty.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import lists, matrix, usable, whole, written

CHUNK = 2048


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, all of them compared."""
    own = np.empty(len(parts), dtype=np.int64)
    for at in range(0, len(parts), CHUNK):
        away = np.zeros((len(parts[at:at + CHUNK]), len(entries)), dtype=np.int64)
        for x, e in zip(parts[at:at + CHUNK].T, entries.T):
            away += (x[:, None] - e) ** 2
        own[at:at + CHUNK] = away.argmin(axis=1)
    return own


class Balls:
    """The entries of one codebook with the neighbours of each, nearest first."""

    def __init__(self, entries: np.ndarray, before: np.ndarray, radius: np.ndarray) -> None:
        """``radius`` holds the squared distance of the farthest part from each entry ``before`` it moved."""
        self.entries = entries
        shift = ((entries - before) ** 2).sum(axis=1)
        reach = np.array([(isqrt(int(r)) + isqrt(int(s)) + 2) ** 2 for r, s in zip(radius, shift)])
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        near = apart <= 4 * reach[:, None]
        np.fill_diagonal(near, False)
        near &= ((shift > 0) | (near & (shift > 0)).any(axis=1))[:, None]
        order = np.argsort(np.where(near, apart, np.iinfo(np.int64).max), axis=1, kind="stable")
        count = near.sum(axis=1)
        self.first = np.concatenate([[0], np.cumsum(count)])
        self.neighbours = np.concatenate([o[:n] for o, n in zip(order, count)])
        # distances of all balls in one ascending list, so that one search finds the ring of any part
        self.step = int(apart.max()) + 2
        self.rings = np.concatenate([a[o[:n]] for a, o, n in zip(apart, order, count)]) + np.repeat(np.arange(len(entries)), count) * self.step

    def reassign(self, parts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, int]:
        """The nearest entry of each part, given the one before, and the number of comparisons."""
        distance = ((parts - self.entries[own]) ** 2).sum(axis=1)
        reached = np.minimum(4 * distance, self.step - 1) + own * self.step
        rivals = np.searchsorted(self.rings, reached, side="right") - self.first[own]
        ringed = np.flatnonzero(rivals)
        if not len(ringed):
            return own, 0
        count = rivals[ringed]
        begin = np.cumsum(count) - count
        part = np.repeat(ringed, count)
        rival = self.neighbours[np.arange(count.sum()) - np.repeat(begin - self.first[own[ringed]], count)]
        away = ((parts[part] - self.entries[rival]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(away, begin)
        first = np.minimum.reduceat(np.where(away == np.repeat(least, count), rival, len(self.entries)), begin)
        moved = own.copy()
        nearer = (least < distance[ringed]) | ((least == distance[ringed]) & (first < own[ringed]))
        moved[ringed[nearer]] = first[nearer]
        return moved, int(count.sum())


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, parts).astype(np.int64)


def _bytes(codes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())


def _moved_entries(coded: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each entry at the rounded-down mean of its parts, and the squared radius of its ball before that."""
    parts, entries, width = books.shape

    def sums(batches):
        n, far = np.zeros((parts, entries), dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        total = np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            x, codes = matrix(batch.column(0), parts, width), _codes(batch.column(1), parts)
            for p in range(parts):
                own = codes[:, p]
                n[p] += np.bincount(own, minlength=entries)
                np.add.at(total[p], own, x[:, p])
                np.maximum.at(far[p], own, ((x[:, p] - books[p][own]) ** 2).sum(axis=1))
        part, entry = np.nonzero(n)
        used = len(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, width)), pa.array(np.repeat(entry, width)), pa.array(np.tile(np.arange(width), used)),
             pa.array(np.repeat(n[part, entry], width)), pa.array(total[part, entry].ravel()), pa.array(np.repeat(far[part, entry], width))],
            names=["part", "entry", "at", "n", "total", "far"])

    found = (coded.select("components", "codes")
             .mapInArrow(sums, "part long, entry long, at long, n long, total long, far long")
             .groupBy("part", "entry", "at").agg(F.sum("n"), F.sum("total"), F.max("far")).toArrow())
    part, entry, at, n, total, far = (c.to_numpy() for c in found.columns)
    moved, radius = books.copy(), np.zeros((parts, entries), dtype=np.int64)
    moved[part, entry, at] = total // n
    radius[part, entry] = far
    return moved, radius


@dataclass(frozen=True)
class VectorCodes:
    """``coded`` has the kept columns, ``codes`` (one byte per part) and the squared ``error``;
    ``books`` the entries by part."""

    coded: DataFrame
    books: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components of all entries."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, size: int = 64,
                   scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()) -> VectorCodes:
    """Code vectors of ``size`` components by ``parts`` codebooks of at most ``entries`` (256 or fewer) entries.

    Codebooks start as the parts of the vectors with the smallest ids, and move
    ``rounds`` times to the means of their parts; an unused entry stays.
    """
    if size % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the size of the vectors, and a code has one byte per part")
    width = size // parts
    kept = embeddings.where(usable(F.col(vector), size)).select(
        F.struct(F.col(vec_id).alias("vec_id"), *keep).alias("row"), F.col(vector).alias("vector"))
    first = kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        empty = kept.select("row.*", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(empty, np.zeros((parts, 0, width), dtype=np.int64))
    start = whole(first["vector"].combine_chunks(), size, scale).reshape(-1, parts, width).transpose(1, 0, 2)
    row_type = kept.schema["row"].dataType.simpleString()

    def assign(batches):
        for batch in batches:
            x = whole(batch.column(1), size, scale)
            codes = np.stack([nearest_entries(part, start[p]) for p, part in enumerate(x.reshape(-1, parts, width).transpose(1, 0, 2))], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(x), _bytes(codes)], names=["row", "components", "codes"])

    columns = f"row {row_type}, components array<int>, codes binary"
    coded = written(kept.mapInArrow(assign, columns), "vector-codes")
    books = start
    for _ in range(rounds):
        moved, radius = _moved_entries(coded, books)
        balls = [Balls(*book) for book in zip(moved, books, radius)]

        def reassign(batches, balls=balls):
            for batch in batches:
                x, codes = matrix(batch.column(1), parts, width), _codes(batch.column(2), parts)
                codes = np.stack([ball.reassign(x[:, p], codes[:, p])[0] for p, ball in enumerate(balls)], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], _bytes(codes)], names=["row", "components", "codes"])

        coded = written(coded.mapInArrow(reassign, columns), "vector-codes")
        books = moved

    def errors(batches):
        for batch in batches:
            x, codes = matrix(batch.column(1), parts, width), _codes(batch.column(2), parts)
            error = ((x - books[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(error)], names=["row", "codes", "error"])

    return VectorCodes(coded.mapInArrow(errors, f"row {row_type}, codes binary, error long").select("row.*", "codes", "error"), books)


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the errors summed over rows of equal label, null being one too (null beyond 64 bits).

    Sums are taken before the join, so a frequent label is not gathered.
    """
    totals = coded.groupBy(F.col(label).alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")

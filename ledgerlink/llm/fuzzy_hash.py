"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over the last seven bytes of the text, and a chunk ends wherever
it is a multiple of the block size, so an edit moves only the boundaries near
it.  Each chunk adds one character to the signature.  The block size is the
smallest power of two that gives at most 64 chunks; a second signature is made
at twice that size, so that texts whose sizes differ by one step can still be
compared.  A fingerprint reads ``size:signature:signature at twice the size``.

Equal texts have equal fingerprints.  Null counts as empty: ``1::``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import seeds

CHUNKS = 64
_REACH = 7
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_KEYS = (seeds(256, 1000) >> np.uint64(32)).astype(np.uint32)
_PLACES = (seeds(_REACH, 2000) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SPREAD = np.uint32(0x9E3779B1)


def rolling_hash(octets: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last seven bytes, at every byte."""
    keys = _KEYS[octets]
    rolled = keys * _PLACES[0]
    for back in range(1, min(_REACH, len(keys))):
        rolled[back:] += keys[:-back] * _PLACES[back]
    rolled ^= rolled >> np.uint32(15)
    rolled *= _SPREAD
    return rolled ^ (rolled >> np.uint32(13))


def _letters(sums: np.ndarray) -> str:
    return _LETTERS[(sums * _SPREAD) >> np.uint32(26)].tobytes().decode("ascii")


def fingerprint(text: bytes) -> str:
    """The fingerprint of one UTF-8 text."""
    if not text:
        return "1::"
    rolled = rolling_hash(np.frombuffer(text, dtype=np.uint8))
    ends, step = np.arange(len(rolled)), 0
    while len(ends) >= CHUNKS and step < 32:
        step += 1
        ends = ends[(rolled[ends] & np.uint32((1 << step) - 1)) == 0]
    starts = np.concatenate(([0], ends + 1))
    starts = starts[starts < len(rolled)]
    sums = np.add.reduceat(rolled, starts, dtype=np.uint32)
    wide = np.concatenate(([True], (rolled[starts[1:] - 1] & np.uint32((2 << step) - 1)) == 0))
    return f"{1 << step}:{_letters(sums)}:{_letters(np.add.reduceat(sums, np.flatnonzero(wide), dtype=np.uint32))}"


def add_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``texts`` maps old names to new ones."""
    source = rows.select(*[F.col(c).cast("binary").alias(texts[c]) if c in texts else F.col(c) for c in rows.columns])
    new = set(texts.values())

    def scan(batches):
        for batch in batches:
            columns = [pa.array([fingerprint(t.as_py() or b"") for t in column], pa.string()) if name in new else column
                       for name, column in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return source.mapInArrow(scan, ", ".join(
        f"`{f.name}` {'string' if f.name in new else f.dataType.simpleString()}" for f in source.schema))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: one less the edit distance of two signatures over the longer
    one's length, at a block size both have; 0 if they have none in common."""
    (a_size, a_one, a_two), (b_size, b_one, b_two) = (
        [F.split_part(f, F.lit(":"), F.lit(i)) for i in (1, 2, 3)] for f in (a, b))
    a_size, b_size = a_size.cast("long"), b_size.cast("long")

    def near(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y), F.lit(1))
        return 1 - F.levenshtein(x, y) / longest

    return (F.when(a == b, 1.0).when(a_size == b_size, near(a_one, b_one))
            .when(a_size == 2 * b_size, near(a_one, b_two))
            .when(b_size == 2 * a_size, near(a_two, b_one)).otherwise(0.0))

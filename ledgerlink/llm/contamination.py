"""Benchmark decontamination by winnowing.

A window is ``window`` consecutive words of a benchmark item; a shorter item is
one window.  Winnowing represents each window by the smallest hash among the
``gram``-word shingles inside it.  Equal windows have equal shingles, so every
shared span of a window's length shares a fingerprint: nothing is missed.

1. The benchmark's windows and fingerprints are written once.  The fingerprints
   also set bits in a filter of fixed size (2 MiB, however large the benchmark).
2. One pass over the documents winnows every text and keeps the windows whose
   fingerprint the filter knows; nearly all others stop there.
3. Spark joins the remaining fingerprints with the benchmark's, comparing the
   words of the whole window through a 128-bit digest, and overlapping windows
   extend each other to longer hits.
4. A passage that many items share is one row there, with a key for its list of
   items.  The lists are put together once for each distinct choice of keys, not
   for every document, so a passage that many documents and items have in common
   gives no pairs of the two.

Null and empty texts have no words and no hits.  Rows repeating an id are
reported as one document.  Items without an id mark words but are not listed.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import Words, text_blocks

FILTER_BITS = 24
_CHUNK = 1 << 18
_WINDOWS = "id {id}, n_words long, start int, length int, fingerprint long, words binary"


def _fingerprints(words: Words, length: int, gram: int) -> np.ndarray:
    """The smallest shingle hash in each window of ``length`` words."""
    gram = min(gram, length)
    hashes = words.shingles(gram)
    n = max(0, len(hashes) - (length - gram))
    least = hashes[:n].copy()
    for j in range(1, length - gram + 1):
        np.minimum(least, hashes[j:j + n], out=least)
    return least


def _scan(lengths, gram: int, known=None):
    """An Arrow function listing the windows of each text.

    ``lengths(n)`` names the window lengths for a text of n words when the
    texts are items; for documents ``lengths`` is the list of lengths to look
    for, and ``known`` the filter of the fingerprints worth keeping.  Each
    document also gets a row of its own with a key that no window has.
    """
    def scan(batches):
        for batch in batches:
            ids = batch.column(0)
            for lo, texts in text_blocks(batch.column(1), _CHUNK):
                words = Words(texts)
                counts, owner = words.counts(), words.text_of()
                rows = []
                wanted = sorted({lengths(n) for n in counts.tolist() if n}) if callable(lengths) else lengths
                for length in wanted:
                    prints = _fingerprints(words, length, gram)
                    keep = words.within(length)
                    if callable(lengths):
                        fits = np.array([bool(n) and lengths(n) == length for n in counts.tolist()])
                        keep &= fits[owner[:len(keep)]]
                    if known is not None:
                        slot = prints >> np.uint64(64 - FILTER_BITS)
                        keep &= (known.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                    for i in np.flatnonzero(keep).tolist():
                        span = words.data[words.starts[i]:words.ends[i + length - 1]]
                        key = blake2b(b" ".join(span.split()), digest_size=16).digest()
                        rows.append((int(owner[i]), int(i - words.bounds[owner[i]]), length,
                                     int(prints[i].view(np.int64)), key))
                if known is not None:
                    rows += [(d, None, None, None, b"text %d %d" % (lo + d, n))
                             for d, n in enumerate(counts.tolist())]
                if rows:
                    at, start, length, prints, keys = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([lo + d for d in at], pa.int64())),
                         pa.array(counts[list(at)], pa.int64()), pa.array(start, pa.int32()),
                         pa.array(length, pa.int32()), pa.array(prints, pa.int64()),
                         pa.array(keys, pa.binary())],
                        names=["id", "n_words", "start", "length", "fingerprint", "words"])
    return scan


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = 13, gram: int = 5) -> DataFrame:
    """Every window of every item: (item_id, length, fingerprint, words)."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).cast("binary").alias("text"))
    found = items.mapInArrow(_scan(lambda n: min(n, window), gram),
                             _WINDOWS.format(id=items.schema["id"].dataType.simpleString()))
    return (found.select(F.col("id").alias("item_id"), "length", "fingerprint", "words").distinct())


def _filter(windows: DataFrame) -> np.ndarray:
    """The filter as 64-bit words; its size depends on FILTER_BITS alone."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    filled = (windows.select(F.shiftright(slot, 6).alias("at"),
                             F.expr(f"shiftleft(1L, int(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63))").alias("bit"))
              .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bits.view(np.uint64)


def shared_windows(windows: DataFrame) -> DataFrame:
    """One row per distinct window: (words, found, items, listing), ``found`` being its
    length and ``listing`` a key that windows of the same items share."""
    items = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    return (windows.groupBy("words").agg(F.first("length").alias("found"), items.alias("items"))
            .withColumn("listing", F.md5(F.to_json("items").cast("binary"))))


def benchmark_hits(documents: DataFrame, windows: DataFrame, shared: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", gram: int = 5) -> DataFrame:
    """One row per document and benchmark window in it: (doc_id, n_words, start, length, listing).

    Documents without a hit have one row whose ``start`` is null.
    """
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    known = documents.sparkSession.sparkContext.broadcast(_filter(windows))
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    found = texts.mapInArrow(_scan(lengths, gram, known),
                             _WINDOWS.format(id=texts.schema["id"].dataType.simpleString()))
    return (found.join(shared.select("words", "found", "listing"), "words", "left")
            .where("found is not null or start is null")
            .select(F.col("id").alias("doc_id"), "n_words", "start", "length", "listing"))


def _with_items(found: DataFrame, shared: DataFrame, about: dict[str, Column]) -> DataFrame:
    """Replace ``listings`` by the columns ``about`` the items they stand for."""
    lists = shared.select("listing", "items").dropDuplicates(["listing"])
    items = F.array_sort(F.collect_set("item"))
    known = (found.where(F.size("listings") > 0).select("listings").distinct()
             .select("listings", F.explode("listings").alias("listing")).join(lists, "listing")
             .select("listings", F.explode_outer("items").alias("item"))
             .groupBy("listings").agg(items.alias("items")).select("listings", *[c.alias(n) for n, c in about.items()]))
    none = F.array().cast("array<string>")
    clean = (found.where(F.size("listings") == 0).withColumn("items", none)
             .select("*", *[c.alias(n) for n, c in about.items() if n != "items"]))
    return (found.where(F.size("listings") > 0).join(known, "listings")
            .unionByName(clean if "items" in about else clean.drop("items")).drop("listings"))


def contamination(documents: DataFrame, benchmark: DataFrame, share: float = 0.05, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13,
                  gram: int = 5, about: dict[str, Column] | None = None) -> DataFrame:
    """Per document its words, the words inside benchmark windows, the items
    they come from, and whether they make up ``share`` of the text or more.

    ``about`` names other columns to return instead of ``items``, as expressions of
    it; they are worked out once for all documents with the same items.  If it is
    empty, no items are looked up.
    """
    about = {"items": F.col("items")} if about is None else about
    windows = cut_lineage(benchmark_windows(benchmark, item_id, item_text, window, gram))
    shared = cut_lineage(shared_windows(windows))
    hits = benchmark_hits(documents, windows, shared, doc_id, text, gram)
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.max(end).over(before)))
    found = (hits.withColumn("fresh", F.coalesce(covered, F.lit(0)).cast("long"))
             .groupBy("doc_id")
             .agg(F.max("n_words").alias("n_words"), F.sum("fresh").alias("n_hit"),
                  F.array_sort(F.collect_set("listing")).alias("listings"))
             .withColumn("contaminated", (F.col("n_hit") > 0)
                         & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(10,6)"))))
    return _with_items(cut_lineage(found), shared, about) if about else found.drop("listings")

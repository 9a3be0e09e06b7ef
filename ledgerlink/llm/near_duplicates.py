"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles, weighted by TF-IDF.
Two documents are duplicates if the weighted Jaccard similarity of their sets is
``similarity`` or more.

1. Improved consistent weighted sampling draws ``bands`` x ``rows`` samples from
   each set; two sets agree on a sample with a probability equal to their
   similarity.  Documents that agree on all samples of a band share its bucket.
2. Texts with the same words are one member from here on, however many copies.
3. In each bucket all members are compared with a few of them: first by their
   samples, then, if those leave a link possible, exactly.  This joins up most of
   a group of near copies without expanding it into pairs.
4. Where a bucket still holds several groups, every member outside its largest
   group is compared with all members, block by block.  A block yields only the
   links that join groups up, so their number grows with the members.
5. Linked documents form a group, named by its smallest id.

Document frequencies are counted for all shingles, hashed to a fixed number of
features.  Copies of a text count as one document there: otherwise the text that
a large group of near copies shares would weigh little and each copy's edits
much, which would break the group up.

Texts of fewer than five words are one shingle.  Null counts as empty, and texts
without any words are duplicates only if they are equal.  Rows repeating an id
are one document.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import Words, mix, seeds, text_blocks

SHINGLE = 5
BANDS, ROWS = 16, 4
_KEEP = np.uint64((1 << 48) - 1)
_CHUNK = 1 << 18
_HELD = 1 << 21
_HEADS = 4
_BLOCK_TEXTS, _BLOCK_BYTES = 512, 4 << 20
_COLUMNS = 2048
FEATURE_BITS = 20
_LEAST = 4
_KNOWN_GROUPS = 1 << 17
_ONE = 1 << 16
_PART = 4096


def _quantiles(n: int = 1 << 16) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, whose tail is (1 + x) exp(-x)."""
    tail = 1 - (np.arange(n) + 0.5) / n
    x = -np.log(tail) + 1
    for _ in range(60):
        x = np.maximum(x - ((1 + x) * np.exp(-x) - tail) / (-x * np.exp(-x)), 1e-9)
    return x


_GAMMA = _quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


class WeightedShingles:
    """The weighted shingles of a block of texts: ``hashes``, how often each occurs
    (``times``), ``weights``, and where each text's shingles begin and end (``bounds``)."""

    def __init__(self, texts: list[bytes | None], idf: tuple[np.ndarray, np.ndarray, float]) -> None:
        self.words = words = Words(texts)
        counts = words.counts()
        keep = np.flatnonzero(words.within(SHINGLE))
        owner, found = words.text_of()[keep], words.shingles(SHINGLE)[keep]
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        if len(short):
            whole = [blake2b(b" ".join(self.text(d).split()), digest_size=8).digest() for d in short]
            owner = np.concatenate((owner, short))
            found = np.concatenate((found, np.frombuffer(b"".join(whole), dtype=np.uint64)))
        keys = (owner.astype(np.uint64) << np.uint64(48)) | (found & _KEEP)
        keys, times = np.unique(keys, return_counts=True)
        self.hashes, self.times = keys & _KEEP, times
        self.bounds = np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1).astype(np.uint64))
        known, weights, rare = idf
        self.weights = times * rare
        if len(known):
            features = self.features().astype(known.dtype)
            at = np.minimum(np.searchsorted(known, features), len(known) - 1)
            self.weights = np.where(known[at] == features, times * weights[at], self.weights)

    def features(self) -> np.ndarray:
        """The feature that counts the documents of each shingle."""
        return self.hashes >> np.uint64(48 - FEATURE_BITS)

    def least(self) -> np.ndarray:
        """``_LEAST`` min-hashes of each text that has shingles; copies share most of theirs."""
        starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        return np.stack([np.minimum.reduceat(mix(self.hashes ^ seed), starts) if len(starts) else np.empty(0, np.uint64)
                         for seed in seeds(_LEAST, 7000)], axis=1)

    def text(self, d: int) -> bytes:
        """The normalised words of text ``d``."""
        first, last = self.words.bounds[d], self.words.bounds[d + 1]
        return self.words.data[self.words.starts[first]:self.words.ends[last - 1]] if last > first else b""


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples of each set; set i begins at ``starts[i]``.

    For each element and sample, r and c are Gamma(2, 1) and b uniform, all
    derived from the element's hash; the element with the least
    ln a = ln c - r (t + 1 - b), where t = floor(ln w / r + b), is the sample (element, t).
    """
    mixed, logs = mix(hashes), np.log(weights).astype(np.float32)
    low = mixed & np.uint64(0xFFFFFFFF)
    out = np.empty((len(starts), n), dtype=np.uint64)
    for k, seed in enumerate(seeds(n, 5000) | np.uint64(1)):
        drawn = mixed * seed
        drawn ^= drawn >> np.uint64(29)
        parts = drawn.view(np.uint16).reshape(-1, 4)
        r = _GAMMA[parts[:, 0]]
        b = parts[:, 1] * np.float32(1 / 65536)
        t = np.floor(logs / r + b)
        a = _LOG_GAMMA[parts[:, 2]] - r * (t + np.float32(1) - b) + np.float32(256)
        order = a.view(np.uint32).astype(np.uint64) << np.uint64(32)
        name = low ^ ((t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF))
        out[:, k] = np.minimum.reduceat(order | name, starts) & np.uint64(0xFFFFFFFF)
    return out


def _band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.tile(seeds(bands, 9000), (len(samples), 1))
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + samples[:, row::rows])
    return keys.view(np.int64)


def _signatures(idf, bands: int, rows: int):
    def sign(batches):
        for batch in batches:
            ids = batch.column(0)
            for lo, texts in text_blocks(batch.column(1), _CHUNK):
                hi = lo + len(texts)
                sets = WeightedShingles(texts, idf.value)
                filled = np.flatnonzero(np.diff(sets.bounds))
                keys, sketches = [None] * (hi - lo), [None] * (hi - lo)
                if len(filled):
                    samples = weighted_samples(sets.hashes, sets.weights, sets.bounds[filled], bands * rows)
                    for d, row, sample in zip(filled.tolist(), _band_keys(samples, bands, rows), samples.astype(np.uint8)):
                        keys[d], sketches[d] = row, sample.tobytes()
                same = [blake2b(b" ".join(sets.text(d).split()) if keys[d] is not None else b"\0" + (texts[d] or b""),
                                digest_size=16).digest() for d in range(hi - lo)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, hi - lo), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(sketches, pa.binary())],
                    names=["id", "same", "keys", "sketch"])
    return sign


_UNWEIGHTED = np.empty(0, np.uint64), np.empty(0), 1.0


def _min_hashes(batches):
    for batch in batches:
        for _, texts in text_blocks(batch.column(0), _CHUNK):
            least = WeightedShingles(texts, _UNWEIGHTED).least()
            yield pa.RecordBatch.from_arrays([pa.array(least.ravel().view(np.int64))], names=["least"])


def _feature_counts(groups):
    """Documents per feature in units of 1 / ``_ONE``, in parts of ``_PART`` features; part -1 counts all documents.

    ``groups`` holds the min-hashes that many documents share, and how many.  The
    second largest number of a text's own tells how many copies it has, since a
    single passage that it has in common with others rarely gives two of them.
    """
    def count(batches):
        shared, sizes = groups.value
        counts, documents = np.zeros(1 << FEATURE_BITS, dtype=np.int64), 0
        for batch in batches:
            for _, texts in text_blocks(batch.column(0), _CHUNK):
                sets = WeightedShingles(texts, _UNWEIGHTED)
                least = sets.least()
                copies = np.ones(least.shape, dtype=np.int64)
                if len(shared):
                    at = np.minimum(np.searchsorted(shared, least), len(shared) - 1)
                    copies = np.where(shared[at] == least, sizes[at], 1)
                share = np.maximum(1, _ONE // np.sort(copies, axis=1)[:, -2])
                lengths = np.diff(sets.bounds)
                np.add.at(counts, sets.features().astype(np.int64), np.repeat(share, lengths[lengths > 0]))
                documents += int(share.sum())
        parts = counts.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()], pa.int32()),
                                          pa.array([np.array([documents]), *parts[used]], pa.list_(pa.int64()))], names=["part", "counts"])
    return count


def _add_up(part: pa.Table) -> pa.Table:
    total = sum(counts.values.to_numpy() for counts in part["counts"])
    return pa.table({"part": part["part"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})


def inverse_frequencies(texts: DataFrame, common: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Features of shingles with their weights, and the weight of all others.

    The weight is ln(1 + documents / documents with the shingle), where a group of
    copies counts as about one document; groups of less than 1 / ``_KNOWN_GROUPS``
    of all documents may count in full.  Shingles in fewer than ``common`` of all
    documents weigh as much as those in as many.
    """
    spark, content = texts.sparkSession, texts.select("text")
    least = max(1, texts.count() // _KNOWN_GROUPS)
    shared = (content.mapInArrow(_min_hashes, "least long").groupBy("least").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > least).toArrow())
    keys = shared["least"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    groups = spark.sparkContext.broadcast((keys[order], shared["n"].to_numpy()[order]))
    schema = "part int, counts array<long>"
    found = content.mapInArrow(_feature_counts(groups), schema).groupBy("part").applyInArrow(_add_up, schema).toArrow()
    parts = dict(zip(found["part"].to_pylist(), (counts.values.to_numpy() for counts in found["counts"])))
    documents = max(1, int(parts.pop(-1, [0])[0]))
    counts = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    for part, values in parts.items():
        counts[part * _PART:(part + 1) * _PART] = values
    fewest = max(_ONE, common * documents)
    known = np.flatnonzero(counts > fewest)
    return known.astype(np.uint32), np.log1p(documents / counts[known]).astype(np.float32), float(np.log1p(documents / fewest))


def _distances(idf):
    """Weighted Jaccard distance of each pair of texts; texts met lately are not weighed again."""
    def compare(batches):
        known, held = {}, 0
        for batch in batches:
            result = []
            for texts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                for text in texts:
                    if text not in known:
                        if held > _HELD:
                            known, held = {t: known[t] for t in texts if t in known}, 0
                        weighed = WeightedShingles([text], idf.value)
                        known[text] = weighed.hashes, weighed.weights, weighed.weights.sum()
                        held += len(weighed.hashes)
                (one, weights, total), (two, others, sum_two) = known[texts[0]], known[texts[1]]
                at = np.minimum(np.searchsorted(one, two), len(one) - 1)
                both = one[at] == two
                shared = np.minimum(weights[at[both]], others[both]).sum()
                result.append(1 - shared / (total + sum_two - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(result, pa.float64())],
                                             names=["head", "id", "distance"])
    return compare


def _likely(similarity: float):
    """Pairs whose sketches, one byte per sample, agree about as often as links do.

    The bound is four standard deviations below the expected number.
    """
    def keep(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
                        for column in batch.columns[2:])
            n = one.shape[1]
            least = n * similarity - 4 * np.sqrt(n * similarity * (1 - similarity))
            yield batch.select([0, 1]).filter(pa.array((one == two).sum(axis=1) >= least))
    return keep


def similarities(sets: WeightedShingles, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text of ``one`` (rows) with each of ``two`` (columns).

    A shingle that occurs k times counts as k elements of its weight for a single
    time.  What two texts share is then a product of matrices.
    """
    n = len(sets.bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(sets.bounds))
    totals = np.bincount(owner, sets.weights, minlength=n)
    nth = np.arange(sets.times.sum()) - np.repeat(np.cumsum(sets.times) - sets.times, sets.times)
    elements = mix(np.repeat(mix(sets.hashes), sets.times) + nth.astype(np.uint64))
    owner, weights = np.repeat(owner, sets.times), np.repeat(sets.weights / sets.times, sets.times)
    places = np.full((2, n), -1)
    places[0, one], places[1, two] = np.arange(len(one)), np.arange(len(two))
    rows, columns = places[:, owner]
    common = np.intersect1d(elements[rows >= 0], elements[columns >= 0])
    shared = np.zeros((len(one), len(two)))
    if len(common):
        at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        order = np.flatnonzero(common[at] == elements)
        order = order[np.argsort(at[order], kind="stable")]
        at, rows, columns, weights = at[order], rows[order], columns[order], weights[order]
        for first in range(0, len(common), _COLUMNS):
            part = slice(*np.searchsorted(at, (first, first + _COLUMNS)))
            left, right = np.zeros((len(one), _COLUMNS)), np.zeros((len(two), _COLUMNS))
            for matrix, place, value in ((left, rows[part], weights[part]), (right, columns[part], np.ones(len(at[part])))):
                inside = place >= 0
                matrix[place[inside], at[part][inside] - first] = value[inside]
            shared += left @ right.T
    return shared / (totals[one][:, None] + totals[two] - shared)


def _joining_links(idf, similarity: float):
    """Links between a block's ``outside`` texts and its others that join groups up."""
    def join_up(block: pa.Table) -> pa.Table:
        outside = block["outside"].to_numpy()
        one, two = np.flatnonzero(outside), np.flatnonzero(~outside)
        near = similarities(WeightedShingles(block["text"].to_pylist(), idf.value), one, two) >= similarity - 1e-9
        _, group = np.unique(block["group"].to_numpy(), return_inverse=True)
        heads, ids = [], []
        for text, row in zip(one, near):
            linked = two[row]
            linked = linked[group[linked] != group[text]]
            others, first = np.unique(group[linked], return_index=True)
            heads += [text] * len(first)
            ids += linked[first].tolist()
            if len(others):
                group[np.isin(group, others)] = group[text]
        names = block["id"].combine_chunks()
        return pa.table({"head": names.take(pa.array(heads, pa.int64())), "id": names.take(pa.array(ids, pa.int64()))})
    return join_up


def _links_between_groups(members: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """Links (head, id) that join up the groups within each bucket.

    ``members`` has one row (key, id, group) per bucket and member.
    """
    kind = members.schema["id"].dataType.simpleString()
    groups = (members.join(texts.select("id", F.length("text").alias("bytes")), "id")
              .groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))
    def blocks_of(n, size):
        return F.greatest(F.lit(1), F.ceil(n / _BLOCK_TEXTS), F.ceil(size / _BLOCK_BYTES)).cast("long")
    sizes = (groups.groupBy("key").agg(F.max(F.struct("n", "group", "bytes")).alias("main"),
                                       F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
             .where(F.col("n") > F.col("main.n"))
             .select("key", F.col("main.group").alias("main"), blocks_of(F.col("n"), F.col("bytes")).alias("across"),
                     blocks_of(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("down")))
    placed = members.join(sizes, "key")
    def block(count):
        return F.pmod(F.xxhash64("id"), F.col(count))
    def each(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    rows = placed.where("group != main").select(
        "key", block("down").alias("row"), each("across").alias("column"), F.lit(True).alias("outside"), "id", "group")
    columns = placed.select(
        "key", each("down").alias("row"), block("across").alias("column"), F.lit(False).alias("outside"), "id", "group")
    return (rows.union(columns).join(texts, "id").groupBy("key", "row", "column")
            .applyInArrow(_joining_links(idf, similarity), f"head {kind}, id {kind}"))


def _links(members: DataFrame, sketches: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """Links (head, id) that connect every two similar members of a bucket.

    ``members`` has one row (key, id) per bucket and member.
    """
    kind = members.schema["id"].dataType.simpleString()
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(members.join(sizes, "key").join(sketches, "id"))
    held = cut_lineage(texts.join(members.select("id").distinct(), "id").distinct())
    # buckets of about the same size draw the same members; small ones draw all
    room = F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("long")
    heads = (members.where(F.pmod(F.xxhash64("id"), room) < _HEADS)
             .select("key", F.col("id").alias("head"), F.col("sketch").alias("drawn")))
    likely = (members.join(heads, "key").where("id != head")
              .select(F.least("id", "head").alias("one"), F.greatest("id", "head").alias("two"), "sketch", "drawn")
              .mapInArrow(_likely(similarity), f"one {kind}, two {kind}").distinct())
    links = cut_lineage(
        likely.join(held.select(F.col("id").alias("two"), F.col("text").alias("other")), "two")
        .join(held.select(F.col("id").alias("one"), F.col("text").alias("text")), "one")
        .select("one", "two", "text", "other")
        .mapInArrow(_distances(idf), f"head {kind}, id {kind}, distance double")
        .where(F.col("distance") <= 1 - similarity + 1e-9).select("head", "id"))
    large = members.where(room > _HEADS).select("key", "id")  # the other buckets have drawn all their members
    if large.isEmpty():
        return links
    grouped = cut_lineage(large.join(connected_groups(links), "id", "left")
                          .select("key", "id", F.coalesce("group", "id").alias("group")))
    return links.union(_links_between_groups(grouped, held, idf, similarity))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to: (id, group).

    Every id takes the smallest group among its neighbours, and then its
    group's group, until nothing changes.
    """
    edges = cut_lineage(links.select("head", "id").union(links.select("id", "head")).distinct())
    groups = cut_lineage(edges.groupBy("id").agg(F.least("id", F.min("head")).alias("group")))
    while True:
        nearest = (edges.join(groups.select(F.col("id").alias("head"), "group"), "head")
                   .groupBy("id").agg(F.min("group").alias("near")))
        joined = groups.join(nearest, "id").select("id", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jumped = joined.join(groups.select(F.col("id").alias("group"), F.col("group").alias("further")), "group", "left")
        updated = cut_lineage(jumped.select("id", "old", F.least("group", F.coalesce("further", "group")).alias("group")))
        if updated.where("group != old").isEmpty():
            return updated.select("id", "group")
        groups = updated.select("id", "group")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS,
                          common: float = 0.0) -> DataFrame:
    """One row per document: (doc_id, group_id), the smallest id of its group."""
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    idf = spark.sparkContext.broadcast(inverse_frequencies(texts, common))
    kind = texts.schema["id"].dataType.simpleString()
    signed = cut_lineage(texts.mapInArrow(_signatures(idf, bands, rows), f"id {kind}, same binary, keys array<long>, sketch binary"))
    copies = signed.groupBy("same").agg(F.min("id").alias("first"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"))
    members = copies.where("keys is not null").select(F.explode("keys").alias("key"), F.col("first").alias("id"))
    groups = connected_groups(
        _links(members, copies.select(F.col("first").alias("id"), "sketch"), texts, idf, similarity)) if not members.isEmpty() else None
    firsts = signed.join(copies.select("same", "first"), "same").select("id", "first")
    if groups is None:
        return firsts.groupBy(F.col("id").alias("doc_id")).agg(F.min("first").alias("group_id"))
    return (firsts.join(groups.select(F.col("id").alias("first"), "group"), "first", "left")
            .groupBy(F.col("id").alias("doc_id"))
            .agg(F.min(F.coalesce("group", "first")).alias("group_id")))

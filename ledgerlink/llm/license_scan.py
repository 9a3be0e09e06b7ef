"""License statements in text, by an exact set-similarity join.

A template is a wording of L words.  A *block* is any L consecutive words of a
document, or the whole of a shorter one.  The join finds every block that holds
a given share of a template's distinct words, without comparing the rest:

* *Frequency order.*  Template words are ordered by how often they occur in all
  documents, rarest first.
* *Prefix filter.*  If n of m words must be shared, one of the m - n + 1 rarest
  is; only blocks around these words are looked at.
* *Positional filter.*  Where the i-th word is the rarest shared one, no more
  than m - i can be shared, and only words from there on count.
* *Length filter.*  A block with fewer template words than must be shared is out.

What is left is counted exactly.  Phrases are templates whose words must all be
there, and then in order.  Of overlapping blocks of one notice the best is
reported, the first of equally good ones; phrases are reported at every place.

The templates are small reference data held by every task, so texts are neither
shuffled nor joined in pairs.  Null, empty and wordless texts have no blocks;
rows repeating an id are reported one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_notices import NOTICES, PHRASES
from .words import Words, blocks

_BLOCKS = "array<struct<label: string, phrase: boolean, start: int, end: int, shared: double>>"
_BLOCKS_ARROW = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int32()),
                                    ("end", pa.int32()), ("shared", pa.float64())]))


class Vocabulary:
    """The distinct words of all templates, by hash."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[self.hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words and which words they are."""
        at = np.flatnonzero(self.likely[hashes >> np.uint64(48)])
        if not len(self.hashes):
            return at, at
        word = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[word] == hashes[at]
        return at[known], word[known]


@dataclass(frozen=True)
class Template:
    """``ordered`` holds its distinct words, rarest first; ``needed`` of them must be shared."""

    label: str
    phrase: bool
    wording: np.ndarray
    ordered: np.ndarray
    needed: int


def _runs(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers in ranges with ends included, each once."""
    count = np.maximum(0, last - first + 1)
    return np.unique(np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count))


def _candidates(template: Template, at: np.ndarray, word: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Starts of blocks that pass the filters.

    ``at`` and ``word`` list the template's words in the texts; ``lows`` and
    ``highs`` the first and last block start in the text around each.
    """
    length, m = len(template.wording), len(template.ordered)
    found, seen = [], np.zeros(0, dtype=np.int64)
    rank = np.empty(int(template.ordered.max()) + 1, dtype=np.int64)
    rank[template.ordered] = np.arange(m)
    order = rank[word]
    for i in range(m - template.needed + 1):
        here = np.flatnonzero(order == i)
        if len(here):
            starts = _runs(np.maximum(at[here] - length + 1, lows[here]), np.minimum(at[here], highs[here]))
            starts = np.setdiff1d(starts, seen, assume_unique=True)
            seen = np.union1d(seen, starts)
            later = at[order >= i]
            found.append(starts[np.searchsorted(later, starts + length) - np.searchsorted(later, starts) >= template.needed])
    return np.unique(np.concatenate(found)) if found else seen


def _shared(starts: np.ndarray, length: int, at: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Distinct template words in each block."""
    same = np.lexsort((at, word))
    before = np.full(len(at), -1, dtype=np.int64)
    again = word[same][1:] == word[same][:-1]
    before[same[1:][again]] = at[same[:-1][again]]
    lo, hi = np.searchsorted(at, starts), np.searchsorted(at, starts + length)
    begin = np.cumsum(hi - lo) - (hi - lo)
    inside = np.arange((hi - lo).sum()) - np.repeat(begin - lo, hi - lo)
    return np.add.reduceat((before[inside] < np.repeat(starts, hi - lo)).astype(np.int64), begin)


def template_blocks(words: Words, templates: list[Template], vocabulary: Vocabulary):
    """Yield (text, label, phrase, start, end, share) for the blocks of a group of texts."""
    at, word = vocabulary.find(words.hashes)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    for template in templates:
        length = len(template.wording)
        member = np.zeros(len(vocabulary.hashes), dtype=bool)
        member[template.ordered[:len(template.ordered) - template.needed + 1]] = True
        near = np.unique(text[member[word]])  # texts with a word of the prefix
        if not len(near):
            continue
        member[template.ordered] = True
        own = member[word] & np.isin(text, near)
        place, which, of = at[own], word[own], text[own]
        # texts lie end to end: a block starts early enough to fit, or with a shorter text
        lows, ends = words.bounds[of], words.bounds[of + 1]
        starts = _candidates(template, place, which, lows, np.maximum(lows, ends - length))
        if not len(starts):
            continue
        owner = np.searchsorted(words.bounds, starts, side="right") - 1
        short = words.bounds[owner + 1] - starts
        shared = np.empty(len(starts), dtype=np.int64)
        for size in np.unique(np.minimum(short, length)):
            rows = np.minimum(short, length) == size
            shared[rows] = _shared(starts[rows], int(size), place, which)
        good = shared >= template.needed
        starts, owner, shared, short = starts[good], owner[good], shared[good], short[good]
        if template.phrase:
            right = short >= length
            for j, expected in enumerate(template.wording):
                right[right] = words.hashes[starts[right] + j] == expected
            starts, owner, shared, short = starts[right], owner[right], shared[right], short[right]
        last = None
        for s, d, n, rest in zip(starts.tolist(), owner.tolist(), shared.tolist(), short.tolist()):
            block = (d, template.label, template.phrase, s - int(words.bounds[d]), s - int(words.bounds[d]) + min(length, rest),
                     n / len(template.ordered))
            if template.phrase:
                yield block
            elif last and last[0] == d and block[3] < last[4]:
                last = max(last, block, key=lambda b: b[5])
            else:
                if last:
                    yield last
                last = block
        if last:
            yield last


def _templates(phrases, notices, share: float) -> tuple[list[tuple[str, bool, np.ndarray, float]], Vocabulary]:
    wordings = [(label, kind, Words([text.encode()]).hashes, least)
                for kind, least, texts in ((True, 1.0, phrases), (False, share, notices)) for label, text in texts]
    wordings = [w for w in wordings if len(w[2])]
    return wordings, Vocabulary(np.concatenate([w[2] for w in wordings] or [np.zeros(0, dtype=np.uint64)]))


def word_frequencies(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts (column ``text``, binary)."""
    def count(batches):
        total = np.zeros(len(vocabulary.hashes), dtype=np.int64)
        for batch in batches:
            content = batch.column(0).to_pylist()
            for lo, hi in blocks(content):
                total += np.bincount(vocabulary.find(Words(content[lo:hi]).hashes)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["word", "n"])

    found = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).toArrow()
    total = np.zeros(len(vocabulary.hashes), dtype=np.int64)
    total[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return total


def find_license_text(documents: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = 0.8,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_words, blocks).

    ``blocks`` lists, by start, the places of ``phrases`` and the blocks that
    hold ``share`` or more of the words of one of ``notices``; both are pairs
    (label, wording).  Starts and ends count words from 0, ends exclusive.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    wordings, vocabulary = _templates(phrases, notices, share)
    often = word_frequencies(texts, vocabulary)
    templates = []
    for label, phrase, hashes, least in wordings:
        distinct = np.unique(vocabulary.find(hashes)[1])
        ordered = distinct[np.lexsort((distinct, often[distinct]))]
        templates.append(Template(label, phrase, hashes, ordered, max(1, ceil(least * len(ordered) - 1e-9))))

    def scan(batches):
        for batch in batches:
            content = batch.column(1).to_pylist()
            for lo, hi in blocks(content):
                words = Words(content[lo:hi])
                found = [[] for _ in range(lo, hi)]
                for d, label, phrase, start, end, part in template_blocks(words, templates, vocabulary):
                    found[d].append({"label": label, "phrase": phrase, "start": start, "end": end, "shared": part})
                for f in found:
                    f.sort(key=lambda b: (b["start"], b["end"], b["label"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(words.counts(), pa.int64()),
                                                  pa.array(found, _BLOCKS_ARROW)], names=["doc_id", "n_words", "blocks"])

    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, blocks {_BLOCKS}")


def license_labels(found: Column) -> Column:
    """Labels of a document's blocks, but for notices that overlap a block sharing more of its own template."""
    def beaten(notice: Column) -> Column:
        return F.exists(found, lambda b: (b["shared"] > notice["shared"]) & (b["start"] < notice["end"]) & (notice["start"] < b["end"]))
    return F.array_sort(F.array_distinct(F.transform(F.filter(found, lambda b: b["phrase"] | ~beaten(b)), lambda b: b["label"])))

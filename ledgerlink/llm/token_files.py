"""Token ids in Parquet, readable in part.

One row per document, in ascending id order over all files.  Token ids are a
list column with dictionary encoding: a vocabulary's ids then take as many bits
as its size needs.  The other columns are delta-encoded.  Row groups and pages
are kept small and files carry page indexes, so that a reader fetches only the
pages of the documents it asks for, or only the small columns.

Null texts count as empty.  Each document ends with ``end_id``.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import blocks

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
PIECES_KEPT = 500_000
PIECES_JOINED = 64
_CUT = re.compile(r" (?<=\S )(?=\S)")


class _Numbers(dict):
    """Numbers pieces as they are first looked up, and lists the new ones.

    A string stands for itself with a space before it, a 1-tuple for the string
    in it.  Strings that a cut at every space gets wrong, because white space
    is at either end, have the number -1.
    """

    new: list[str | tuple[str]] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        if isinstance(piece, str) and (not piece or piece[0].isspace() or piece[-1].isspace()):
            return -1
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    A byte-level tokenizer never joins characters across a single space that
    stands between two other characters, so a text can be cut in front of such
    spaces and the pieces' ids put together again.  The first ``PIECES_KEPT``
    pieces are remembered, later ones only for the texts at hand.
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = self.tokenizer.get_added_tokens_decoder()
        self.widths = np.zeros(max([*self.tokenizer.get_vocab().values(), *added]) + 1, dtype=np.int64)
        for token, number in self.tokenizer.get_vocab().items():  # one character stands for each byte
            self.widths[number] = len(token.encode() if number in added else token)
        self.numbers = _Numbers({None: 0})  # None ends a text
        self.ids = np.array([end_id], dtype=np.int32)
        self.starts, self.sizes = np.array([0]), np.array([1])

    def _number(self, texts: list[str]) -> np.ndarray:
        pieces: list[str | tuple[str] | None] = []
        for text in texts:
            cut = text.split(" ")
            cut[0] = (cut[0],)
            pieces += cut
            pieces.append(None)
        return np.fromiter(map(self.numbers.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def _number_spaced(self, text: str) -> np.ndarray:
        """The same for a text with white space other than single spaces at a cut."""
        first, *others = _CUT.split(text)
        return np.array([self.numbers[p] for p in [(first,), *((" " + o,) for o in others), None]])

    def _encode_alone(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has."""
        sizes, ids = [], []
        for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            sizes.append(len(found))
            ids += found.ids
        return np.array(ids, dtype=np.int32), np.array(sizes, dtype=np.int64)

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that begin with a single space and have no white space at their end.

        Many are encoded as one text and told apart by the bytes their ids stand for.
        """
        ids, _ = self._encode_alone(["".join(pieces[i:i + PIECES_JOINED]) for i in range(0, len(pieces), PIECES_JOINED)])
        if not pieces:
            return ids, np.empty(0, dtype=np.int64)
        wanted = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in pieces])
        reached = np.cumsum(self.widths[ids])
        last = np.searchsorted(reached, wanted)
        if last[-1] != len(ids) - 1 or not np.array_equal(reached[last], wanted):
            return self._encode_alone(pieces)  # the vocabulary lacks some bytes
        return ids, np.diff(last, prepend=-1)

    def _learn(self, new: list[str | tuple[str]]) -> None:
        """Keep the ids of pieces numbered lately, in the order of their numbers."""
        inner = np.fromiter((isinstance(p, str) for p in new), dtype=bool, count=len(new))
        joined, joined_sizes = self._encode_joined([" " + p for p in new if isinstance(p, str)])
        alone, alone_sizes = self._encode_alone([p[0] for p in new if not isinstance(p, str)])
        sizes, starts = np.empty(len(new), dtype=np.int64), np.empty(len(new), dtype=np.int64)
        sizes[inner], sizes[~inner] = joined_sizes, alone_sizes
        starts[inner] = len(self.ids) + np.cumsum(joined_sizes) - joined_sizes
        starts[~inner] = len(self.ids) + len(joined) + np.cumsum(alone_sizes) - alone_sizes
        self.starts, self.sizes = np.concatenate((self.starts, starts)), np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, joined, alone))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end id, and where each text ends."""
        known = len(self.numbers), len(self.ids)
        self.numbers.new = new = []
        numbers = self._number(texts)
        if numbers.min() < 0:
            parts = np.split(numbers, np.flatnonzero(numbers == 0)[:-1] + 1)
            numbers = np.concatenate([self._number_spaced(text) if part.min() < 0 else part
                                      for text, part in zip(texts, parts)])
        if new:
            self._learn(new)
        starts, sizes = self.starts[numbers], self.sizes[numbers]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]
        if len(self.numbers) > PIECES_KEPT:
            for piece in new:
                del self.numbers[piece]
            self.starts, self.sizes, self.ids = self.starts[:known[0]], self.sizes[:known[0]], self.ids[:known[1]]
        return ids, ends[numbers == 0]


@lru_cache(maxsize=1)
def _piece_encoder(vocabulary: str, end_id: int) -> PieceEncoder:
    """Kept between the tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy already
    return PieceEncoder(vocabulary, end_id)


def _encoder(vocabulary, end_id: int):
    def encode(batches):
        encoder = _piece_encoder(vocabulary.value, end_id)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in blocks(texts):
                ids, ends = encoder.encode([t or "" for t in texts[lo:hi]])
                offsets = np.concatenate(([0], ends))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(lo, hi - lo), pa.array(np.full(hi - lo, part, dtype=np.int32)),
                     pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(offsets[-1])
    return encode


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them below ``path``, a folder that all executors reach.

    ``tokenizer_file`` is read once, on the driver.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (source.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoder(vocabulary, end_id),
                 f"doc_id {source.schema['doc_id'].dataType.simpleString()}, part int, part_start long, "
                 "n_tokens long, ids array<int>")
     .write.option("compression", "zstd")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true")
     .parquet(path))


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Documents with their place in the whole token stream: (doc_id, start, n_tokens, ids).

    Without ``ids`` the token pages are not read; filters on ``doc_id`` skip
    pages by their index.
    """
    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
               .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))
    return (files.join(F.broadcast(offsets), "part")  # one small row per file written
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens",
                    *(["ids"] if ids else [])))

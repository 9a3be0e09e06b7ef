"""Archives here are damaged on purpose."""

import os
import random
from hashlib import sha1

import numpy as np
from pyspark.sql import functions as F

from ledgerlink.llm import fuzzy_hash, token_files
from ledgerlink.llm.warc import read_warc, record, salvage, write_warc


def test_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (9, "u", long)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {int(r["record_id"]): r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == 6
    for page, _, html in pages:
        content = (html or "").encode()
        row, revisit = rows[page], html == long and page != 9
        assert (row["payload_bytes"], row["payload_digest"]) == (len(content), sha1(content).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", "9") if revisit else ("response", None))
        assert bytes(row["payload"]) == (b"" if revisit else content)


def archive(compressed):
    import gzip
    records = [record(str(i), "u", "1970-01-01T00:00:00Z", os.urandom(300) + b"x" * 500, None) for i in range(9)]
    return [gzip.compress(r) if compressed else r for r in records]


def test_later_records_survive_damage():
    for compressed in (True, False):
        parts = archive(compressed)
        starts = np.cumsum([0] + [len(p) for p in parts]).tolist()
        damaged = bytearray(b"".join(parts))
        damaged[starts[2] + 40] ^= 0xFF  # one changed byte
        damaged[starts[5] - 60] ^= 0x55
        cut = bytes(damaged[:starts[6]] + damaged[starts[6] + 100:-30])  # a missing piece, and a cut end
        found = list(salvage(cut))
        kept = {f["record_id"] for f in found if f["record_type"] != "gap"}
        assert {"0", "1", "3", "5", "7"} <= kept and not {"4", "6", "8"} & kept
        assert sum(f["length"] for f in found) == len(cut)
        assert all(f["problem"] for f in found if f["record_type"] == "gap")
    assert list(salvage(b"")) == [] and len(list(salvage(b"no archive"))) == 1


def test_long_addresses_are_read_back(spark, tmp_path):
    url = "http://a/" + "b" * 200_000
    write_warc(spark.createDataFrame([(1, url, "text")], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert [(r["record_type"], r["url"]) for r in read_warc(spark, str(tmp_path / "w")).collect()] == [("response", url)]


def test_tokens_round_trip(spark, make_documents, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(1)
    parts = ["a", " ", "  ", "\n", "é", "12", "'s", "!", "\x1c", "\xa0", "\t", "don't", "中", " x", " ", "<|endoftext|>"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(800)] + [None, "", "word " * 50_000]
    token_files.write_tokens(make_documents(texts), str(tmp_path / "t"), file)
    rows = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(file), 0
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        start += len(row["ids"])


def test_pieces_beyond_the_memory_are_still_right(monkeypatch):
    from pathlib import Path
    monkeypatch.setattr(token_files, "PIECES_KEPT", 4)
    encoder = token_files.PieceEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(), 0)
    for words in (["a b c d e f", "b a"], ["f g  a", "g"], ["a b f g h"]):
        ids, ends = encoder.encode(words)
        assert [p.tolist() for p in np.split(ids, ends[:-1])] == [
            encoder.tokenizer.encode(w, add_special_tokens=False).ids + [0] for w in words]


def test_token_columns_are_encoded_and_paged(make_documents, tmp_path):
    import pyarrow.parquet as pq
    token_files.write_tokens(make_documents(["some words here"] * 50), str(tmp_path / "t"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    group = pq.ParquetFile(next((tmp_path / "t").glob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_column_index


def test_fingerprints(make_documents):
    draw = random.Random(2)
    text = lambda n: " ".join(str(draw.random()) for _ in range(n))
    long = text(300)
    texts = [long, long[:2000] + "edit" + long[2000:], text(300), "", None, "a", "a" * 100_000, "abc" * 30_000, long]
    rows = fuzzy_hash.add_fingerprints(make_documents(texts), {"text": "mark"}).orderBy("doc_id").collect()
    marks = [r["mark"] for r in rows]
    assert marks[0] == marks[8] and marks[3] == marks[4] == "1::" and all(len(m) < 150 for m in marks)
    spark_rows = make_documents(marks).select("doc_id", F.col("text").alias("mark"))
    near = {r[0]: r[1] for r in spark_rows.select("doc_id", fuzzy_hash.likeness(F.lit(marks[0]), F.col("mark"))).collect()}
    assert near[8] == 1 and near[1] > 0.9 and near[2] < 0.3 and near[3] == 0


def test_pieces_encoded_together_have_the_ids_they_have_alone():
    from pathlib import Path
    encoder = token_files.PieceEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(), 0)
    pieces = [f" {word}{i}" for i in range(50) for word in ("plain", "d'été,", "漢字", "a.\nB", "<|endoftext|>", "\x00")]
    for pieces in (pieces, []):
        for together, alone in zip(encoder._encode_joined(pieces), encoder._encode_alone(pieces)):
            assert together.tolist() == alone.tolist()
    encoder.widths[:] = 1  # as if the vocabulary did not stand for bytes
    assert encoder._encode_joined([" one", " two"])[0].tolist() == encoder._encode_alone([" one", " two"])[0].tolist()

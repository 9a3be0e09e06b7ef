"""WARC archives: writing, and reading what can be saved of damaged ones.

Archives are written by Spark's own text writer, so a lost task leaves no
partial file.  Each record is a gzip member of its own; the writer's separator
between rows is an empty member, which decompresses to nothing.

The reader checks every record: the member's checksum, the version line, the
length, and the payload digest if there is one.  After a failed check it looks
for the next place where a member or a version line begins and tries again
there, so that later records are recovered, and reports the bytes in between as
a gap.  A member may hold many records: its decompressed content is searched in
the same way, and of a damaged member the records before the damage are kept.
An archive is read by one task and held in memory with the content of one member
at a time, so keep archives to some hundred megabytes (``records_per_file`` when
writing).
"""

from __future__ import annotations

import re
import zlib
from base64 import b32decode, b32encode
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EMPTY_MEMBER = "\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BEGIN = re.compile(rb"\x1f\x8b\x08|WARC/[0-9]\.[0-9]\r\n")
_VERSION = re.compile(rb"WARC/[0-9]\.[0-9]\r\n")
# A header ends at an empty line; a version line before that belongs to another record.
_HEADER_END = re.compile(rb"\r\n(?:(\r\n)|WARC/[0-9]\.[0-9]\r\n)")
_CUT_OFF = "cut off"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("file string, offset long, length long, record_type string, record_id string, refers_to string, "
          "url string, payload_bytes long, payload_digest string, payload binary, problem string")


def mark_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html",
                  least_bytes: int = 1000) -> DataFrame:
    """Pages whose payload another page stores: (page_id, refers_to).

    Of equal payloads of ``least_bytes`` or more, the page with the largest id
    keeps its payload.  Payloads are compared by digest and length.
    """
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = (pages.select(F.col(page_id).alias("page_id"), F.sha1(content).alias("digest"),
                            F.octet_length(content).alias("bytes"))
               .where(F.col("bytes") >= least_bytes))
    kept = (digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n"))
    return digests.join(kept, ["digest", "bytes"]).where("page_id < refers_to").select("page_id", "refers_to")


def record(page_id: str, url: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record; a revisit has the digest and length of its payload but not the bytes."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url),
             "WARC-Payload-Digest: sha1:" + b32encode(sha1(payload).digest()).decode("ascii"),
             f"X-Payload-Length: {len(payload)}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    block = _HTTP + (payload if refers_to is None else b"")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
               date: str = "1970-01-01T00:00:00Z", least_bytes: int = 1000, records_per_file: int = 20_000,
               level: int = 6) -> None:
    """Write one record per page below ``path``; null payloads are written as empty ones."""
    source = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(payload).alias("html"))
              .join(mark_revisits(pages, page_id, payload, least_bytes), "page_id", "left")
              .select(F.col("page_id").cast("string"), F.coalesce("url", F.lit("")),
                      F.coalesce("html", F.lit("")).cast("binary"), F.col("refers_to").cast("string")))

    def pack(batches):
        for batch in batches:
            members = []
            for key, address, content, other in zip(*(column.to_pylist() for column in batch.columns)):
                press = zlib.compressobj(level, zlib.DEFLATED, 31)
                members.append(press.compress(record(str(key), address, date, content, other)) + press.flush())
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    (source.mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", _EMPTY_MEMBER).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _member(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, where it ends, and what is wrong with it.

    A damaged member has the content before the damage.
    """
    press, parts, fed = zlib.decompressobj(31), [], at
    while not press.eof:
        if fed >= len(data):
            return b"".join(parts), len(data), _CUT_OFF
        try:
            parts.append(press.decompress(data[fed:fed + 65536]))
        except zlib.error as error:
            parts.append(_before_damage(data, at, fed))
            return b"".join(parts), min(fed + 65536, len(data)), str(error)
        fed += 65536
    return b"".join(parts), min(fed, len(data)) - len(press.unused_data), None


def _before_damage(data: memoryview, at: int, fed: int) -> bytes:
    """What the damaged piece at ``fed`` of the member at ``at`` still gives, byte by byte."""
    press, parts = zlib.decompressobj(31), []
    for start in range(at, fed, 65536):
        press.decompress(data[start:start + 65536])
    try:
        for i in range(fed, len(data)):
            parts.append(press.decompress(data[i:i + 1]))
    except zlib.error:
        pass
    return b"".join(parts)


def parse_record(data: bytes | memoryview, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; ValueError if a check fails."""
    view = memoryview(data)
    version = _VERSION.match(view, at)
    stop = _HEADER_END.search(view, version.end() - 2) if version else None
    if not stop or not stop[1]:
        raise ValueError("no version line or header end")
    fields = {}
    for line in bytes(view[at:stop.start()]).split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start, end = stop.end(), stop.end() + int(fields["content-length"])
    if bytes(view[end:end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    payload = bytes(view[start:end])
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest, kind = fields.get("warc-payload-digest", ""), fields.get("warc-type", "")
    found = sha1(payload).hexdigest()
    if digest.startswith("sha1:"):
        stated = b32decode(digest[5:]).hex() if len(digest) == 37 else digest[5:].lower()
        if kind != "revisit" and stated != found:
            raise ValueError("wrong payload digest")
        found = stated
    size = fields.get("x-payload-length", "") if kind == "revisit" else str(len(payload))
    identity = re.compile(r"<(?:urn:page:)?(.*)>")
    clean = {k: identity.sub(r"\1", fields[k]) if k in fields else None for k in ("warc-record-id", "warc-refers-to")}
    return {"record_type": kind, "record_id": clean["warc-record-id"], "refers_to": clean["warc-refers-to"],
            "url": fields.get("warc-target-uri"), "payload_bytes": int(size) if size.isdecimal() else None,
            "payload_digest": found, "payload": payload}, end + 4


def _inside(content: bytes, damage: str | None):
    """Records and gaps in the content of a member.

    Records of a damaged member say so in ``problem``.  The last one before a
    wrong byte is left out, as the damage may have begun in it.
    """
    held = None
    for row in salvage(content, members=False):
        if damage is None:
            if row["record_type"] == "gap":
                row["problem"] += f" ({row['length']} bytes from {row['offset']} of the member's content)"
            yield row
        elif row["record_type"] != "gap":
            row["problem"] = f"in a damaged member: {damage}"
            if damage == _CUT_OFF:
                yield row
            else:
                if held:
                    yield held
                held = row


def salvage(data: bytes, members: bool = True):
    """Every readable record of an archive, and a row for each gap between them.

    Records and gaps inside one gzip member share its offset and length.
    Without ``members``, only uncompressed records are looked for.
    """
    view, at, lost, problem = memoryview(data), 0, None, None

    def gap(end: int) -> dict:
        return {"offset": lost, "length": end - lost, "record_type": "gap", "problem": problem}

    while at < len(data):
        try:
            if members and data[at:at + 3] == b"\x1f\x8b\x08":
                content, end, damage = _member(view, at)
                for row in _inside(content, damage):
                    if lost is not None:
                        yield gap(at)
                        lost = None
                    yield {**row, "offset": at, "length": end - at}
                if damage is not None:
                    raise ValueError(damage)
                found = None
            else:
                found, end = parse_record(view, at)
        except ValueError as error:
            if lost is None:
                lost, problem = at, str(error)
            following = (_BEGIN if members else _VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield gap(at)
            lost = None
        if found:
            yield {"offset": at, "length": end - at, **found}
        at = end
    if lost is not None:
        yield gap(len(data))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``; see :data:`SCHEMA`.

    Gaps have ``record_type`` gap, and ``problem`` says which check failed.  Other
    records have a ``problem`` only if they come from a damaged member.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in SCHEMA.split(", ")]

    def scan(batches):
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    if not payloads:
                        row["payload"] = None
                    rows.append({"file": file.as_py(), **row})
                    size += len(row.get("payload") or b"") + 200
                    if size > 4 << 20:
                        yield _batch(rows, names, kinds)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names, kinds)

    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(scan, SCHEMA))


def _batch(rows: list[dict], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)], names=names)

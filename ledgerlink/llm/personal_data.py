"""Personal data in text: known forms, and what the words around them reveal.

Emails, IP addresses, payment cards and international phone numbers have forms
of their own.  These seed a search for identifiers that do not, such as a
number after "call me at":

1. One pass finds the seeds and every other string that could identify someone,
   each with the words before it, its *pattern*.
2. Patterns and instances form a graph.  A pattern is as sure of a kind as the
   share believed to be of that kind among its distinct instances whose kind is
   known; those not yet known count neither way.  A pattern that is sure enough,
   with enough instances behind it, reveals the kind of its other instances.
   These are as sure as their best pattern and count as known from then on;
   seeds stay certain.  This goes on until no pattern is added.
3. Instances in such patterns are reported with the pattern's kind.

Instances are stored as hashes.  Null texts count as empty.  Offsets are code
points, ends exclusive.  Rows repeating an id and text are reported as one.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .spans import SPANS, SPANS_ARROW, Covered

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER_RUN = re.compile(r"[\x20().0-9-]{7,}")
_NUMBER_START = re.compile(r"(?<![\w.+-])\(?[0-9]")
_NUMBER_END = re.compile(r"[0-9](?![\w-])")
_ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]+ ?(?:\((?:at)\)|\[at\]|@) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)*")
_WORD = re.compile(r"[^\W\d_]+")
_FOUND = ("doc_id {id}, spans " + SPANS + ", others array<struct<start: int, end: int, kind: string, "
          "form: string, pattern: string, value: string>>")
_OTHERS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                              ("form", pa.string()), ("pattern", pa.string()), ("value", pa.string())]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def known_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind and start; each kind leftmost, without overlaps."""
    found = list(_emails(text))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m.group() if "0" <= c <= "9")
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, m.start(), m.end()))
    return found


def _numbers(text: str):
    """Numbers of 7 characters or more, from the first that can begin one to the last that can end it."""
    for run in _NUMBER_RUN.finditer(text):
        first = _NUMBER_START.search(text, run.start(), run.end())
        if first:
            last = next((i for i in range(run.end() - 1, first.end() + 4, -1) if _NUMBER_END.match(text, i)), None)
            if last:
                yield first.start(), last + 1


def _occurrences(text: str, known: list[tuple[str, int, int]]):
    """Seeds and other possible identifiers, each with the two words before it."""
    found = [(a, b, kind, "address" if kind == "email" else "number") for kind, a, b in known]
    seeds = Covered((a, b) for _, a, b in known)
    found += [(a, b, None, "number") for a, b in _numbers(text)
              if 7 <= sum(c.isdigit() for c in text[a:b]) <= 19 and not seeds.overlaps(a, b)]
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [(m.start(), m.end(), None, "address") for m in _ADDRESS.finditer(text) if not seeds.overlaps(m.start(), m.end())]
    for start, end, kind, form in found:
        before = _WORD.findall(text[max(0, start - 60):start])[-2:]
        yield {"start": start, "end": end, "kind": kind, "form": form,
               "pattern": " ".join(before).lower() if len(before) == 2 else None,
               "value": re.sub(r"\W+", "", text[start:end]).lower()}


def _scan(batches):
    for batch in batches:
        spans, others = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            known = known_identifiers(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
            others.append(list(_occurrences(text, known)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS_ARROW), pa.array(others, _OTHERS)],
                                         names=["doc_id", "spans", "others"])


def pattern_confidence(edges: DataFrame, sure: float = 0.8, support: int = 5) -> DataFrame:
    """Patterns that reveal a kind: (pattern, form, kind).

    ``edges`` has one row (pattern, form, value, kind) per pattern and instance;
    ``kind`` is null unless the instance is a seed.
    """
    seeds = (edges.where("kind is not null")
             .select("form", "value", "kind", F.lit(1.0).alias("belief"), F.lit(True).alias("seed")))
    beliefs, patterns = seeds, None
    while True:
        known = (beliefs.groupBy("form", "value").agg(F.max(F.struct("seed", "belief", "kind")).alias("best"))
                 .select("form", "value", "best.kind", "best.belief"))
        open_edges = edges if patterns is None else edges.join(patterns, ["pattern", "form"], "left_anti")
        added = cut_lineage(
            open_edges.drop("kind").join(known, ["form", "value"])
            .groupBy("pattern", "form", "kind").agg(F.sum("belief").alias("believed"), F.count(F.lit(1)).alias("known"))
            .groupBy("pattern", "form").agg(F.sum("known").alias("n"),
                                            F.max(F.struct("believed", "known", "kind")).alias("best"))
            .withColumn("confidence", F.col("best.believed") / F.col("n"))
            .where((F.col("best.known") >= support) & (F.col("confidence") >= sure))
            .select("pattern", "form", "best.kind", "confidence"))
        patterns = added if patterns is None else patterns.unionByName(added)
        if added.isEmpty():
            return patterns.select("pattern", "form", "kind")
        learned = (edges.where("kind is null").drop("kind").join(patterns, ["pattern", "form"])
                   .select("form", "value", "kind", F.col("confidence").alias("belief"), F.lit(False).alias("seed")))
        beliefs = seeds.unionByName(learned)


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **search) -> DataFrame:
    """One row per document: (doc_id, spans, found).

    ``spans`` has the known forms, ``found`` what the patterns add, both by kind
    and start.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    scanned = cut_lineage(source.mapInArrow(
        _scan, _FOUND.format(id=source.schema["doc_id"].dataType.simpleString())))
    edges = (scanned.select(F.explode("others").alias("o")).select("o.*").where("pattern is not null")
             .groupBy("pattern", "form", F.xxhash64("value").alias("value")).agg(F.max("kind").alias("kind")))
    patterns = pattern_confidence(cut_lineage(edges), **search)
    found = (scanned.select("doc_id", F.xxhash64("spans").alias("same"), F.explode("others").alias("o"))
             .where("o.kind is null and o.pattern is not null")
             .select("doc_id", "same", "o.start", "o.end", "o.pattern", "o.form")
             .join(patterns, ["pattern", "form"])
             .groupBy("doc_id", "same")
             .agg(F.collect_set(F.struct("kind", "start", "end")).alias("found")))
    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    by_kind = F.transform(F.array_sort(F.transform("found", lambda s: F.struct(
        rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (scanned.select("doc_id", "spans", F.xxhash64("spans").alias("same"))
            .join(found, ["doc_id", "same"], "left")
            .select("doc_id", "spans", F.coalesce(by_kind, F.array().cast(SPANS)).alias("found")))

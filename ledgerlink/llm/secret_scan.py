"""Secrets in text: known forms, and strings too random to be words.

Known forms are assignments to a password-like name, access key ids and long
hexadecimal strings.  Anything else that looks like a key is judged by Shannon
entropy: a window slides over each candidate string, its character counts are
updated by one character in and one out, and the window must reach a threshold
of its character class.  The span reported is the union of such windows.

Names are often joined to keys (``client_key=...``, ``sk_live_...``), so the
parts between separators are judged as well as the string they form.
Allow-listed shapes (UUIDs, alphabets, sequences) are cut out, and what is left
around them is judged.

Null texts count as empty.  Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from itertools import accumulate, pairwise
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import SPANS, SPANS_ARROW, Covered

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f](?<![0-9a-f][0-9a-f])[0-9a-f]{15,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

_PART = re.compile(r"[A-Za-z0-9]+")
# Inside a string "=" ends a name; only at its end can it belong to a key.
_NAME_END = r"(?<!=)=++(?=[^=])"

WINDOW = 20
# What a window of each class must reach: bits per character, and changes between
# lower case, upper case, digits and separators.  One of the pairs is enough.
# Words and names change seldom, so windows that change often need fewer bits.
THRESHOLDS = {
    "hexadecimal": ((2.8, 0),),
    "one case": ((3.7, 0), (3.4, 3)),
    "letters and digits": ((3.7, 0),),
    "one case, joined": ((3.4, 4),),
    "base64": ((3.9, 0), (3.6, 8)),
}
ALLOWED = (
    r"[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}",
    r"(?i)abcdefghij(klmnopqrst(uvwxyz)?)?|0123456789|1234567890|qwertyuiop(asdfghjkl(zxcvbnm)?)?",
    r"(?i)example|placeholder|x{8,}",
)


def character_class(string: str) -> str | None:
    """The class whose thresholds apply, or None for plain words and numbers."""
    digits = any("0" <= c <= "9" for c in string)
    lower, upper = string != string.upper(), string != string.lower()
    if not digits or not (lower or upper):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return "hexadecimal"
    if string.isalnum():
        return "letters and digits" if lower and upper else "one case"
    return "base64" if lower and upper else "one case, joined"


def _changes(string: str) -> list[int]:
    """For each character, how often the kind of character has changed up to it."""
    kinds = [(c.isdigit(), c.islower(), c.isupper()) for c in string]
    return list(accumulate((a != b for a, b in pairwise(kinds)), initial=0))


def random_span(string: str, threshold: float, window: int = WINDOW, changes: int = 0) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches the threshold
    and whose kind of character changes ``changes`` times or more.

    With n characters in the window and c of each kind, the entropy is
    log2(n) - sum(c log2 c) / n; moving on by one character changes two terms.
    """
    term = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    most = (log2(window) - threshold) * window + 1e-9
    changed = _changes(string) if changes else None
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, None
    for i, char in enumerate(string):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += term[c + 1] - term[c]
        if i + 1 < window:
            continue
        if total <= most and (changed is None or changed[i] - changed[i + 1 - window] >= changes):
            first, last = i + 1 - window if first is None else first, i + 1
        gone = string[i + 1 - window]
        c = counts[gone]
        counts[gone] = c - 1
        total += term[c - 1] - term[c]
    return None if first is None else (first, last)


def random_spans(string: str, thresholds: dict[str, tuple[tuple[float, int], ...]]) -> list[tuple[int, int]]:
    """Where a string, or a part between its separators, is random; by start, without overlaps."""
    kind = character_class(string) if len(string) >= WINDOW else None
    if kind is None:
        return []
    found, stretches = [], [range(len(string))]
    if not string.isalnum():
        found = [(m.start() + a, m.start() + b) for m in _PART.finditer(string)
                 for a, b in random_spans(m.group(), thresholds)]
    if kind == "one case, joined":  # a key in groups: what the parts leave, without the separators
        edges = [0, *(edge for span in found for edge in span), len(string)]
        stretches = [[i for i in range(a, b) if string[i].isalnum()] for a, b in zip(edges[::2], edges[1::2])]
    for places in stretches:
        characters = "".join(string[i] for i in places)
        for threshold, changes in thresholds[kind]:
            span = random_span(characters, threshold, changes=changes)
            if span:
                found.append((places[span[0]], places[span[1] - 1] + 1))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _between(string: str, cut: re.Pattern):
    """(start, text) of what the matches of ``cut`` leave of a string."""
    at = 0
    for m in cut.finditer(string):
        if m.group():
            yield at, string[at:m.start()]
            at = m.end()
    yield at, string[at:]


def known_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every known form; each kind leftmost, without overlaps."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return found


def scan_text(text: str, cut: re.Pattern, thresholds: dict[str, tuple[tuple[float, int], ...]]) -> list[dict]:
    """All secrets of one text, by start and then in the order of the kinds.

    ``cut`` matches what cannot be part of a key.
    """
    found = known_secrets(text)
    known = Covered((a, b) for a, _, b in found)
    for m in _CANDIDATE.finditer(text):
        for at, string in _between(m.group(), cut):
            for start, end in random_spans(string, thresholds):
                start, end = m.start() + at + start, m.start() + at + end
                if not known.overlaps(start, end):
                    found.append((start, "entropy", end))
    order = (*KINDS, "entropy")
    found.sort(key=lambda f: (f[0], order.index(f[1])))
    return [{"kind": k, "start": a, "end": b} for a, k, b in found]


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 allowed: tuple[str, ...] = ALLOWED,
                 thresholds: dict[str, tuple[tuple[float, int], ...]] = THRESHOLDS) -> DataFrame:
    """One row per document: (doc_id, spans) with kinds assign, access, hex and entropy."""
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def scan(batches):
        cut = re.compile("|".join(f"(?:{p.replace('(?i)', '')})" for p in (_NAME_END, *allowed)), re.IGNORECASE)
        for batch in batches:
            spans = [scan_text(t.as_py() or "", cut, thresholds) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS_ARROW)], names=["doc_id", "spans"])

    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")

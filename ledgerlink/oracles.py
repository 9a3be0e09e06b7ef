"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file sits beside the code of its query and reads views
named after the input tables.  Shared building blocks (typed item lines,
typed order rows, the current ledger, memo charges) are ``_<name>.sql``
fragments; a query that names one gets it prepended as a common table
expression.  Tests run this SQL in DuckDB over the same Parquet files and
compare it with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

ROOT = Path(__file__).parent
# Fragments in dependency order: later ones may use earlier ones.
FRAGMENTS = ["item_lines", "order_rows", "ledger_now", "item_memo_lines", "charge_annotations",
             "recent_candidates", "cascade_methods"]


def _files(extra_dirs=()) -> dict[str, Path]:
    files = {p.stem: p for p in ROOT.rglob("*.sql")}
    for folder in extra_dirs:
        files.update({p.stem: p for p in Path(folder).rglob("*.sql")})
    return files


def _needed(sql: str, fragments: dict[str, str]) -> list[str]:
    need: set[str] = set()
    pending = [sql]
    while pending:
        text = pending.pop()
        for name in FRAGMENTS:
            if name not in need and re.search(rf"\b{name}\b", text):
                need.add(name)
                pending.append(fragments[name])
    return [n for n in FRAGMENTS if n in need]


def oracle_queries(extra_dirs=()) -> dict[str, str]:
    """Reference SQL per query name; ``extra_dirs`` add ``.sql`` files kept
    elsewhere, which may use the same fragments."""
    files = _files(extra_dirs)
    fragments = {n: files[f"_{n}"].read_text() for n in FRAGMENTS if f"_{n}" in files}
    out = {}
    for stem, path in sorted(files.items()):
        if stem.startswith("_"):
            continue
        body = path.read_text().strip().rstrip(";")
        need = _needed(body, fragments)
        if need:
            ctes = ",\n".join(f"{n} AS (\n{fragments[n].strip().rstrip(';')}\n)" for n in need)
            out[stem] = f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
        else:
            out[stem] = body
    return out

"""From landed files to annotated charges and update documents, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.landed import landed_tables
from ..sources.reports import quarantine_bad_report_lines
from ..sources.sinks import update_payloads, write_matches, write_payloads
from ..sources.tables import Tables
from .annotate import annotate_and_flag, changed_memo_updates
from .inputs import typed_inputs


def reconcile_landed_files(landed: DataFrame, path: str, dry_run: bool = False) -> DataFrame:
    """Annotate the open charges of landed ledger responses from landed exports.

    Every step is written below ``path``, a new folder, and the next ones read
    it from there:

    ``report_items``, ``report_orders``, ``ledger_txns``  the files' lines
    ``items``, ``orders``, ``ledger``  typed lines and current transactions
    ``quarantine``     export lines that could not be used, with the reason
    ``empty_responses``  ledger files that gave no transactions
    ``annotations``    the result, which is also returned
    ``updates``, ``matches``  JSON: update documents for the ledger service where
    memo or flag would change, and all annotations; not with ``dry_run``
    """
    spark = landed.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    parsed = landed_tables(landed)
    tables = Tables(parsed.report_files, *(stored(getattr(parsed, name), name) for name in ("report_items", "report_orders", "ledger_txns")))
    typed = typed_inputs(tables)
    items, orders, ledger = (stored(getattr(typed, name), name) for name in ("items", "orders", "ledger"))
    stored(quarantine_bad_report_lines(tables.report_items, tables.report_orders), "quarantine")
    answered = tables.ledger_txns.select(tables.ledger_txns["response_id"].alias("file_id"))
    stored(landed.where("kind = 'ledger'").drop("content").join(answered, "file_id", "left_anti"), "empty_responses")
    annotations = stored(annotate_and_flag(items, orders, ledger), "annotations")
    if not dry_run:
        changed = changed_memo_updates(annotations, ledger).select("account_id", "id", "memo", "flag_color")
        write_payloads(update_payloads(changed), f"{path}/updates")
        write_matches(annotations, f"{path}/matches")
    return annotations

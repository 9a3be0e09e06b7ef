"""Typed inputs shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..sources.ledger import current_ledger
from ..sources.reports import ingest_item_reports, ingest_order_reports
from ..sources.tables import Tables, load_tables


@dataclass(frozen=True)
class Typed:
    items: DataFrame
    orders: DataFrame
    ledger: DataFrame


def typed_inputs(tables: Tables) -> Typed:
    """Item lines, order rows and the current ledger from the raw tables."""
    return Typed(
        items=ingest_item_reports(tables.report_files, tables.report_items),
        orders=ingest_order_reports(tables.report_files, tables.report_orders),
        ledger=current_ledger(tables.ledger_txns),
    )


def load_typed(spark: SparkSession, folder: str) -> Typed:
    return typed_inputs(load_tables(spark, folder))

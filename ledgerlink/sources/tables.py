"""Access to the four stored input tables of a data folder.

``report_files``  one exported CSV file in a landing folder;
``report_items``  one line of an items export;
``report_orders`` one charge row of an orders export;
``ledger_txns``   one transaction as seen in one saved ledger response.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("report_files", "report_items", "report_orders", "ledger_txns")


@dataclass(frozen=True)
class Tables:
    report_files: DataFrame
    report_items: DataFrame
    report_orders: DataFrame
    ledger_txns: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily open the input tables stored as ``<folder>/<name>.parquet``."""
    return Tables(*(read_table(spark, folder, name) for name in TABLE_NAMES))

"""Saved ledger responses.

The ledger service answers with ``{"data": {"transactions": [...]}}``.  Runs
save each response; a transaction may appear in several responses (a later
one may show it approved, categorised or deleted) and a response saved twice
repeats its rows.  :func:`current_ledger` reduces them to one current row per
transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_iso_date

SUBTRANSACTIONS = T.ArrayType(T.StructType([
    T.StructField("amount", T.LongType()),
    T.StructField("memo", T.StringType()),
]))

TRANSACTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("memo", T.StringType()),
    T.StructField("approved", T.BooleanType()),
    T.StructField("flag_color", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("payee_name", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("transfer_transaction_id", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("subtransactions", SUBTRANSACTIONS),
])

# One saved response document, with the bookkeeping the saving run adds.
RESPONSE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.StructType([
        T.StructField("transactions", T.ArrayType(TRANSACTION)),
    ])),
])

CURRENT_COLUMNS = ["id", "account_id", "fetched_at", "date", "amount", "memo", "approved",
                   "flag_color", "account_name", "payee_name", "category_id",
                   "category_name", "transfer_transaction_id", "subtransactions"]


def read_ledger_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved JSON responses with an explicit nested schema and flatten
    ``data.transactions`` into one row per transaction and response."""
    docs = spark.read.schema(RESPONSE).json(path)
    return docs.select("account_id", "response_id", "fetched_at",
                       F.inline(F.col("data.transactions")))


def current_ledger(ledger_txns: DataFrame) -> DataFrame:
    """One current row per transaction id.

    The row with the latest ``fetched_at`` wins, ties to the larger
    ``response_id``; exact copies count once; ids whose current row is deleted
    are dropped.  The window groups are single transactions (a handful of
    versions each), so they stay small whatever the account sizes.
    """
    newest = Window.partitionBy("id").orderBy(F.col("fetched_at").desc(),
                                              F.col("response_id").desc())
    ranked = ledger_txns.withColumn("_rank", F.row_number().over(newest))
    current = ranked.where((F.col("_rank") == 1) & ~F.coalesce(F.col("deleted"), F.lit(False)))
    return current.withColumn("date", parse_iso_date("date")).select(*CURRENT_COLUMNS)

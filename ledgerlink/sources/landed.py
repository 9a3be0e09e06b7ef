"""Files as they landed, unparsed: CSV exports and JSON ledger responses.

``landed_files`` has one row per file (file_id, account_id, kind, file_name,
modified_at, content), ``kind`` being ``items``, ``orders`` or ``ledger``.  The
functions here turn it into the stored input tables that all jobs take.

Exports differ in column order, line ends and quoting, so each file is read by
its own header.  All of it runs on built-in functions: outside quotes, commas
and line ends are first replaced by two characters that text cannot hold, and
then records and fields are plain splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ledger import RESPONSE
from .tables import Tables

ITEM_FIELDS = ("order_date", "order_id", "title", "quantity", "item_total")
ORDER_FIELDS = ("order_date", "order_id", "payment_method", "shipping_charge", "total_promotions", "total_charged")
# Unicode noncharacters, never part of text
FIELD_END, RECORD_END = "\ufffe", "\uffff"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """``landed_files`` from a folder laid out as ``account_id=<n>/kind=<kind>/<file>``.

    A file's id is a hash of its path.
    """
    files = spark.read.option("basePath", path).text(f"{path.rstrip('/')}/*/*", wholetext=True)
    return files.select(F.xxhash64("_metadata.file_path").alias("file_id"), F.col("account_id").cast("long"), "kind",
                        F.url_decode("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("content"))


def csv_records(content: Column) -> Column:
    """The records of a CSV text, header first, fields ended by ``FIELD_END``; empty lines are skipped."""
    def mark(part: Column, i: Column) -> Column:
        outside = F.translate(F.regexp_replace(part, r"\r\n?", "\n"), ",\n", FIELD_END + RECORD_END)
        return F.when(i % 2 == 0, outside).otherwise(part)

    # every other part between quote characters is inside quotes; a doubled quote leaves an empty part
    parts = F.split(F.regexp_replace(content, "^\ufeff", ""), '"', -1)
    return F.filter(F.split(F.array_join(F.transform(parts, mark), '"'), RECORD_END, -1), lambda r: r != "")


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def export_lines(landed: DataFrame, kind: str, fields: tuple[str, ...]) -> DataFrame:
    """Lines of all exports of one kind: (file_id, line_no, account_id, then ``fields`` as text).

    Header names are lower-cased, with underscores for spaces.  Unknown columns
    are left out; absent columns, short records and empty fields give null.
    """
    split = landed.where(F.col("kind") == kind).select("file_id", "account_id", csv_records(F.col("content")).alias("records"))
    header = F.transform(F.split(F.coalesce(F.get("records", F.lit(0)), F.lit("")), FIELD_END, -1),
                         lambda h: F.lower(F.replace(_unquoted(h), F.lit(" "), F.lit("_"))))
    placed = (split.withColumn("header", header)
              .select("file_id", "account_id", "records", *[F.array_position("header", f).cast("int").alias(f"_{f}") for f in fields]))
    lines = placed.select("file_id", "account_id", *[f"_{f}" for f in fields],
                          F.posexplode(F.slice("records", F.lit(2), F.greatest(F.size("records"), F.lit(1)))).alias("at", "record"))
    values = F.split("record", FIELD_END, -1)
    return (lines.withColumn("values", values)
            .select("file_id", (F.col("at") + 1).alias("line_no"), "account_id",
                    *[F.nullif(_unquoted(F.get("values", F.col(f"_{f}") - 1)), F.lit("")).alias(f) for f in fields]))


def response_transactions(landed: DataFrame) -> DataFrame:
    """Transactions of all saved responses, as ``ledger_txns``; error replies and cut-off texts have none."""
    answer = F.from_json("content", T.StructType([RESPONSE["data"]]))
    return (landed.where(F.col("kind") == "ledger")
            .select("account_id", F.col("file_id").alias("response_id"), F.col("modified_at").alias("fetched_at"), answer.alias("answer"))
            .select("account_id", "response_id", "fetched_at", F.inline("answer.data.transactions")))


def landed_tables(landed: DataFrame) -> Tables:
    """The stored input tables from landed files."""
    return Tables(
        report_files=landed.where(F.col("kind").isin("items", "orders"))
        .select("file_id", "account_id", F.col("kind").alias("report_kind"), "file_name", "modified_at"),
        report_items=export_lines(landed, "items", ITEM_FIELDS),
        report_orders=export_lines(landed, "orders", ORDER_FIELDS),
        ledger_txns=response_transactions(landed))

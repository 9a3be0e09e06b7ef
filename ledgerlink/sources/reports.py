"""Order and item exports: header naming, typing, newest-export selection,
quarantine of unusable lines and per-file validation.

An order appears in every export whose period holds its date, and exports may
be downloaded twice, so typed tables keep, for each (account, order), only the
lines of the newest export file holding it (latest ``modified_at``, then the
larger ``file_id``).  The choice is one window over (account_id, order_id):
each window group is a single order, so no account, however large, lands in
one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import (is_period_file, parse_report_date, period_end,
                               period_start)
from ..functions.money import MONEY_TEXT_PATTERN, parse_dollars, to_milliunits

ITEM_COLUMNS = ["account_id", "file_id", "line_no", "order_id", "order_date", "title",
                "item_total", "item_total_text"]
ORDER_COLUMNS = ["account_id", "file_id", "line_no", "order_id", "order_date",
                 "shipping_charge", "total_promotions", "total_charged"]
ORDER_MONEY_COLUMNS = ["shipping_charge", "total_promotions", "total_charged"]

# Substrings that mark a column as money or as a date, by name.
MONEY_NAME_KEYWORDS = ("total", "charge", "amount")
DATE_NAME_KEYWORDS = ("date",)


# --- header names ---------------------------------------------------------

def _janitor(name: str) -> str:
    name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    name = re.sub(r"[^0-9A-Za-z]+", "_", name).strip("_").lower()
    return name or "x"


HEADER_STYLES = {
    # spaces become underscores, then lower case
    "space": lambda n: n.replace(" ", "_").lower(),
    # every non-word character becomes an underscore
    "nonword": lambda n: re.sub(r"\W", "_", n).lower(),
    # every run of non-word characters becomes one underscore
    "nonword_run": lambda n: re.sub(r"\W+", "_", n).lower(),
    # snake case: split camel case, collapse separators, trim underscores
    "snake": _janitor,
}


def normalize_names(df: DataFrame, style: str = "space") -> DataFrame:
    """Rename columns to lower-case names by one of four styles.

    Raises ``ValueError`` when two headers map to the same name.
    """
    rule = HEADER_STYLES[style]
    names = [rule(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


# --- CSV exports ----------------------------------------------------------

def read_report(spark: SparkSession, path: str, style: str = "space") -> DataFrame:
    """Read headered CSV exports as text, with normalised header names.

    Quotes inside fields are doubled in exports, so the escape character is
    the quote itself, and titles may hold line breaks; every column stays a
    string until typed.  Each row keeps its source file name and modification
    time from the file metadata.  For exports of many accounts and layouts see
    :mod:`.landed`.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).option("mode", "PERMISSIVE").option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    raw = raw.select("*", F.col("_metadata.file_name").alias("_source_file"),
                     F.col("_metadata.file_modification_time").alias("_source_modified_at"))
    return normalize_names(raw, style)


def type_money_columns(df: DataFrame, keywords=MONEY_NAME_KEYWORDS, exclude=(),
                       unit: str = "milli") -> DataFrame:
    """Convert every column whose name contains a keyword: to signed
    milliunits (``unit='milli'``) or to exact dollars (``unit='dollars'``)."""
    cols = [c for c in df.columns
            if any(k in c for k in keywords) and c not in exclude and not c.startswith("_")]
    convert = to_milliunits if unit == "milli" else parse_dollars
    return df.withColumns({c: convert(c) for c in cols})


def type_date_columns(df: DataFrame, keywords=DATE_NAME_KEYWORDS, exclude=()) -> DataFrame:
    """Parse every column whose name contains ``date`` as an export date."""
    cols = [c for c in df.columns
            if any(k in c for k in keywords) and c not in exclude and not c.startswith("_")]
    return df.withColumns({c: parse_report_date(c) for c in cols})


# --- newest export per order ----------------------------------------------

def _has_order_id(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def newest_file_rows(lines: DataFrame) -> DataFrame:
    """Keep each (account_id, order_id)'s rows from its newest file, given a
    ``modified_at`` column on every row; rows without an order id drop out.

    ``rank() = 1`` keeps every row tied at the top, i.e. all lines of the
    newest file.  Spark applies that limit inside each map task too, so the
    older exports repeating an order are dropped before the shuffle.
    """
    newest = Window.partitionBy("account_id", "order_id").orderBy(
        F.col("modified_at").desc(), F.col("file_id").desc())
    return (lines.where(_has_order_id(F.col("order_id")))
            .withColumn("_rank", F.rank().over(newest))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def newest_export_lines(report_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep each (account_id, order_id)'s lines from its newest export file."""
    files = report_files.select("file_id", "modified_at")
    return newest_file_rows(lines.where(_has_order_id(F.col("order_id"))).join(files, "file_id"))


def type_item_lines(kept: DataFrame) -> DataFrame:
    """Type already-selected item export lines; unreadable dates drop out."""
    typed = kept.select(
        "account_id", "file_id", "line_no", "order_id",
        parse_report_date("order_date").alias("order_date"), "title",
        to_milliunits("item_total").alias("item_total"),
        F.col("item_total").alias("item_total_text"))
    return typed.where(F.col("order_date").isNotNull()).select(*ITEM_COLUMNS)


def type_order_lines(kept: DataFrame) -> DataFrame:
    """Type already-selected order export rows; unreadable dates drop out."""
    typed = kept.select(
        "account_id", "file_id", "line_no", "order_id",
        parse_report_date("order_date").alias("order_date"),
        *[to_milliunits(c).alias(c) for c in ORDER_MONEY_COLUMNS])
    return typed.where(F.col("order_date").isNotNull()).select(*ORDER_COLUMNS)


def ingest_item_reports(report_files: DataFrame, report_items: DataFrame) -> DataFrame:
    """Typed item lines: newest export per order, exact money, parsed dates.

    Lines with a missing order id or an unreadable date are dropped (see
    :func:`quarantine_bad_report_lines`); unreadable money becomes null and
    the line stays.  Duplicated lines inside a file are kept.
    """
    return type_item_lines(newest_export_lines(report_files, report_items))


def ingest_order_reports(report_files: DataFrame, report_orders: DataFrame) -> DataFrame:
    """Typed order charge rows: newest export per order, milliunit money."""
    return type_order_lines(newest_export_lines(report_files, report_orders))


def parse_money_columns(report_orders: DataFrame) -> DataFrame:
    """Every money column of the orders export (chosen by name) in milliunits."""
    typed = type_money_columns(
        report_orders.select("file_id", "line_no", "account_id", *ORDER_MONEY_COLUMNS))
    return typed.select("file_id", "line_no", "account_id", *ORDER_MONEY_COLUMNS)


def parse_report_dates(report_items: DataFrame) -> DataFrame:
    """Order date text of every item line as a date (null when unreadable)."""
    return report_items.select("file_id", "line_no",
                               parse_report_date("order_date").alias("order_date"))


def short_item_titles(report_items: DataFrame, width: int = 35) -> DataFrame:
    from ..functions.text import short_title
    return report_items.select("file_id", "line_no",
                               short_title("title", width).alias("short_title"))


# --- quarantine and validation ----------------------------------------------

def _bad_money(*cols: str) -> Column:
    bad = F.lit(False)
    for c in cols:
        bad = bad | ~F.coalesce(F.col(c).rlike(MONEY_TEXT_PATTERN), F.lit(False))
    return bad


def _first_reason(money_cols: list[str]) -> Column:
    return (F.when(~_has_order_id(F.col("order_id")), F.lit("missing_order_id"))
            .when(parse_report_date("order_date").isNull(), F.lit("bad_date"))
            .when(_bad_money(*money_cols), F.lit("bad_money")))


def quarantine_bad_report_lines(report_items: DataFrame, report_orders: DataFrame) -> DataFrame:
    """Every export line typed loading cannot use or must null out, with the
    first failing reason: ``missing_order_id``, ``bad_date`` or ``bad_money``."""
    items = report_items.select(
        F.lit("items").alias("report_kind"), "file_id", "line_no", "account_id",
        _first_reason(["item_total"]).alias("reason"))
    orders = report_orders.select(
        F.lit("orders").alias("report_kind"), "file_id", "line_no", "account_id",
        _first_reason(ORDER_MONEY_COLUMNS).alias("reason"))
    return items.unionByName(orders).where(F.col("reason").isNotNull())


def validate_report_files(report_files: DataFrame, report_items: DataFrame,
                          report_orders: DataFrame) -> DataFrame:
    """Check each export file against the period in its name.

    Lines are first reduced to one row per (file, date) with a count, so the
    join with the files table carries a few rows per file, not one per line.
    """
    def dates_per_file(lines: DataFrame, kind: str) -> DataFrame:
        return (lines.select("file_id", parse_report_date("order_date").alias("d"))
                .groupBy("file_id", "d").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("report_kind", F.lit(kind)))

    dates = dates_per_file(report_items, "items").unionByName(
        dates_per_file(report_orders, "orders"))
    files = report_files.select(
        "file_id", "account_id", "report_kind",
        period_start("file_name").alias("period_start"),
        period_end("file_name").alias("period_end"))
    d = F.col("d")
    outside = d.isNotNull() & ((d < F.col("period_start")) | (d > F.col("period_end")))
    joined = files.join(dates, ["file_id", "report_kind"], "left")
    return (joined.groupBy("file_id", "account_id", "report_kind", "period_start", "period_end")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("line_count"),
                 F.coalesce(F.sum(F.when(d.isNull(), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("bad_dates"),
                 F.min(d).alias("min_date"), F.max(d).alias("max_date"),
                 F.when(F.col("period_start").isNull() | F.col("period_end").isNull(),
                        F.lit(None).cast("bigint"))
                 .otherwise(F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)))
                 .cast("bigint").alias("outside")))


# --- newest period export per account --------------------------------------

def latest_period_files(report_files: DataFrame) -> DataFrame:
    """Per (account, kind): the newest file named as a period export.

    The pick is an aggregate (``max_by``) per (account, kind), which runs
    partially on the map side, so no account's files meet in one task.
    """
    files = report_files.where(is_period_file("file_name"))
    latest = files.groupBy("account_id", "report_kind").agg(
        F.max_by(F.struct("file_id", "file_name", "modified_at"),
                 F.struct("modified_at", "file_id")).alias("_f"))
    return latest.select("account_id", "report_kind", "_f.*")


def latest_report_per_account(report_files: DataFrame, report_items: DataFrame,
                              report_orders: DataFrame) -> DataFrame:
    """The newest period export per (account, kind) with its line count.

    Line counts are aggregated per file before the join, so the join sees
    one row per chosen file.
    """
    latest = latest_period_files(report_files)
    counts = (report_items.groupBy("file_id").count().withColumn("report_kind", F.lit("items"))
              .unionByName(report_orders.groupBy("file_id").count()
                           .withColumn("report_kind", F.lit("orders"))))
    out = latest.join(counts, ["file_id", "report_kind"], "left")
    return out.select("account_id", "report_kind", "file_id", "file_name", "modified_at",
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("line_count"))


def latest_report_lines(report_files: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """The lines of each account's newest period export of one kind."""
    latest = latest_period_files(report_files).where(F.col("report_kind") == F.lit(kind))
    return lines.join(latest.select("file_id"), "file_id", "left_semi")

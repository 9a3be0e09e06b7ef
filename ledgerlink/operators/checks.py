"""Consistency checks over exports and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import period_end, period_start
from ..functions.money import strict_sum

ORDER = ["account_id", "order_id"]


def split_sum_check(ledger: DataFrame) -> DataFrame:
    """Split transactions whose lines do not add up to the amount (a null
    line amount counts as a break)."""
    subs = F.col("subtransactions")
    line_sum = F.aggregate(subs, F.lit(0).cast("bigint"),
                           lambda acc, x: acc + F.coalesce(x["amount"], F.lit(0).cast("bigint")))
    has_null = F.exists(subs, lambda x: x["amount"].isNull())
    df = ledger.where(F.size(subs) > 0).select(
        "id", "account_id", "amount", line_sum.alias("line_sum"),
        F.size(subs).cast("int").alias("line_count"), has_null.alias("_null_line"))
    return (df.where(F.col("_null_line") | (F.col("line_sum") != F.col("amount"))
                     | F.col("amount").isNull())
            .drop("_null_line"))


def order_total_consistency(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose charged total differs from items plus shipping less
    promotions (or where either side is unknown)."""
    i = items.groupBy(*ORDER).agg(strict_sum("item_total").alias("items"))
    o = orders.groupBy(*ORDER).agg(strict_sum("shipping_charge").alias("shipping"),
                                   strict_sum("total_promotions").alias("promotions"),
                                   strict_sum("total_charged").alias("charged"))
    j = i.join(o, ORDER).withColumn(
        "expected", F.col("items") + F.col("shipping") - F.col("promotions"))
    bad = (F.col("expected").isNull() | F.col("charged").isNull()
           | (F.col("expected") != F.col("charged")))
    return j.where(bad).select(*ORDER, "items", "shipping", "promotions", "charged", "expected",
                               (F.col("charged") - F.col("expected")).alias("difference"))


def duplicate_export_lines(report_items: DataFrame) -> DataFrame:
    """Lines repeated inside one export file, compared as exact text."""
    key = ["file_id", "order_id", "order_date", "title", "item_total"]
    return (report_items.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_list("line_no")).alias("line_nos"))
            .where(F.col("copies") >= 2))


def changed_orders_between_exports(report_files: DataFrame, report_items: DataFrame) -> DataFrame:
    """Orders whose lines differ between their newest export and the one before.

    Each (order, file) is first reduced to its sorted multiset of line texts;
    files of one order are then ranked in a window keyed by the order, which
    holds only the few files carrying that order.
    """
    files = report_files.select("file_id", "modified_at")
    lines = report_items.where(F.col("order_id").isNotNull()).join(files, "file_id")
    content = lines.groupBy("account_id", "order_id", "file_id", "modified_at").agg(
        F.array_sort(F.collect_list(F.struct("order_date", "title", "item_total")))
        .alias("content"),
        F.count(F.lit(1)).alias("lines"))
    rank = F.row_number().over(Window.partitionBy(*ORDER).orderBy(
        F.col("modified_at").desc(), F.col("file_id").desc()))
    ranked = content.withColumn("_rank", rank).where(F.col("_rank") <= 2)
    newest = ranked.where(F.col("_rank") == 1).select(
        *ORDER, F.col("file_id").alias("newest_file_id"), F.col("lines").alias("newest_lines"),
        F.col("content").alias("_new"))
    previous = ranked.where(F.col("_rank") == 2).select(
        *ORDER, F.col("file_id").alias("previous_file_id"),
        F.col("lines").alias("previous_lines"), F.col("content").alias("_old"))
    return (newest.join(previous, ORDER)
            .where(~F.col("_new").eqNullSafe(F.col("_old")))
            .select(*ORDER, "newest_file_id", "previous_file_id", "newest_lines",
                    "previous_lines"))


def ledger_version_changes(ledger_txns: DataFrame) -> DataFrame:
    """How each transaction changed across saved responses.

    Copies of a response row are dropped first (map-side, by (id,
    response_id)), so each remaining row is one version.
    """
    versions = ledger_txns.dropDuplicates(["id", "response_id"])
    order = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    prev = F.lag("category_name").over(order)
    first = F.row_number().over(order) == 1
    changed = F.when(first, F.lit(0)).when(
        F.col("category_name").eqNullSafe(prev), F.lit(0)).otherwise(F.lit(1))
    marked = versions.withColumn("_changed", changed)
    return marked.groupBy("id").agg(
        F.max_by("account_id", F.struct("fetched_at", "response_id")).alias("account_id"),
        F.count(F.lit(1)).alias("versions"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.min(F.when(F.col("approved"), F.col("fetched_at"))).alias("approved_at"),
        F.min(F.when(F.col("deleted"), F.col("fetched_at"))).alias("deleted_at"),
        F.sum("_changed").cast("bigint").alias("category_changes"))


def missing_export_periods(open_charges: DataFrame, report_files: DataFrame) -> DataFrame:
    """Gaps between an account's exports of a kind that hold open charges.

    Charges and periods are reduced to one row per account, kind and day first,
    so a window holds no more rows than there are days.
    """
    start, end = period_start("file_name"), period_end("file_name")
    periods = (report_files.select("account_id", "report_kind", start.alias("start"), end.alias("end"))
               .where("start <= end").distinct())
    kinds = F.explode(F.array(F.lit("items"), F.lit("orders")))
    none = F.lit(None).cast("date")
    key = ["account_id", "report_kind"]
    days = (
        open_charges.where("date is not null").groupBy("account_id", F.col("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("charges"))
        .select("account_id", kinds.alias("report_kind"), "day", "charges",
                none.alias("start"), none.alias("until"), none.alias("end"))
        .union(periods.select(*key, F.col("start").alias("day"), F.lit(0), "start", F.col("end").alias("until"), none))
        .union(periods.select(*key, F.col("end").alias("day"), F.lit(0), none, none, "end"))
        .groupBy(*key, "day").agg(F.sum("charges").alias("charges"), F.max("start").alias("start"),
                                  F.max("until").alias("until"), F.max("end").alias("end")))
    by_day = Window.partitionBy(*key).orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the nearest start ahead is found by running backwards, which needs no second frame
    after = Window.partitionBy(*key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.select(*key, "day", "charges", F.max("until").over(before).alias("covered_until"),
                        F.date_add(F.max("end").over(before), 1).alias("gap_start"),
                        F.date_sub(F.min("start").over(after), 1).alias("gap_end"))
            .where((F.col("charges") > 0) & (F.col("covered_until").isNull() | (F.col("covered_until") < F.col("day"))))
            .groupBy(*key, "gap_start", "gap_end")
            .agg(F.sum("charges").alias("charges"), F.min("day").alias("first_charge"), F.max("day").alias("last_charge")))

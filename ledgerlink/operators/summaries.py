"""Per-order summaries of item lines.

An order's lines are gathered once with ``collect_list`` of structs sorted by
``line_no`` (Spark does not keep row order, so the sort key travels with the
values).  An order has a bounded number of lines, so each collected array is
small; the aggregation runs partial on the map side and shuffles by order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import milliunits_to_dollars, strict_sum
from ..functions.text import memo_bracket, memo_count, memo_flat, memo_list, short_title

ORDER_KEY = ["account_id", "order_date", "order_id"]


def order_lines(items: DataFrame, keys=ORDER_KEY) -> DataFrame:
    """One row per order key with ``lines``: structs in line order."""
    line = F.struct(F.col("line_no"), F.col("title"), F.col("item_total").alias("amount"),
                    F.col("item_total_text").alias("amount_text"))
    return (items.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(line)).alias("lines"),
                 strict_sum("item_total").alias("order_total")))


def order_item_summaries(items: DataFrame) -> DataFrame:
    """Ordered title and amount lists per order, with a count and a total."""
    o = order_lines(items)
    return o.select(*ORDER_KEY,
                    F.col("lines.title").alias("titles"),
                    F.col("lines.amount").alias("amounts"),
                    F.size("lines").cast("bigint").alias("item_count"),
                    "order_total")


def order_item_concat(items: DataFrame, width: int = 35) -> DataFrame:
    """Semicolon-joined printed amounts and short titles per order."""
    o = order_lines(items)
    amounts = F.transform("lines", lambda x: F.coalesce(x["amount_text"], F.lit("")))
    titles = F.transform("lines", lambda x: F.coalesce(short_title(x["title"], width), F.lit("")))
    return o.select("account_id", "order_id", "order_date",
                    F.size("lines").cast("bigint").alias("item_count"),
                    F.array_join(amounts, "; ").alias("item_totals"),
                    F.array_join(titles, "; ").alias("items"))


def order_memos_list(items: DataFrame) -> DataFrame:
    """List-style memo per order, in milliunits and in dollars."""
    o = order_lines(items)
    return o.select(*ORDER_KEY,
                    memo_list("lines", "milli").alias("memo_milli"),
                    memo_list("lines", "dollars").alias("memo_dollars"))


def order_memos_bracket(items: DataFrame) -> DataFrame:
    """Bracket-style memo per order with amounts as printed by the export."""
    o = order_lines(items)
    return o.select("account_id", "order_id", "order_date", memo_bracket("lines").alias("memo"))


def order_memos_count(items: DataFrame) -> DataFrame:
    """Short memo per (account, order): the one title, or ``(n items)``."""
    o = order_lines(items, ["account_id", "order_id"])
    return o.select("account_id", "order_id", memo_count("lines").alias("memo"))


def review_order_memos(items: DataFrame, width: int = 50) -> DataFrame:
    """Flat review memo and dollar total per order, to read beside the ledger."""
    o = order_lines(items)
    return o.select(*ORDER_KEY,
                    milliunits_to_dollars("order_total").cast("decimal(18,2)").alias("order_total"),
                    memo_flat("lines", width).alias("memo"))


def memo_table(items: DataFrame, style: str) -> DataFrame:
    """(account_id, order_date, order_id, memo) in one of the memo styles:
    ``list`` (milliunits), ``list_dollars``, ``bracket``."""
    o = order_lines(items)
    if style == "list":
        memo = memo_list("lines", "milli")
    elif style == "list_dollars":
        memo = memo_list("lines", "dollars")
    elif style == "bracket":
        memo = memo_bracket("lines")
    else:
        raise ValueError(f"unknown memo style {style!r}")
    return o.select(*ORDER_KEY, memo.alias("memo"))


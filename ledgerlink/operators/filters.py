"""Ledger and item filters, and the per-account date bounds that limit how
far back the ledger is read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import milliunits_to_dollars

# Text that marks a shop card account name (case-sensitive substring).
SHOP_CARD_MARK = "AMZ"
# Default card account for single-card reviews and combination search.
DEFAULT_CARD = "AMZ Card"
UNCATEGORIZED = "Uncategorized"


def shop_card() -> Column:
    return F.coalesce(F.col("account_name").contains(SHOP_CARD_MARK), F.lit(False))


def unapproved() -> Column:
    return F.col("approved") == F.lit(False)


def open_card_charges(ledger: DataFrame) -> DataFrame:
    """Unapproved transactions of shop-card accounts: what memo jobs consider."""
    return ledger.where(shop_card() & unapproved())


def uncategorized_non_transfers(ledger: DataFrame) -> DataFrame:
    """Shop-card transactions still uncategorised and not transfers."""
    return ledger.where(shop_card()
                        & F.coalesce(F.col("category_name") == F.lit(UNCATEGORIZED), F.lit(False))
                        & F.col("transfer_transaction_id").isNull())


def gift_card_orders(orders: DataFrame, report_orders: DataFrame) -> DataFrame:
    """Order rows paid wholly by gift card or points, which no card charge follows."""
    paid = (report_orders.where(F.lower(F.trim("payment_method")).isin("gift card", "points"))
            .select("file_id", "line_no", "payment_method").distinct())
    return orders.join(paid, ["file_id", "line_no"]).select(
        "account_id", "file_id", "line_no", "order_id", "order_date", "payment_method", "total_charged")


def ledger_read_bounds(items: DataFrame) -> DataFrame:
    """Per account: earliest item order date and that date less 7 and 10 days."""
    return (items.groupBy("account_id").agg(F.min("order_date").alias("earliest"))
            .where(F.col("earliest").isNotNull())
            .select("account_id", "earliest",
                    F.date_sub("earliest", 7).alias("bound_7"),
                    F.date_sub("earliest", 10).alias("bound_10")))


def since_bound(ledger: DataFrame, items: DataFrame, margin_days: int = 7) -> DataFrame:
    """Transactions on or after their account's earliest item date less a margin.

    The bounds table has one row per account; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    sort-merges with splitting of large accounts.  Spark splits only where the
    join itself shuffles both sides, hence the negated ids: by plain id the
    bounds would already lie in place.
    """
    bounds = (items.groupBy("account_id")
              .agg(F.date_sub(F.min("order_date"), margin_days).alias("_bound"))
              .select((-F.col("account_id")).alias("_account"), "_bound"))
    return (ledger.join(bounds, -F.col("account_id") == F.col("_account"))
            .where(F.col("date") >= F.col("_bound")).drop("_account", "_bound"))


def lookback_items(items: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Item lines ordered strictly after ``as_of - days`` (later ones kept)."""
    return items.where(F.col("order_date") > F.date_sub(F.lit(as_of).cast("date"), days))


def review_open_charges(ledger: DataFrame, since, card: str = DEFAULT_CARD,
                        excluded_payee: str | None = None) -> DataFrame:
    """Unapproved charges of one card account since a date, minus one payee."""
    keep = ((F.col("date") >= F.lit(since).cast("date"))
            & (F.col("account_name") == F.lit(card)) & unapproved())
    if excluded_payee is not None:
        keep = keep & ~F.col("payee_name").eqNullSafe(F.lit(excluded_payee))
    return ledger.where(keep).select(
        "account_id", "id", "date", "amount",
        milliunits_to_dollars("amount").alias("dollars"), "payee_name", "memo")

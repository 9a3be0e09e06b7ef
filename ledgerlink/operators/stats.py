"""How long after the order a card charge posts.

Only unambiguous pairs count: charges that equal exactly one order row of
their account.  Quantiles use ``percentile_approx``, whose partial sketches
merge across tasks, so one large account is summarised without being
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .filters import shop_card

# Sketch accuracy for lag quantiles: rank error at most pairs / accuracy.
QUANTILE_ACCURACY = 10000


def unambiguous_lags(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """(account_id, id, lag) for shop-card spending that equals exactly one
    order row of its account at any date; lag is date minus order_date."""
    charges = ledger.where(shop_card() & (F.col("amount") < 0)).select(
        "account_id", "id", "date", "amount")
    o = orders.where(F.col("total_charged").isNotNull()).select(
        F.col("account_id").alias("_o_account"), F.col("total_charged").alias("_o_amount"),
        "order_date")
    cond = (charges["account_id"] == o["_o_account"]) & (charges["amount"] == o["_o_amount"])
    pairs = charges.join(o, cond)
    per_charge = pairs.groupBy("account_id", "amount", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.datediff("date", "order_date")).alias("lag"))
    return per_charge.where(F.col("_rows") == 1).select("account_id", "id",
                                                        F.col("lag").cast("int").alias("lag"))


def charge_lag_quantiles(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    lags = unambiguous_lags(orders, ledger)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lags.groupBy("account_id").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("account_id", "pairs", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def charge_lag_histogram(orders: DataFrame, ledger: DataFrame, band: int = 5) -> DataFrame:
    """Pairs per lag value with their share of all pairs.

    The share's denominator is a window over the per-lag counts, whose row
    count is bounded by the number of distinct day differences.
    """
    lags = unambiguous_lags(orders, ledger)
    counts = lags.groupBy("lag").agg(F.count(F.lit(1)).alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy(F.lit(0)))
    return counts.select("lag", "pairs", (F.col("pairs") / total).alias("share"),
                         F.col("lag").between(-band, band).alias("within_band"))


def monthly_category_spend(ledger: DataFrame) -> DataFrame:
    """Approved shop-card spending per account, month and category, in
    milliunits and as a share of the account's month.

    The month total is a window keyed by (account, month) over the already
    aggregated category rows, a handful per account and month.
    """
    spend = ledger.where(shop_card() & F.col("approved") & (F.col("amount") < 0))
    per = (spend.groupBy("account_id", F.trunc("date", "month").cast("date").alias("month"),
                         "category_name")
           .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions")))
    month_total = F.sum("amount").over(Window.partitionBy("account_id", "month"))
    return per.select("account_id", "month", "category_name", "amount", "transactions",
                      (F.col("amount") / month_total).alias("share"))

"""Charges that come back every month without an order: subscriptions.

Charges are counted per month before runs of months are looked for, so the runs
of an amount are found among at most one row a month, however common it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .filters import UNCATEGORIZED
from .matching import unmatched_charges


def monthly_runs(charges: DataFrame, least: int = 3) -> DataFrame:
    """Unbroken runs of ``least`` or more months in which an account was charged the same amount.

    ``charges`` has (account_id, id, date, amount, category_name).  A skipped
    month ends a run; several charges in a month all belong to it.
    """
    number = F.year("date") * 12 + F.month("date")
    months = (charges.where(F.col("date").isNotNull()).groupBy("account_id", "amount", number.alias("month"))
              .agg(F.count(F.lit(1)).alias("charges"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                   F.count_if(F.col("category_name") == UNCATEGORIZED).alias("uncategorized"), F.collect_list("id").alias("ids")))
    # successive months are as far apart as their ranks, so the difference names the run
    run = F.col("month") - F.row_number().over(Window.partitionBy("account_id", "amount").orderBy("month"))
    return (months.withColumn("run", run).groupBy("account_id", "amount", "run")
            .agg(F.trunc(F.min("first_date"), "month").alias("first_month"), F.count(F.lit(1)).cast("int").alias("months"),
                 F.sum("charges").alias("charges"), F.max("last_date").alias("last_date"),
                 F.sum("uncategorized").alias("uncategorized"), F.array_sort(F.flatten(F.collect_list("ids"))).alias("ids"))
            .where(F.col("months") >= least).drop("run"))


def recurring_shop_charges(card_charges: DataFrame, orders: DataFrame, days: int = 5, least: int = 3) -> DataFrame:
    """Monthly runs of card spending that no order row of equal amount within ``days`` explains."""
    spent = card_charges.where((F.col("amount") < 0) & F.col("transfer_transaction_id").isNull())
    without_order = unmatched_charges(spent, orders, days, keep=("category_name",))
    return monthly_runs(without_order, least)

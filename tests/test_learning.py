"""Held-out checks of the learned jobs."""

from datetime import date
from pyspark.sql import functions as F
from ledgerlink.plans.suggest import count_orders


def frequent_amount(spark, n=30_000):
    """Charges and orders of one amount: nearly a billion pairs."""
    day = F.date_add(F.lit(date(2025, 3, 1)), (F.col("id") % 200).cast("int"))
    charges = spark.range(n).select(F.lit(1).alias("account_id"), F.format_string("c%d", "id").alias("id"), day.alias("date"), F.lit(-5990).alias("amount"),
                                    F.lit("AMZ Card").alias("account_name"), F.lit(True).alias("approved"), F.lit("Books").alias("category_name"))
    orders = spark.range(n).select(F.lit(1).alias("account_id"), F.format_string("o%d", "id").alias("order_id"), day.alias("order_date"),
                                   F.lit(-5990).alias("total_charged"))
    return charges, orders


def test_orders_are_counted_before_they_meet_charges(spark):
    charges, orders = frequent_amount(spark)
    counted = count_orders(charges.select("account_id", "id", "date", "amount"), orders, 5)
    middle = counted.where("date = '2025-05-01'").select("_window", "_amount").distinct().collect()
    assert counted.count() == 30_000 and [tuple(r) for r in middle] == [(11 * 150, 30_000)]

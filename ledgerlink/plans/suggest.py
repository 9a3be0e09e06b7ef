"""Combination search over ledger charges, and the cascade that explains
each open charge by the first rule that works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.combinations import match_combinations, member_lists, rank_sets, recent_items, sets_of_charged_amounts
from ..operators.filters import DEFAULT_CARD, open_card_charges, unapproved
from ..operators.matching import day_bucket, near_day_buckets, within_days
from ..session import cut_lineage


def explain_charges_by_combinations(items: DataFrame, ledger: DataFrame,
                                    max_size: int = 3) -> DataFrame:
    """Every unapproved charge with each set of up to ``max_size`` of its
    account's recent items summing to it; each charge is searched on its own,
    so one item may explain several charges."""
    charges = ledger.where(unapproved())
    return match_combinations(charges, recent_items(items), max_size).select(
        "id", "account_id", "amount", "set_size", "positions")


def unexplained_charges(items: DataFrame, ledger: DataFrame, max_size: int = 3) -> DataFrame:
    """Unapproved charges no set of recent items adds up to."""
    charges = cut_lineage(ledger.where(unapproved()).select("id", "account_id", "date", "amount"))
    totals = sets_of_charged_amounts(charges, member_lists(recent_items(items)), max_size).select("account_id", F.col("total").alias("amount"))
    return charges.join(totals, ["account_id", "amount"], "left_anti").select(*charges.columns)


def find_combinations_for_charge(items: DataFrame, account_id: int, charge: int,
                                 max_size: int = 5) -> DataFrame:
    """All sets of up to ``max_size`` recent items of one account summing to
    ``charge`` (milliunits), ranked by size, then positions."""
    cands = recent_items(items.where(F.col("account_id") == F.lit(account_id)))
    one = (cands.select("account_id").distinct()
           .select(F.lit("charge").alias("id"), "account_id",
                   F.lit(charge).cast("bigint").alias("amount")))
    sets = match_combinations(one, cands, max_size, carry=("order_id", "item_total"))
    sets = sets.withColumnRenamed("item_total", "item_totals").withColumnRenamed(
        "order_id", "order_ids")
    return rank_sets(sets).select("rank", "set_size", "positions", "order_ids",
                                      "item_totals")


def suggest_item_combinations(items: DataFrame, ledger: DataFrame, as_of,
                              card: str = DEFAULT_CARD, max_size: int = 3) -> DataFrame:
    """For each recent open charge of one card, every set of 1 to ``max_size``
    recent items whose prices add up to it; a charge with no set gets one row
    with set size 0 and empty arrays."""
    charges = ledger.where(
        (F.col("account_name") == F.lit(card)) & unapproved()
        & ~F.coalesce(F.col("payee_name").contains("Transfer"), F.lit(False))
        & (F.col("date") >= F.date_sub(F.lit(as_of).cast("date"), 40)))
    sets = match_combinations(charges, recent_items(items), max_size,
                              carry=("order_id", "title"), how="left")
    none = F.col("set_size").isNull()
    return sets.select(
        "account_id", "id", "amount",
        F.when(none, F.lit(0)).otherwise(F.col("set_size")).alias("set_size"),
        F.when(none, F.array().cast("array<int>")).otherwise(F.col("positions")).alias("positions"),
        F.when(none, F.array().cast("array<string>")).otherwise(F.col("order_id"))
        .alias("order_ids"),
        F.when(none, F.array().cast("array<string>")).otherwise(F.col("title")).alias("titles"))


def count_orders(charges: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Charges with the number of orders of equal amount, within ``days`` (``_window``) and at any date (``_amount``).

    An order meets each day on which its amount was charged nearby, not each
    charge, so the rows between grow with the orders.
    """
    o = orders.where(F.col("total_charged").isNotNull()).select(
        "account_id", F.col("total_charged").alias("amount"), "order_id", "order_date").distinct()
    at_all = o.groupBy("account_id", "amount").agg(F.count_distinct("order_id").alias("_amount"))
    charged = charges.select("account_id", "amount", "date", day_bucket("date", days).alias("_bucket")).distinct()
    nearby = (charged.join(o.withColumn("_bucket", near_day_buckets("order_date", days)), ["account_id", "amount", "_bucket"])
              .where(within_days(days, F.col("date"), F.col("order_date")))
              .groupBy("account_id", "amount", "date").agg(F.count_distinct("order_id").alias("_window")))
    return (charges.join(nearby, ["account_id", "amount", "date"], "left").join(at_all, ["account_id", "amount"], "left")
            .fillna(0, ["_window", "_amount"]))


def cascade_reconcile(items: DataFrame, orders: DataFrame, ledger: DataFrame,
                      days: int = 5, max_size: int = 3) -> DataFrame:
    """Explain each open shop-card charge by the first rule with a candidate:
    an order within ``days`` (``window``), an order of any date (``amount``),
    a set of recent items (``combination``), else ``none``.

    Orders are counted per amount and day first.  Sets of items are only built for the
    accounts and amounts where that finds nothing, and counted per total before
    they meet the charges.
    """
    charges = open_card_charges(ledger).select("account_id", "id", "date", "amount")
    with_orders = cut_lineage(count_orders(charges, orders, days))
    left = with_orders.where("_window = 0 and _amount = 0")
    sets = (sets_of_charged_amounts(left, member_lists(recent_items(items)), max_size)
            .groupBy("account_id", F.col("total").alias("amount")).agg(F.count(F.lit(1)).alias("_combination")))
    counted = with_orders.join(sets, ["account_id", "amount"], "left")
    w, a, c = F.col("_window"), F.col("_amount"), F.col("_combination")
    method = (F.when(w > 0, F.lit("window")).when(a > 0, F.lit("amount"))
              .when(c > 0, F.lit("combination")).otherwise(F.lit("none")))
    count = (F.when(w > 0, w).when(a > 0, a).when(c > 0, c).otherwise(F.lit(0))).cast("bigint")
    return counted.select("account_id", "id", "amount", method.alias("method"),
                          count.alias("candidate_count"))


def stale_open_charges(items: DataFrame, orders: DataFrame, ledger: DataFrame, as_of,
                       days: int = 14) -> DataFrame:
    """Open shop-card charges dated ``days`` or more before ``as_of`` that no
    rule of the cascade explains, oldest work for follow-up first."""
    as_of = F.lit(as_of).cast("date")
    old = ledger.where(F.col("date") <= F.date_sub(as_of, days))
    unexplained = cascade_reconcile(items, orders, old).where(F.col("method") == F.lit("none"))
    return unexplained.join(old.select("id", "date"), "id").select(
        "account_id", "id", "date", "amount", F.datediff(as_of, F.col("date")).cast("int").alias("age_days"))

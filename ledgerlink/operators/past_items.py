"""Which items bought in the days before a charge add up to it?

Every charge is searched among the newest items as of its own date, so old
charges are explained as well as new ones, and items bought later never change
a charge's result.

Candidates are worked out per account and charge date, not per charge: each day
keeps its ``n`` newest lines, and a date takes the best ``n`` of the last few
days.  A date thus reads at most ``n`` lines a day however busy the account is.

Sets grow from a charge's own list, without a join.  A partial set is only kept
while later candidates can still make up what is missing, and its last member is
only added where a candidate has exactly that price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def items_as_of(items: DataFrame, dates: DataFrame, lookback: int = 15, n: int = 30) -> DataFrame:
    """Per (account_id, date) of ``dates``: ``items``, its ``n`` newest priced lines, as (price, order_id, title).

    They were ordered on the date or less than ``lookback`` days before, and are
    listed newest first, those of a day by order_id, then line_no.
    """
    in_order = ["order_id", "line_no", "item_total", "title"]
    day = Window.partitionBy("account_id", "order_date").orderBy(*in_order)
    daily = (items.where(F.col("item_total").isNotNull()).select("account_id", "order_date", *in_order)
             .withColumn("_rank", F.row_number().over(day)).where(F.col("_rank") <= n).drop("_rank"))
    days = dates.select("account_id", "date").distinct().select(
        "account_id", "date", F.explode(F.transform(F.sequence(F.lit(0), F.lit(lookback - 1)), lambda k: F.date_sub("date", k))).alias("order_date"))
    newest = Window.partitionBy("account_id", "date").orderBy(F.desc("order_date"), *in_order)
    return (days.join(daily, ["account_id", "order_date"])
            .withColumn("position", F.row_number().over(newest)).where(F.col("position") <= n)
            .groupBy("account_id", "date")
            .agg(F.array_sort(F.collect_list(F.struct("position", F.col("item_total").alias("price"), "order_id", "title"))).alias("items")))


def _reachable(rest: Column, later: Column, most: int) -> Column:
    """Whether 1 to ``most`` of the prices in ``later`` could add up to ``rest``, judging by the least and greatest."""
    least, greatest = F.array_min(later), F.array_max(later)
    return rest.between(F.least(least, least * most), F.greatest(greatest, greatest * most))


def sets_adding_up(charges: DataFrame, max_size: int = 3) -> DataFrame:
    """Each set of 1 to ``max_size`` positions of ``prices`` that adds up to ``amount``.

    Adds ``positions`` (ascending, from 0) and drops ``prices``; charges without a set are left out.
    """
    columns = [c for c in charges.columns if c != "prices"]
    later = F.slice("prices", F.col("_next") + 1, F.greatest(F.size("prices") - F.col("_next"), F.lit(0)))
    partial = charges.select("*", F.array().cast("array<int>").alias("positions"), F.col("amount").alias("_rest"), F.lit(0).alias("_next"))
    found = []
    for size in range(1, max_size + 1):
        open_ = partial.where(_reachable(F.col("_rest"), later, max_size - size + 1))
        grown = lambda rows: rows.select(*columns, "prices", "positions", "_rest", "_next", F.posexplode(later).alias("_at", "_price"))
        member = F.concat("positions", F.array(F.col("_next") + F.col("_at"))).alias("positions")
        found.append(grown(open_.where(F.array_contains(later, F.col("_rest")))).where("_price = _rest").select(*columns, member))
        partial = grown(open_).select(*columns, "prices", member, (F.col("_rest") - F.col("_price")).alias("_rest"),
                                      (F.col("_next") + F.col("_at") + 1).alias("_next"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def explain_past_charges(items: DataFrame, charges: DataFrame, lookback: int = 15, max_size: int = 3) -> DataFrame:
    """Each charge with every set of up to ``max_size`` of its candidates that adds up to it.

    An item may serve several charges; charges without a set are left out.
    """
    charges = charges.select("account_id", "id", "date", "amount")
    lists = cut_lineage(items_as_of(items, charges, lookback))
    priced = charges.join(lists.select("account_id", "date", F.col("items.price").alias("prices")), ["account_id", "date"])
    sets = sets_adding_up(cut_lineage(priced), max_size)
    pick = lambda field: F.transform("positions", lambda p: F.get(F.col("items"), p)[field])
    return sets.join(lists, ["account_id", "date"]).select(
        "account_id", "id", "date", "amount", F.size("positions").alias("set_size"), "positions",
        pick("order_id").alias("order_ids"), pick("title").alias("titles"))

"""Which charges together paid one order?

Orders that a single charge paid leave first, by an equi join on the amount.  The
others are gathered with the charges near them by account and stretch of days, and
each is searched there, so that no partial payment is ever written down.

The parts of a payment are looked for from the largest down.  The first is at
least an even share of the total and every next one at least an even share of
what is left; the last two are found together, by looking up what each charge
leaves to pay.

Of charges with one account, date and amount only as many as a payment can hold
are kept, those with the smallest ids: others could not be part of a better
payment.  So an amount that is charged very often does not multiply the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .matching import day_bucket, near_day_buckets, within_days
from .splits import order_totals

ORDER = ["account_id", "order_id"]


class Parts:
    """Charges near one day, to find those that together paid a total.

    ``spent`` and ``apart`` are what each charge paid and its days from that
    day; charges are told apart by ``names``, numbers in the order of their ids.
    """

    def __init__(self, spent: np.ndarray, apart: np.ndarray, names: np.ndarray, max_size: int) -> None:
        order = np.lexsort((names, apart, -spent))
        first = np.flatnonzero(np.diff(-spent[order], prepend=1))
        copy = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        order = order[copy < max_size]  # of equal amounts the nearest, then the first ids
        self.spent, self.apart, self.names = spent[order], apart[order], names[order]
        self.first = np.flatnonzero(np.diff(-self.spent, prepend=1))

    def _next(self, rest: int, size: int, last: int) -> np.ndarray:
        """Places after ``last`` of the charges that can be the largest of the ``size`` that pay ``rest``."""
        amounts = -self.spent[self.first]
        low, high = np.searchsorted(amounts, (-rest, -rest // size), "right")
        places = self.first[max(low, np.searchsorted(self.first, last, "right")):high]
        again = last + 1  # the next charge of the same amount
        if 0 <= last and again < len(self.spent) and self.spent[again] == self.spent[last] and rest > self.spent[again] >= rest / size:
            places = np.append(again, places)
        return places

    def best(self, rest: int, size: int, last: int = -1, chosen: tuple[int, ...] = ()) -> tuple[int, list[int]] | None:
        """The days apart and the names of the best ``size`` charges that pay ``rest``, with those ``chosen``."""
        places = self._next(rest, size, last)
        if size > 2:
            found = [self.best(rest - int(self.spent[p]), size - 1, int(p), (*chosen, int(p))) for p in places]
            return min((f for f in found if f), default=None)
        left = rest - self.spent[places]
        at = np.where(left == self.spent[places], places + 1, np.searchsorted(-self.spent, -left))
        paid = at < len(self.spent)
        paid[paid] = self.spent[at[paid]] == left[paid]
        places, at = places[paid], at[paid]
        if not len(places):
            return None
        apart = self.apart[places] + self.apart[at]
        near = apart == apart.min()
        names = np.column_stack([self.names[places[near]], self.names[at[near]], *[np.full(near.sum(), self.names[c]) for c in chosen]])
        return int(apart.min() + self.apart[list(chosen)].sum()), min(np.sort(names, axis=1).tolist())


def find_payments(days: list[int], spent: list[int], order_days: list[int], totals: list[int], reach: int, max_size: int) -> list[list[int]]:
    """For each order the places of the 2 to ``max_size`` charges that paid it together; none if there are none."""
    days, spent, names = np.array(days), np.array(spent), np.arange(len(days))
    found, near = [[] for _ in totals], {}
    for order, (day, total) in enumerate(zip(order_days, totals)):
        if day not in near:
            own = np.abs(days - day) <= reach
            near = {day: Parts(spent[own], np.abs(days[own] - day), names[own], max_size)}
        for size in range(2, max_size + 1):
            if best := near[day].best(total, size):
                found[order] = best[1]
                break
    return found


def orders_paid_in_parts(orders: DataFrame, charges: DataFrame, days: int = 5, max_size: int = 3) -> DataFrame:
    """Orders that 2 to ``max_size`` charges paid together but no single one, with the best payment of each.

    Charges are dated within ``days`` of the order's earliest row and add up
    exactly to its total.  The best payment has the fewest charges, then the
    fewest days between them and the order, then the first ids.  A charge may
    serve several orders.
    """
    same = Window.partitionBy("account_id", "date", "amount").orderBy("id")
    parts = (charges.where((F.col("amount") < 0) & F.col("date").isNotNull()).select("account_id", "id", "date", "amount")
             .withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= max_size)
             .select("account_id", near_day_buckets("date", days).alias("_bucket"), F.struct("id", "date", "amount").alias("_part")))
    first_dates = orders.groupBy(*ORDER).agg(F.min("order_date").alias("order_date"))
    billed = (order_totals(orders).where(F.col("total_charged") < 0).select(*ORDER, "total_charged").join(first_dates, ORDER)
              .withColumn("_bucket", day_bucket("order_date", days)))
    single = parts.select(F.col("account_id").alias("_account"), F.col("_bucket").alias("_near"), "_part")
    left = cut_lineage(billed.join(
        single, (F.col("account_id") == F.col("_account")) & (F.col("_bucket") == F.col("_near"))
        & (F.col("total_charged") == F.col("_part.amount")) & within_days(days, F.col("_part.date"), F.col("order_date")), "left_anti"))

    stretch = ["account_id", "_bucket"]
    open_orders = left.groupBy(*stretch).agg(F.array_sort(F.collect_set(F.struct("order_date", "total_charged"))).alias("_orders"))
    near = parts.groupBy(*stretch).agg(F.array_sort(F.collect_list("_part")).alias("_parts")).where(F.size("_parts") > 1)
    find = F.udf(lambda *columns: find_payments(*columns, days, max_size), "array<array<int>>")
    in_days = lambda dates: F.transform(dates, lambda d: F.unix_date(d))
    spent = lambda amounts: F.transform(amounts, lambda a: -a)
    searched = open_orders.join(near, stretch).withColumn("_found", find(
        in_days("_parts.date"), spent("_parts.amount"), in_days("_orders.order_date"), spent("_orders.total_charged")))
    payments = F.filter(F.transform("_orders", lambda order, at: F.struct(
        order["order_date"].alias("order_date"), order["total_charged"].alias("total_charged"),
        F.transform(F.get("_found", at), lambda part: F.get("_parts", part)).alias("best"))), lambda p: F.size(p["best"]) > 0)
    found = searched.select("account_id", F.inline(payments))
    return left.join(found, ["account_id", "order_date", "total_charged"]).select(
        *ORDER, "order_date", "total_charged", F.col("best.id").alias("ids"), F.col("best.date").alias("dates"),
        F.col("best.amount").alias("amounts"))

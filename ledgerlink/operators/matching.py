"""Joins of ledger transactions to order charge rows.

Every match is an equi join on ``(account_id, amount)``: matching on amount
alone would pair strangers' purchases, and the pair spreads even a very large
account over many partitions.  Date bands add the date's bucket to that key, so
an amount that recurs for years is only compared with dates nearby.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARGES = 2048
MATCH_COLUMNS = ["id", "account_id", "date", "amount", "order_id", "order_date",
                 "total_charged", "file_id", "line_no"]


def _bucket(value, reach: int):
    """The bucket of a whole number, for a band of ``reach`` either side."""
    return F.floor(value / (2 * reach + 1))


def _near_buckets(value, reach: int):
    """One or two buckets that hold every number at most ``reach`` away."""
    return F.explode(F.array_distinct(F.array(_bucket(value - reach, reach), _bucket(value + reach, reach))))


def _day(column):
    return F.unix_date(column)


def day_bucket(date, days: int):
    """The bucket of a date, to join it with dates at most ``days`` away (see :func:`near_day_buckets`)."""
    return _bucket(_day(date), days)


def buckets_around(date, days: int):
    """The buckets that hold every date at most ``days`` away, as a list of two."""
    return F.array(_bucket(_day(date) - days, days), _bucket(_day(date) + days, days))


def near_day_buckets(date, days: int):
    """One or two rows with the buckets that hold every date at most ``days`` away."""
    return F.explode(F.array_distinct(buckets_around(date, days)))


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("account_id").alias("_o_account"), "order_id", "order_date",
                         "total_charged", "file_id", "line_no")


def _pair_condition(txns: DataFrame, o: DataFrame):
    return (txns["account_id"] == o["_o_account"]) & (txns["amount"] == o["total_charged"])


def within_days(days: int, date, other):
    return date.between(F.date_sub(other, days), F.date_add(other, days))


def join_equal_amounts(charges: DataFrame, orders: DataFrame, total: str, how: str) -> DataFrame:
    """Charges with each order of their account (``_o_account``) whose ``total`` equals their amount.

    The charges of an amount that occurs more than ``PART_CHARGES`` times in an
    account are dealt over several parts, each of which meets all of its orders.
    So many tasks share the pairs of a frequent amount, however few bytes its rows have.
    """
    frequent = F.broadcast(
        charges.groupBy(F.col("account_id").alias("_f_account"), F.col("amount").alias("_f_amount"))
        .agg(F.ceil(F.count(F.lit(1)) / PART_CHARGES).alias("_parts")).where("_parts > 1"))

    def dealt(rows, account, amount, part):
        same = (F.col(account) == F.col("_f_account")) & (F.col(amount) == F.col("_f_amount"))
        return rows.join(frequent, same, "left").select(*rows.columns, part(F.coalesce("_parts", F.lit(1).cast("long"))))

    c = dealt(charges, "account_id", "amount", lambda n: F.pmod(F.xxhash64("id"), n).alias("_part"))
    o = dealt(orders, "_o_account", total, lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("_o_part"))
    cond = ((F.col("account_id") == F.col("_o_account")) & (F.col("amount") == F.col(total))
            & (F.col("_part") == F.col("_o_part")))
    return c.join(o, cond, how).drop("_o_account", "_part", "_o_part")


def match_by_amount(ledger: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Each transaction with every order row of equal amount in its account.

    ``how`` is ``inner`` (unpaired transactions drop out) or ``left`` (they
    stay with null order columns).  Equal amounts fan out; nulls never match.
    """
    txns = ledger.select("id", "account_id", "date", "amount")
    return join_equal_amounts(txns, _order_side(orders), "total_charged", how).select(*MATCH_COLUMNS)


def match_in_window(ledger: DataFrame, orders: DataFrame, days: int = 5,
                    how: str = "left") -> DataFrame:
    """Like :func:`match_by_amount` with ``order_date - days <= date <=
    order_date + days`` (both ends included)."""
    txns = ledger.select("id", "account_id", "date", "amount", _bucket(_day("date"), days).alias("_bucket"))
    o = _order_side(orders).withColumn("_near", _near_buckets(_day("order_date"), days))
    cond = (_pair_condition(txns, o) & (txns["_bucket"] == o["_near"])
            & within_days(days, txns["date"], o["order_date"]))
    return txns.join(o, cond, how).select(*MATCH_COLUMNS)


def match_splits(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """Each transaction with every order split whose line sum equals its amount."""
    txns = ledger.select("id", "account_id", "amount")
    s = splits.select(F.col("account_id").alias("_o_account"), "order_id", "item_total", "memo", "subtransactions")
    return join_equal_amounts(txns, s, "item_total", "left").select(
        "id", "account_id", "amount", "order_id", "memo", "subtransactions")


def orders_without_charge(orders: DataFrame, charges: DataFrame, days: int = 5) -> DataFrame:
    """Order rows with a total that no charge of equal amount within the band
    explains (an anti join on the same key and band)."""
    o = orders.where(F.col("total_charged").isNotNull()).select(
        "account_id", "file_id", "line_no", "order_id", "order_date", "total_charged",
        _bucket(_day("order_date"), days).alias("_bucket"))
    c = charges.select(F.col("account_id").alias("_c_account"),
                       F.col("amount").alias("_c_amount"), F.col("date").alias("_c_date"),
                       _near_buckets(_day("date"), days).alias("_near"))
    cond = ((o["account_id"] == c["_c_account"]) & (o["total_charged"] == c["_c_amount"])
            & (o["_bucket"] == c["_near"]) & within_days(days, c["_c_date"], o["order_date"]))
    return o.join(c, cond, "left_anti").drop("_bucket")


def assign_nearest(charge_days: list[int], order_days: list[int], reach: int) -> list[int | None]:
    """For each charge the order it gets, nearest day first, at most ``reach`` days away.

    Of equally near pairs the first charge goes first and takes the first order.
    Each day's orders are taken in turn, so pairs are never listed.
    """
    free: dict[int, list[int]] = {}
    for order in range(len(order_days) - 1, -1, -1):
        free.setdefault(order_days[order], []).append(order)
    taken: list[int | None] = [None] * len(charge_days)
    for gap in range(reach + 1):
        for charge, day in enumerate(charge_days):
            if taken[charge] is None:
                near = [free[d] for d in (day - gap, day + gap) if free.get(d)]
                if near:
                    taken[charge] = min(near, key=lambda orders: orders[-1]).pop()
    return taken


def one_to_one_assignment(charges: DataFrame, orders: DataFrame, days: int = 5) -> DataFrame:
    """Assign charges to order rows one to one, nearest date first.

    Repeatedly the eligible pair with the smallest ``|date - order_date|``
    (ties: earlier date, smaller id, smaller ``(file_id, line_no)``) is kept and
    every pair sharing its charge or its order row dropped.  Only charges and
    orders of one account and amount compete, so these are gathered, and their
    days alone decide (see :func:`assign_nearest`).  Time and space grow with the
    rows, not with the pairs, which a frequent amount has very many of.
    """
    c = charges.where(F.col("date").isNotNull()).groupBy("account_id", "amount").agg(
        F.array_sort(F.collect_set(F.struct("date", "id"))).alias("_charges"))
    o = orders.where(F.col("order_date").isNotNull()).groupBy("account_id", F.col("total_charged").alias("amount")).agg(
        F.array_sort(F.collect_set(F.struct("file_id", "line_no", "order_id", "order_date"))).alias("_orders"))
    assign = F.udf(lambda charge_days, order_days: assign_nearest(charge_days, order_days, days), "array<int>")
    in_days = lambda rows, date: F.transform(rows, lambda r: _day(r[date]))
    assigned = c.join(o, ["account_id", "amount"]).withColumn(
        "_taken", assign(in_days("_charges", "date"), in_days("_orders", "order_date")))
    pairs = F.filter(F.transform("_charges", lambda charge, at: F.struct(
        charge.alias("charge"), F.get("_orders", F.get("_taken", at)).alias("order"))), lambda p: p["order"].isNotNull())
    return assigned.select("account_id", "amount", F.inline(pairs)).select(
        "charge.id", "account_id", "amount", "order.file_id", "order.line_no", "order.order_id",
        F.datediff("charge.date", "order.order_date").cast("int").alias("lag_days"))


def unmatched_charges(charges: DataFrame, orders: DataFrame, days: int = 5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Charges with no order row of equal amount dated within ``days``; ``keep`` names further columns."""
    c = charges.select("id", "account_id", "date", "amount", *keep, _bucket(_day("date"), days).alias("_bucket"))
    o = orders.where(F.col("total_charged").isNotNull()).select(
        F.col("account_id").alias("_o_account"), F.col("total_charged").alias("_o_amount"),
        "order_date", _near_buckets(_day("order_date"), days).alias("_near"))
    cond = ((c["account_id"] == o["_o_account"]) & (c["amount"] == o["_o_amount"])
            & (c["_bucket"] == o["_near"]) & within_days(days, c["date"], o["order_date"]))
    return c.join(o, cond, "left_anti").drop("_bucket")


def near_amount_matches(open_charges: DataFrame, orders: DataFrame, card_charges: DataFrame,
                        tolerance: int = 1000, days: int = 5) -> DataFrame:
    """Open charges that no order row equals, each with the unpaid order row
    nearest in amount (at most ``tolerance`` milliunits and ``days`` away).

    Ties go to the nearest date, then to the smaller file and line.  Amount and
    date buckets are part of the join key; only the best row is kept per charge.
    """
    c = unmatched_charges(open_charges, orders, days).select(
        "*", _bucket(F.col("amount"), tolerance).alias("_amounts"), _bucket(_day("date"), days).alias("_days"))
    o = (orders_without_charge(orders, card_charges, days).withColumnRenamed("account_id", "_o_account")
         .withColumn("_near_amounts", _near_buckets(F.col("total_charged"), tolerance))
         .withColumn("_near_days", _near_buckets(_day("order_date"), days)))
    off = F.abs(F.col("amount") - F.col("total_charged"))
    cond = ((F.col("account_id") == F.col("_o_account")) & (F.col("_amounts") == F.col("_near_amounts"))
            & (F.col("_days") == F.col("_near_days")) & (off <= tolerance)
            & within_days(days, F.col("date"), F.col("order_date")))
    best = F.min(F.struct(off.alias("off"), F.abs(F.datediff("date", "order_date")).alias("apart"),
                          "file_id", "line_no", "order_id", "order_date", "total_charged"))
    return (c.join(o, cond).groupBy("id", "account_id", "date", "amount")
            .agg(best.alias("o"), F.count(F.lit(1)).alias("candidate_count"))
            .select("id", "account_id", "date", "amount", "o.file_id", "o.line_no", "o.order_id", "o.order_date",
                    "o.total_charged", (F.col("amount") - F.col("o.total_charged")).alias("difference"),
                    "candidate_count"))


def refund_matches(ledger: DataFrame, items: DataFrame, max_days: int | None = None) -> DataFrame:
    """Shop-card refunds (positive amounts) with every item line whose price
    they return: same account, ``item_total = -amount``, ordered on or before
    the refund date (and at most ``max_days`` earlier, if given).  Each pair is one row, so
    a refund of a repeated price lists every candidate line."""
    from .filters import shop_card
    refunds = ledger.where(shop_card() & (F.col("amount") > 0)).select(
        "id", "account_id", "date", "amount")
    lines = items.where(F.col("item_total") < 0).select(
        F.col("account_id").alias("_i_account"), (-F.col("item_total")).alias("_refund"),
        "order_id", "order_date", "file_id", "line_no", "title")
    cond = ((refunds["account_id"] == lines["_i_account"]) & (refunds["amount"] == lines["_refund"])
            & (refunds["date"] >= lines["order_date"]))
    if max_days is not None:
        cond &= refunds["date"] <= F.date_add(lines["order_date"], max_days)
    return refunds.join(lines, cond).select("id", "account_id", "date", "amount", "order_id",
                                            "order_date", "file_id", "line_no", "title")

"""What the one-to-one assignment of charges to order rows says about money: charges made twice, and monthly balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .matching import match_in_window, one_to_one_assignment


def first_of_each_day(orders: DataFrame) -> DataFrame:
    """The first order row of each account, amount and day; these suffice to find the one nearest to a charge."""
    first = F.min(F.struct("file_id", "line_no", "order_id")).alias("row")
    return orders.groupBy("account_id", "total_charged", "order_date").agg(first).select(
        "account_id", "total_charged", "order_date", "row.*")


def double_charges(charges: DataFrame, orders: DataFrame, days: int = 5) -> DataFrame:
    """Charges for an order row that another charge has already paid.

    These are the charges that the assignment leaves over although order rows of
    equal amount lie within ``days``.  Each shows the nearest such row and the
    charge that paid it.
    """
    spent = charges.where(F.col("amount") < 0).select("account_id", "id", "date", "amount")
    assigned = cut_lineage(one_to_one_assignment(spent, orders, days))
    row = F.struct(F.abs(F.datediff("date", "order_date")).alias("apart"), "file_id", "line_no", "order_id", "order_date")
    left = (match_in_window(spent.join(assigned, "id", "left_anti"), first_of_each_day(orders), days, "inner")
            .groupBy("account_id", "id", "date", "amount").agg(F.min(row).alias("row"))
            .select("account_id", "id", "date", "amount", "row.file_id", "row.line_no", "row.order_id", "row.order_date"))
    paid = assigned.select("file_id", "line_no", F.col("id").alias("paid_id"), "lag_days")
    return left.join(paid, ["file_id", "line_no"]).select(
        "account_id", "id", "date", "amount", "file_id", "line_no", "order_id", "order_date", "paid_id",
        F.date_add("order_date", F.col("lag_days")).alias("paid_date"))


def monthly_statement(charges: DataFrame, orders: DataFrame, days: int = 5) -> DataFrame:
    """Per account and month, in milliunits: what was ordered, what was charged, and the amounts between the two.

    charged = ordered - unpaid - paid_other_month + for_other_month + unexplained.
    """
    assigned = cut_lineage(one_to_one_assignment(charges, orders, days)).select("id", "file_id", "line_no", "lag_days")
    month = lambda date: F.trunc(date, "month")

    def amounts(rows: DataFrame, date: str, amount: str, other, columns: tuple[str, str, str]) -> DataFrame:
        """The amounts of rows: all of them, those not assigned, and those assigned to a row of another month."""
        unassigned = F.col("lag_days").isNull()
        parts = (F.lit(True), unassigned, ~unassigned & (month(date) != month(other)))
        return rows.where(F.col(amount) < 0).select("account_id", month(date).alias("month"), *[
            F.when(part, F.col(amount)).alias(name) for part, name in zip(parts, columns)])

    ordered = amounts(orders.join(assigned, ["file_id", "line_no"], "left"), "order_date", "total_charged",
                      F.date_add("order_date", F.col("lag_days")), ("ordered", "unpaid", "paid_other_month"))
    charged = amounts(charges.join(assigned, "id", "left"), "date", "amount",
                      F.date_sub("date", F.col("lag_days")), ("charged", "unexplained", "for_other_month"))
    return ordered.unionByName(charged, allowMissingColumns=True).groupBy("account_id", "month").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
        for c in ("ordered", "unpaid", "paid_other_month", "charged", "for_other_month", "unexplained")])

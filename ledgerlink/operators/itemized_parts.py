"""Which lines of an order did each of its charges pay?

An order billed in several charges has one split, but the ledger needs one per
charge.  Orders whose lines don't add up to their payment are dropped by a join;
the lines of each other order are then divided on their own.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import memo_count, split_lines
from ..sources.sinks import update_payloads, write_payloads
from .filters import uncategorized_non_transfers
from .splits import ORDER

WIDEST = 1 << 23  # sums kept per line; wider orders are searched by their bounds alone


def divide_lines(lines: list[int], totals: list[int]) -> list[int] | None:
    """For each line the total it counts towards, so that all are met exactly; None if there is no way.

    Of several ways it is the one that gives the first line to the earliest
    total, then the second line, and so on.  What is left to meet after some lines
    is tried once, however many ways lead there, and only if the lines that
    follow can add up to each part of it.
    """
    if sum(lines) != sum(totals) or (not lines and any(totals)):
        return None
    low, high = [0], [0]  # the least and most that the lines from each place on can add up to
    for amount in reversed(lines):
        low.append(low[-1] + min(amount, 0))
        high.append(high[-1] + max(amount, 0))
    unit = gcd(*lines, *totals) or 1
    sums = [1]  # of the lines from each place on, all that they can add up to: bit k stands for low + k units
    if (high[-1] - low[-1]) // unit < WIDEST:
        for amount in reversed(lines):
            sums.append(sums[-1] | sums[-1] << abs(amount) // unit)
    low, high, sums = low[::-1], high[::-1], sums[::-1]

    def reached(at: int, rest: int) -> bool:
        return low[at] <= rest <= high[at] and (len(sums) <= at or bool(sums[at] >> (rest - low[at]) // unit & 1))

    left, chosen, dead, total = list(totals), [], set(), 0
    while len(chosen) < len(lines):
        at = len(chosen)
        while total < len(left):
            left[total] -= lines[at]
            if (at + 1, *left) not in dead and all(reached(at + 1, rest) for rest in left):
                break
            left[total] += lines[at]
            total += 1
        if total < len(left):
            chosen.append(total)
            total = 0
            continue
        if not chosen:
            return None
        dead.add((at, *left))
        total = chosen.pop()
        left[total] += lines[at - 1]
        total += 1
    return chosen


def itemize_charges_in_parts(payments: DataFrame, splits: DataFrame) -> DataFrame:
    """One row per order and charge with the lines that this charge paid.

    ``payments`` are orders with the charges that paid them together, ``splits``
    the orders' lines.  Orders with a line of unknown amount, or whose lines
    can't be divided to meet each charge exactly, are left out.
    """
    divide = F.udf(lambda lines, totals: divide_lines([int(a) for a in lines], [int(t) for t in totals]), "array<int>")
    lines = F.transform("subtransactions", lambda x: F.struct(x["memo"].alias("title"), x["amount"].alias("amount")))
    known = splits.where(F.col("item_total").isNotNull()).select(
        *ORDER, F.col("item_total").alias("total_charged"), lines.alias("_lines"))
    divided = (payments.join(known, [*ORDER, "total_charged"])
               .withColumn("_charge_of", divide(F.col("_lines.amount"), "amounts")).where("_charge_of is not null"))
    each = divided.select(*ORDER, "_lines", "_charge_of", F.posexplode(F.arrays_zip("ids", "dates", "amounts")).alias("_at", "_charge"))
    return (each.withColumn("_own", F.filter("_lines", lambda _, i: F.col("_charge_of")[i] == F.col("_at")))
            .select(*ORDER, F.col("_charge.ids").alias("id"), F.col("_charge.dates").alias("date"),
                    F.col("_charge.amounts").alias("amount"), F.size("_own").cast("long").alias("line_count"),
                    memo_count("_own").alias("memo"), split_lines("_own").alias("subtransactions")))


def publish_parts(parts: DataFrame, ledger: DataFrame, batch_size: int = 500, path: str | None = None) -> DataFrame:
    """Memos and split lines of uncategorised charges as JSON documents per account for the ledger service.

    Charges that took part in paying several orders are left alone.  The
    documents are written below ``path``, a new folder; without one this is a dry
    run that only returns them.
    """
    clear = parts.groupBy("account_id", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("memo").alias("memo"), F.first("subtransactions").alias("subtransactions")).where("_n = 1")
    updates = clear.join(uncategorized_non_transfers(ledger).select("id"), "id", "left_semi").drop("_n")
    return write_payloads(update_payloads(updates, ["id", "memo", "subtransactions"], batch_size), path or "", dry_run=path is None)

"""Order lines divided among the charges that paid them, on rows made up for the tests and on the stored tables."""

import json
import random
import tracemalloc
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators.itemized_parts import divide_lines, itemize_charges_in_parts, publish_parts

DAY = date(2025, 3, 1)
# prices made up so that no division meets all three charges
NO_WAY = [-10 * (997 + 613 * k * k % 7919) for k in range(13)]
PAYMENT = "account_id long, order_id string, order_date date, total_charged long, ids array<string>, dates array<date>, amounts array<long>"
SPLIT = "account_id long, order_id string, item_total long, subtransactions array<struct<amount:bigint,memo:string>>"


def brute_force(lines, totals):
    for way in product(range(len(totals)), repeat=len(lines)):
        if all(sum(a for a, w in zip(lines, way) if w == t) == total for t, total in enumerate(totals)):
            return list(way)


def test_division_equals_brute_force():
    draw = random.Random(3)
    found = 0
    for _ in range(1500):
        lines = [draw.randint(-6, 2) for _ in range(draw.randint(0, 7))]
        totals = [draw.randint(-9, -1) for _ in range(draw.randint(1, 2))]
        totals.append(sum(lines) - sum(totals) + draw.choice([0, 0, 0, 1]))
        assert divide_lines(lines, totals) == brute_force(lines, totals), (lines, totals)
        found += divide_lines(lines, totals) is not None
    assert 100 < found < 1400


def test_long_orders_are_divided_quickly():
    lines = [-1000 - 10 * (k % 50) for k in range(300)]
    owner = divide_lines(lines, [sum(lines[:100]), sum(lines[100:])])
    assert sum(a for a, o in zip(lines, owner) if o == 0) == sum(lines[:100])


def test_orders_that_cant_be_divided_take_little_memory():
    third = sum(NO_WAY) // 30 * 10
    tracemalloc.start()
    assert divide_lines(NO_WAY, [third, third + 70, sum(NO_WAY) - 2 * third - 70]) is None
    assert tracemalloc.get_traced_memory()[1] < 2_000_000
    tracemalloc.stop()


def rows(spark):
    payments = [(1, "two", DAY, -600, ["a", "b"], [DAY, DAY], [-500, -100]), (1, "no way", DAY, -600, ["c", "d"], [DAY, DAY], [-350, -250]),
                (1, "unknown", DAY, -600, ["e", "f"], [DAY, DAY], [-500, -100]), (1, "again", DAY, -200, ["b", "g"], [DAY, DAY], [-100, -100])]
    lines = [(-100, "pen"), (-300, None), (-100, "pen"), (-100, "ink")]
    splits = [(1, "two", -600, lines), (1, "no way", -600, lines), (1, "unknown", None, [(-600, "x"), (None, "y")]),
              (1, "again", -200, [(-100, None), (-100, "cup")])]
    return itemize_charges_in_parts(spark.createDataFrame(payments, PAYMENT), spark.createDataFrame(splits, SPLIT))


def test_each_charge_gets_its_lines(spark):
    found = {(r["order_id"], r["id"]): (r["line_count"], r["memo"], [tuple(s) for s in r["subtransactions"]]) for r in rows(spark).collect()}
    assert found == {("two", "a"): (3, "(3 items)", [(-100, "pen"), (-300, None), (-100, "pen")]), ("two", "b"): (1, "ink", []),
                     ("again", "b"): (1, None, []), ("again", "g"): (1, "cup", [])}


def test_only_clear_uncategorised_charges_are_published(spark, data_root):
    ledger = jobs.ingest_ledger_responses(spark, str(data_root / "sf0.001"))
    open_ids = [r["id"] for r in jobs.uncategorized_non_transfers(spark, str(data_root / "sf0.001")).limit(2).collect()]
    parts = rows(spark).withColumn("id", F.when(F.col("id") == "a", open_ids[0]).when(F.col("id") == "b", open_ids[1]).otherwise(F.col("id")))
    documents = [json.loads(r["payload"]) for r in publish_parts(parts, ledger).collect()]
    assert [t["id"] for d in documents for t in d["transactions"]] == [open_ids[0]]


def test_laws_hold_on_stored_tables(spark, data_root):
    folder = str(data_root / "sf0.01")
    parts = jobs.itemize_charges_in_parts(spark, folder).cache()
    assert parts.count()
    assert parts.where(F.size("subtransactions") > 0).where(
        F.aggregate("subtransactions.amount", F.lit(0).cast("long"), lambda a, b: a + b) != F.col("amount")).isEmpty()
    lines = parts.groupBy("account_id", "order_id").agg(F.sum("line_count").alias("n"))
    assert lines.join(jobs.order_splits(spark, folder), ["account_id", "order_id"]).where("n != item_count").isEmpty()

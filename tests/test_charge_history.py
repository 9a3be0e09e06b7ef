"""Past charges, recurring ones and payments in parts, on rows made up for the tests."""

import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F

from ledgerlink.operators import part_payments
from ledgerlink.operators.part_payments import orders_paid_in_parts
from ledgerlink.operators.past_items import explain_past_charges
from ledgerlink.operators.recurring import monthly_runs

DAY = dt.date(2025, 12, 20)
ITEMS = "account_id long, file_id long, line_no int, order_id string, order_date date, title string, item_total long, item_total_text string"
CHARGES = "account_id long, id string, date date, amount long"


def day(n):
    return DAY + dt.timedelta(days=n)


def brute_force_sets(items, charges, lookback, max_size, n=30):
    for account, key, date, amount in charges:
        own = [i for i in items if i[0] == account and i[6] is not None and date - dt.timedelta(days=lookback) < i[4] <= date]
        own = sorted(sorted(own, key=lambda i: (i[3], i[2])), key=lambda i: i[4], reverse=True)[:n]
        for size in range(1, max_size + 1):
            for at in itertools.combinations(range(len(own)), size):
                if sum(own[p][6] for p in at) == amount:
                    yield account, key, date, amount, size, list(at), [own[p][3] for p in at], [own[p][5] for p in at]


def test_past_charges_equal_brute_force(spark):
    draw = random.Random(2)
    items = [(draw.choice([1, 1, 1, 2]), 1, i, f"o{draw.randint(0, 60)}", day(draw.randint(0, 25)), draw.choice([None, f"t{i}"]),
              draw.choice([None, 0, 500, -1000, -1500, -2000, -2500, -7000]), "") for i in range(150)]
    charges = [(draw.choice([1, 2, 3]), f"c{i}", day(draw.randint(-3, 40)), draw.choice([0, 500, -1000, -3500, -9000, -11000])) for i in range(40)]
    table = lambda rows: spark.createDataFrame(rows, ITEMS)
    find = lambda rows, size: sorted(tuple(r) for r in explain_past_charges(table(rows), spark.createDataFrame(charges, CHARGES), 10, size).collect())
    for size in (1, 3, 4):
        assert find(items, size) == sorted(brute_force_sets(items, charges, 10, size)), size
    later = [(1, 2, i, "new", day(20), "new", -500, "") for i in range(40)]
    old = {c[1] for c in charges if c[2] < day(20)}
    assert [r for r in find(items + later, 3) if r[1] in old] == [r for r in find(items, 3) if r[1] in old]


def test_runs_of_months(spark):
    dates = {"a": ["2025-11-30", "2025-12-01", "2025-12-31", "2026-01-05"],  # over the year's end, two in one month
             "b": ["2025-01-05", "2025-02-05", "2025-04-05", "2025-05-05"],  # a skipped month leaves two short runs
             "c": ["2025-01-31", "2025-02-28", "2025-03-31", "2025-05-01", "2025-06-01", "2025-07-01"]}
    rows = [(1, f"{k}{i}", dt.date.fromisoformat(d), -100 * (ord(k) - 96), "Uncategorized" if i else None)
            for k, own in dates.items() for i, d in enumerate(own)] + [(2, "x", dt.date(2026, 2, 1), -100, None), (1, "y", None, -100, None)]
    runs = monthly_runs(spark.createDataFrame(rows, CHARGES + ", category_name string"))
    assert sorted(map(tuple, runs.collect())) == [
        (1, -300, dt.date(2025, 1, 1), 3, 3, dt.date(2025, 3, 31), 2, ["c0", "c1", "c2"]),
        (1, -300, dt.date(2025, 5, 1), 3, 3, dt.date(2025, 7, 1), 3, ["c3", "c4", "c5"]),
        (1, -100, dt.date(2025, 11, 1), 3, 4, dt.date(2026, 1, 5), 3, ["a0", "a1", "a2", "a3"])]


def test_payments_equal_brute_force(spark):
    draw = random.Random(5)
    orders = [(draw.choice([1, 2]), f"o{i}", day(draw.randint(0, 20)), draw.choice([None, 0, -3000, -4500, -6000, -9000])) for i in range(40)]
    charges = [(draw.choice([1, 2]), f"c{i:02}", day(draw.randint(-6, 26)), draw.choice([-1000, -1500, -2000, -2500, -4000, 3000])) for i in range(45)]
    expected = []
    for account, order, date, total in orders:
        near = [c for c in charges if c[0] == account and c[3] < 0 and abs((c[2] - date).days) <= 5]
        for size in range(1, 5):
            paid = [s for s in itertools.combinations(sorted(near, key=lambda c: c[1]), size) if total and sum(c[3] for c in s) == total]
            if paid:
                best = min(paid, key=lambda s: (sum(abs((c[2] - date).days) for c in s), [c[1] for c in s]))
                expected += [(account, order, date, total, *[[c[k] for c in best] for k in (1, 2, 3)])] if size > 1 else []
                break
    rows = spark.createDataFrame(orders, "account_id long, order_id string, order_date date, total_charged long").select(
        "*", F.lit(0).alias("total_promotions"), F.lit(0).alias("shipping_charge"))
    found = orders_paid_in_parts(rows, spark.createDataFrame(charges, CHARGES), 5, 4)
    assert len({len(e[4]) for e in expected}) == 3 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_partial_payments_are_not_written(spark, monkeypatch):
    # 300 orders and 600 charges of one day, all of different amounts
    written = []
    monkeypatch.setattr(part_payments, "cut_lineage", lambda rows: written.append(rows.count()) or rows)
    orders = [(1, f"o{i}", DAY, -80_001 - 2 * i, 0, 0) for i in range(300)]
    charges = [(1, f"c{i:03}", DAY, -40_000 - 7 * i) for i in range(600)]
    found = orders_paid_in_parts(spark.createDataFrame(
        orders, "account_id long, order_id string, order_date date, total_charged long, total_promotions long, shipping_charge long"),
        spark.createDataFrame(charges, CHARGES)).collect()
    amounts = {-c[3] for c in charges}
    payable = {o[1] for o in orders if any(-o[3] - a in amounts and -o[3] != 2 * a for a in amounts)}
    assert payable and {r["order_id"] for r in found if len(r["ids"]) == 2} == payable
    assert max(written) <= len(orders)

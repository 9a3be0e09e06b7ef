"""Date and amount bands: both edges, and neighbours in different buckets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerlink.operators import matching
from ledgerlink.operators.checks import missing_export_periods
from ledgerlink.operators.matching import match_by_amount, match_in_window, near_amount_matches, orders_without_charge

START = date(2025, 3, 1)
LEDGER = "id string, account_id long, date date, amount long"
ORDERS = "account_id long, file_id long, line_no int, order_id string, order_date date, total_charged long"


def test_every_distance_around_a_band(spark):
    charges = spark.createDataFrame([(f"t{i}", 1, START + timedelta(i), -500) for i in range(30)], LEDGER)
    orders = spark.createDataFrame([(1, 1, i, f"o{i}", START + timedelta(i), -500) for i in range(0, 60, 7)], ORDERS)
    expected = {(i, j) for i in range(30) for j in range(0, 60, 7) if abs(i - j) <= 5}
    found = [(int(r.id[1:]), r.line_no) for r in match_in_window(charges, orders, 5, "inner").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert match_in_window(charges, orders, 5).select("id").distinct().count() == 30
    alone = {r.line_no for r in orders_without_charge(orders, charges, 5).collect()}
    assert alone == {j for j in range(0, 60, 7)} - {j for _, j in expected}


def test_nearest_amount_within_tolerance(spark):
    charges = spark.createDataFrame([("a", 1, START, -5000), ("b", 1, START, -9000), ("c", 2, START, -5000)], LEDGER)
    orders = spark.createDataFrame([
        (1, 1, 1, "edge", START + timedelta(5), -6000), (1, 1, 2, "far", START, -6001),
        (1, 1, 3, "late", START + timedelta(6), -5001), (1, 1, 4, "near", START - timedelta(5), -4100),
        (2, 1, 5, "tie", START + timedelta(1), -5010), (2, 1, 6, "nearer day", START, -4990)], ORDERS)
    found = {r.id: (r.order_id, r.difference, r.candidate_count)
             for r in near_amount_matches(charges, orders, charges).collect()}
    assert found == {"a": ("near", -900, 2), "c": ("nearer day", -10, 2)}


def test_gaps_between_exports(spark):
    files = spark.createDataFrame([
        (1, "items", "01-Mar-2025_to_10-Mar-2025.csv"), (1, "items", "20-Mar-2025_to_30-Mar-2025.csv"),
        (1, "items", "02-Mar-2025_to_04-Mar-2025.csv"), (1, "items", "renamed.csv")],
        "account_id long, report_kind string, file_name string")
    days = [0, 9, 10, 12, 18, 19, 40]
    charges = spark.createDataFrame([(f"t{i}", 1, START + timedelta(i), -1) for i in days], LEDGER)
    found = {(r.report_kind, r.gap_start, r.gap_end, r.charges)
             for r in missing_export_periods(charges, files).collect()}
    assert found == {("items", date(2025, 3, 11), date(2025, 3, 19), 3), ("items", date(2025, 3, 31), None, 1),
                     ("orders", None, None, 7)}


def test_many_tasks_share_the_pairs_of_a_frequent_amount(spark, monkeypatch):
    monkeypatch.setattr(matching, "PART_CHARGES", 10, raising=False)
    charges = spark.createDataFrame([(f"t{i}", 1, START, -500) for i in range(100)]
                                    + [("none", 1, START, -7), ("null", 1, START, None), (None, 2, START, -500)], LEDGER)
    orders = spark.createDataFrame([(1, 1, i, f"o{i}", START, -500) for i in range(20)]
                                   + [(2, 1, 20, "other", START, -500), (1, 1, 21, "null", START, None)], ORDERS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = match_by_amount(charges, orders, "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    pairs = [(r.id, r.line_no) for r in rows]
    expected = {(f"t{i}", j) for i in range(100) for j in range(20)} | {("none", None), ("null", None), (None, 20)}
    assert len(pairs) == len(expected) and set(pairs) == expected
    assert len({r.task for r in rows if r.account_id == 1 and r.amount == -500}) > 2

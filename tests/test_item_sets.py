"""Sets of items that add up to a charge: built from lists, without joins between sets."""

import datetime as dt
from itertools import combinations

from ledgerlink.operators.combinations import explain_partial_charges, member_lists, subset_sums
from ledgerlink.plans.suggest import explain_charges_by_combinations, unexplained_charges

DAY = dt.date(2024, 3, 5)
ITEMS = "account_id long, file_id long, line_no int, order_id string, order_date date, title string, item_total long"
LEDGER = "id string, account_id long, date date, amount long, approved boolean, account_name string, payee_name string"


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def rows(spark):
    prices = [-100, -200, -200, -700, None]
    items = spark.createDataFrame([(1, 1, n, "a", DAY, "t", p) for n, p in enumerate(prices, 1)], ITEMS)
    charge = lambda id, amount, day=DAY: (id, 1, day, amount, False, "AMZ Card", "shop")
    ledger = spark.createDataFrame([charge("two", -300), charge("none", -350), charge("late", -300, dt.date(2024, 3, 11))], LEDGER)
    return items, ledger


def test_sets_grow_without_joins(spark):
    prices = [-100, -200, -200, 50, -700]
    candidates = spark.createDataFrame([(a, i, p) for a in (1, 2) for i, p in enumerate(prices)],
                                       "account_id long, position int, item_total long")
    sets = subset_sums(member_lists(candidates), 3)
    assert "Join" not in plan(sets)
    want = sorted((a, list(c), c[0], c[-1], sum(prices[i] for i in c), k)
                  for a in (1, 2) for k in (1, 2, 3) for c in combinations(range(5), k))
    assert sorted(tuple(r) for r in sets.collect()) == want


def test_totals_are_not_gathered_before_they_meet_the_charges(spark):
    found = unexplained_charges(*rows(spark))
    assert "Aggregate" not in plan(found).split("Generate")[0]
    assert [r["id"] for r in found.collect()] == ["none"]


def test_parts_of_an_order_meet_charges_of_nearby_days(spark):
    items, ledger = rows(spark)
    orders = spark.createDataFrame([], "account_id long, total_charged long")
    found = explain_partial_charges(items, orders, ledger)
    assert plan(found).count("Join ") == 2  # with the amounts charged, then with the charges
    assert sorted((r["id"], r["lines"]) for r in found.collect()) == [("two", [1, 2]), ("two", [1, 3])]


def test_sets_of_a_charge_are_listed_from_stored_charges(spark):
    items, ledger = rows(spark)
    found = explain_charges_by_combinations(items, ledger)
    assert plan(found).count("Join ") == 2
    assert sorted((r["id"], r["positions"]) for r in found.collect()) == [
        ("late", [0, 1]), ("late", [0, 2]), ("two", [0, 1]), ("two", [0, 2])]

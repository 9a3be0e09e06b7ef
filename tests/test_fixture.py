"""Golden results on the hand-made account."""

from __future__ import annotations

import pytest

from fixture_tables import ACCOUNT, ledger_row, write_fixture
from ledgerlink import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def by_id(df, value_col):
    out: dict[str, set] = {}
    for r in df.collect():
        out.setdefault(r["id"], set()).add(r[value_col])
    return out


def test_memo_styles(spark, folder):
    lists = {r["order_id"]: r for r in jobs.order_memos_list(spark, folder).collect()}
    assert lists["A"]["memo_dollars"] == "(2): [10.0, 5.5] -- ['USB cable...', '27\" stand, black...']"
    assert lists["A"]["memo_milli"] == "(2): [-10000, -5500] -- ['USB cable...', '27\" stand, black...']"
    assert lists["B"]["memo_milli"] == "Stainless steel insulated water bot..."
    bracket = {r["order_id"]: r["memo"] for r in jobs.order_memos_bracket(spark, folder).collect()}
    assert bracket["A"] == '(2): [$10.00; $5.50]; [USB cable...; 27" stand, black...]'
    flat = {r["order_id"]: r["memo"] for r in jobs.review_order_memos(spark, folder).collect()}
    assert flat["A"] == '(2) 10.0; 5.5; USB cable...; 27" stand, black...'
    assert flat["B"] == "(1) 2.01; Stainless steel insulated water bottle 750 ml..."
    count = {r["order_id"]: r["memo"] for r in jobs.order_memos_count(spark, folder).collect()}
    assert count["A"] == "(2 items)"
    assert count["B"] == "Stainless steel insulated water bottle 750 ml"


def test_exact_money_and_flags(spark, folder):
    rows = jobs.annotate_and_flag_charges(spark, folder)
    got = by_id(rows, "order_id")
    assert got == {"t1": {"A"}, "t2": {"B"}, "t3": {"C"}, "t4": {"D", "E"}, "t5": {"F"},
                   "t6": {None}, "t7": {None}, "t10": {None}}
    flagged = {r["id"] for r in rows.collect() if r["flag_color"] == "red"}
    assert flagged == {"t6", "t7", "t10"}
    counts = {r["id"]: r["candidate_count"] for r in rows.collect()}
    assert counts["t4"] == 2 and counts["t6"] == 0 and counts["t1"] == 1
    assert {r["memo"] for r in rows.collect() if r["id"] == "t6"} == {"No match found"}


def test_matched_only(spark, folder):
    got = by_id(jobs.annotate_matched_charges(spark, folder), "order_id")
    assert got == {"t1": {"A"}, "t2": {"B"}, "t3": {"C"}, "t4": {"D", "E"}, "t5": {"F"}}


def test_date_band_edges(spark, folder):
    rows = jobs.annotate_charges_in_window(spark, folder)
    got = by_id(rows, "order_id")
    assert got == {"t1": {"A"}, "t2": {None}, "t3": {"C"}, "t4": {"D"}, "t5": {"F"},
                   "t6": {"G"}, "t7": {None}, "t10": {None}, "t11": {None}}
    red = {r["id"] for r in rows.collect() if r["flag_color"] == "red"}
    assert red == {"t2", "t6", "t7", "t10", "t11"}
    assert all(r["category_id"] is None and r["category_name"] is None for r in rows.collect())


def test_itemized_splits(spark, folder):
    splits = {r["order_id"]: r for r in jobs.order_splits(spark, folder).collect()}
    assert set(splits) == set("ABCDEFG")
    assert splits["C"]["item_total"] == -23990
    assert [(s["amount"], s["memo"]) for s in splits["C"]["subtransactions"]] == [
        (-20000, "Notebook"), (-3990, "Fees Promotions Coupons")]
    assert splits["D"]["subtransactions"] == [] and splits["D"]["memo"] == "Pen"
    assert splits["F"]["item_total"] == -7500
    assert splits["G"]["memo"] == "Fees Promotions Coupons"
    rows = jobs.itemize_charges(spark, folder)
    got = by_id(rows, "order_id")
    assert got == {"t1": {"A"}, "t2": {"B"}, "t3": {"C"}, "t4": {"D", "E"}, "t5": {None},
                   "t6": {"G"}, "t7": {None}}


def test_combinations_by_line(spark, tmp_path_factory):
    ledger = [ledger_row("c10", "2021-03-21", -10000, {}), ledger_row("c17", "2021-03-21", -17000, {}),
              ledger_row("c05", "2021-03-21", -500, {})]
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("combos")), ledger)
    cands = {r["position"]: r["line_no"] for r in jobs.recent_items_per_account(spark, folder).collect()}
    sets: dict[str, set] = {}
    for r in jobs.explain_charges_by_combinations(spark, folder).collect():
        sets.setdefault(r["id"], set()).add(frozenset(cands[p] for p in r["positions"]))
    assert sets["c10"] == {frozenset({1}), frozenset({2, 8}), frozenset({5, 7}), frozenset({6, 7})}
    assert sets["c17"] == {frozenset({1, 5}), frozenset({1, 6}), frozenset({2, 5, 8}),
                           frozenset({2, 6, 8}), frozenset({5, 6, 7})}
    assert "c05" not in sets
    assert [r["id"] for r in jobs.unexplained_charges(spark, folder).collect()] == ["c05"]


def test_bounds(spark, folder):
    b = jobs.ledger_read_bounds(spark, folder).collect()[0]
    assert (b["account_id"], str(b["earliest"]), str(b["bound_7"]), str(b["bound_10"])) == (
        ACCOUNT, "2021-03-01", "2021-02-22", "2021-02-19")
    ids = {r["id"] for r in jobs.ledger_since_bound(spark, folder).collect()}
    assert "t11" not in ids and "t1" in ids

"""Odd rows on top of the hand-made account (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from fixture_tables import ACCOUNT, ledger_row, write_fixture
from ledgerlink import jobs

NEWER_FILE = 101
OTHER = 2


def _odd_items():
    rows = [  # file 101 is a later export that holds order A again, changed
        (NEWER_FILE, 1, ACCOUNT, "03/01/21", "A", "USB cable", "1", "$10.00"),
        (NEWER_FILE, 2, ACCOUNT, "3/7/2021", "K", "Kid's desk", "1", "$1,002.01"),
        (NEWER_FILE, 3, ACCOUNT, "03/08/21", "L", None, "1", "$4.00"),
        (NEWER_FILE, 4, ACCOUNT, "03/08/21", "L", "Free sample", "1", "$0.00"),
        (NEWER_FILE, 5, ACCOUNT, "03/08/21", "L", "Returned lamp", "1", "-$3.00"),
        (NEWER_FILE, 6, ACCOUNT, "03/08/21", "L", "Blank price", "1", ""),
        (NEWER_FILE, 7, ACCOUNT, "", "Z", "No date", "1", "$1.00"),
        (NEWER_FILE, 8, ACCOUNT, "03/09/21", None, "No order", "1", "$1.00"),
    ]
    rows += [(NEWER_FILE, 100 + i, ACCOUNT, "03/10/21", "M", f"Bulk item number {i:02d} " + "x" * 40,
              "1", "$1.00") for i in range(36)]
    rows += [(300, 1, OTHER, "03/01/21", "Q", "Other shopper's cable", "1", "$15.50")]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files = [(NEWER_FILE, ACCOUNT, "items", "01-Mar-2021_to_30-Mar-2021 (1).csv", dt.datetime(2021, 4, 2)),
             (300, OTHER, "items", "01-Mar-2021_to_30-Mar-2021.csv", dt.datetime(2021, 3, 31))]
    return write_fixture(spark, str(tmp_path_factory.mktemp("odd")), extra_items=_odd_items(),
                         extra_files=files)


def test_newest_export_wins_and_bad_lines_are_set_aside(spark, folder):
    items = jobs.ingest_item_reports(spark, folder).collect()
    a = [(r["file_id"], r["line_no"]) for r in items if r["order_id"] == "A"]
    assert a == [(NEWER_FILE, 1)]
    by_title = {r["title"]: r for r in items if r["file_id"] == NEWER_FILE}
    assert by_title["Kid's desk"]["item_total"] == -1002010
    assert str(by_title["Kid's desk"]["order_date"]) == "2021-03-07"
    assert by_title["Free sample"]["item_total"] == 0
    assert by_title["Returned lamp"]["item_total"] == 3000
    assert by_title["Blank price"]["item_total"] is None
    assert None in by_title and "No date" not in by_title and "No order" not in by_title
    reasons = {(r["file_id"], r["line_no"]): r["reason"]
               for r in jobs.quarantine_bad_report_lines(spark, folder).collect()}
    assert reasons[(NEWER_FILE, 6)] == "bad_money" and reasons[(NEWER_FILE, 7)] == "bad_date"
    assert reasons[(NEWER_FILE, 8)] == "missing_order_id"
    assert (NEWER_FILE, 2) not in reasons


def test_memo_of_long_order_and_null_pieces(spark, folder):
    memos = {r["order_id"]: r for r in jobs.order_memos_list(spark, folder).collect()}
    m = memos["M"]["memo_milli"]
    assert m.startswith("(36): [-1000, -1000") and m.count("...'") == 36
    assert "'Bulk item number 00 xxxxxxxxxxxxxxx...'" in m
    assert memos["L"]["memo_dollars"] == (
        "(4): [4.0, 0.0, -3.0, ] -- ['...', 'Free sample...', 'Returned lamp...', 'Blank price...']")
    sums = {r["order_id"]: r for r in jobs.order_item_summaries(spark, folder).collect()}
    assert sums["L"]["order_total"] is None and sums["L"]["titles"][0] is None
    assert sums["M"]["order_total"] == -36000


def test_accounts_never_share_matches(spark, folder):
    rows = jobs.match_by_amount_inner(spark, folder).collect()
    assert all(r["account_id"] == ACCOUNT for r in rows)
    assert not [r for r in rows if r["order_id"] == "Q"]


def test_empty_ledger_gives_empty_results(spark, tmp_path_factory):
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("empty")), ledger_rows=[])
    assert jobs.annotate_and_flag_charges(spark, folder).count() == 0
    assert jobs.annotate_matched_charges(spark, folder).count() == 0
    assert jobs.build_update_payloads(spark, folder).count() == 0
    counts = jobs.run_counts(spark, folder).collect()
    assert [(r["charges_considered"], r["nothing_to_do"]) for r in counts] == [(0, True)]


def test_null_payee_is_kept_when_excluding_one(spark, tmp_path_factory):
    ledger = [ledger_row("p1", "2021-03-10", -1000, {"payee_name": None}),
              ledger_row("p2", "2021-03-10", -1000, {"payee_name": "Shop Marketplace"})]
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("payee")), ledger_rows=ledger)
    assert [r["id"] for r in jobs.review_open_charges(spark, folder).collect()] == ["p1"]


def test_file_checks_with_empty_and_renamed_files(spark, tmp_path_factory):
    files = [(400, ACCOUNT, "items", "01-Apr-2021_to_30-Apr-2021.csv", dt.datetime(2021, 5, 1)),
             (401, ACCOUNT, "items", "my export.csv", dt.datetime(2021, 5, 2))]
    items = [(401, 1, ACCOUNT, "04/03/21", "R", "Renamed file line", "1", "$1.00")]
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("files")), extra_items=items,
                           extra_files=files)
    checks = {r["file_id"]: r for r in jobs.validate_report_files(spark, folder).collect()}
    assert (checks[400]["line_count"], checks[400]["outside"], checks[400]["min_date"]) == (0, 0, None)
    assert checks[401]["period_start"] is None and checks[401]["outside"] is None
    assert checks[401]["line_count"] == 1
    fixture_file = checks[100]
    assert str(fixture_file["period_start"]) == "2021-03-01" and fixture_file["outside"] == 0
    latest = {(r["report_kind"]): r["file_id"] for r in jobs.latest_report_per_account(spark, folder).collect()}
    assert latest["items"] == 400

"""Laws checked against independent brute force on small generated inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerlink.functions.money import to_milliunits
from ledgerlink.operators.combinations import match_combinations, recent_items
from ledgerlink.operators.matching import one_to_one_assignment
from ledgerlink.operators.ranking import position_within
from ledgerlink.sources.reports import normalize_names


def test_money_is_exact_for_every_cent(spark):
    cents = spark.range(0, 100001).select(
        F.col("id"), F.format_string("$%s", F.format_number(F.col("id") / 100, 2)).alias("t"))
    bad = cents.where(to_milliunits("t") != -F.col("id") * 10).count()
    assert bad == 0
    odd = spark.createDataFrame([("$1,002.01",), ("-$3.00",), ("",), (None,), ("abc",), ("$0.00",)], "t string")
    assert [r[0] for r in odd.select(to_milliunits("t")).collect()] == [-1002010, 3000, None, None, None, 0]


def _candidates(spark, prices_by_account):
    rows = []
    for acct, prices in prices_by_account.items():
        for i, p in enumerate(prices):
            rows.append((acct, dt.date(2024, 1, 1) + dt.timedelta(days=i), f"o{i}", 1, p))
    schema = "account_id bigint, order_date date, order_id string, line_no int, item_total bigint"
    return recent_items(spark.createDataFrame(rows, schema).withColumns(
        {"file_id": F.lit(1).cast("bigint"), "title": F.lit("t"),
         "item_total_text": F.lit("")}), 30)


def _brute(prices, amount, max_size):
    # positions count from the newest, which is the last generated line
    newest_first = list(reversed(prices))[:30]
    out = set()
    for k in range(1, max_size + 1):
        for combo in itertools.combinations(range(len(newest_first)), k):
            if sum(newest_first[i] for i in combo) == amount:
                out.add(combo)
    return out


@pytest.mark.parametrize("max_size", [1, 2, 3, 4, 5])
def test_combinations_equal_brute_force(spark, max_size):
    rnd = random.Random(max_size)
    prices = {1: [rnd.choice([-1000, -2000, -2500, -3000, 0, 500, -1500]) for _ in range(12)],
              2: [rnd.choice([-1000, -2000, -4000]) for _ in range(35)]}
    charges = [(f"c{a}_{amt}", a, amt) for a in prices for amt in (-3000, -5000, -4500, 0, -999)]
    cands = _candidates(spark, prices)
    got = match_combinations(spark.createDataFrame(charges, "id string, account_id bigint, amount bigint"),
                             cands, max_size).collect()
    found = {}
    for r in got:
        found.setdefault(r["id"], set()).add(tuple(r["positions"]))
        assert r["set_size"] == len(r["positions"])
    for cid, acct, amt in charges:
        assert found.get(cid, set()) == _brute(prices[acct], amt, max_size), cid
    assert len(got) == sum(len(v) for v in found.values())


def _sequential_greedy(pairs):
    taken_c, taken_o, out = set(), set(), []
    for p in sorted(pairs, key=lambda p: (abs(p[4]), p[5], p[0], p[1], p[2])):
        if p[0] in taken_c or (p[1], p[2]) in taken_o:
            continue
        taken_c.add(p[0])
        taken_o.add((p[1], p[2]))
        out.append((p[0], p[1], p[2]))
    return sorted(out)


def test_one_to_one_equals_sequential_greedy(spark):
    rnd = random.Random(3)
    base = dt.date(2024, 3, 1)
    charges = [(f"t{i:03d}", 1, base + dt.timedelta(days=rnd.randint(0, 20)), rnd.choice([-100, -200]))
               for i in range(60)]
    orders = [(1, 10, j, f"o{j}", base + dt.timedelta(days=rnd.randint(0, 20)), rnd.choice([-100, -200]))
              for j in range(50)]
    c = spark.createDataFrame(charges, "id string, account_id bigint, date date, amount bigint")
    o = spark.createDataFrame(orders, "account_id bigint, file_id bigint, line_no int, order_id string, "
                                      "order_date date, total_charged bigint")
    got = sorted((r["id"], r["file_id"], r["line_no"]) for r in one_to_one_assignment(c, o, 5).collect())
    pairs = [(cid, f, ln, oid, (cd - od).days, cd) for cid, _, cd, amt in charges
             for _, f, ln, oid, od, tot in orders if amt == tot and abs((cd - od).days) <= 5]
    assert got == _sequential_greedy(pairs)
    assert len({g[0] for g in got}) == len(got) and len({g[1:] for g in got}) == len(got)


def test_one_to_one_of_a_very_frequent_amount(spark):
    # one price charged 5,000 times on two days: 25 million pairs, all but equally near
    day = F.date_add(F.lit(dt.date(2024, 3, 1)), (F.col("id") % 2).cast("int"))
    rows = spark.range(5000)
    c = rows.select(F.format_string("t%05d", "id").alias("id"), F.lit(1).alias("account_id"), day.alias("date"), F.lit(-100).alias("amount"))
    o = rows.select(F.lit(1).alias("account_id"), F.lit(1).alias("file_id"), F.col("id").alias("line_no"), F.lit("o").alias("order_id"),
                    day.alias("order_date"), F.lit(-100).alias("total_charged"))
    got = one_to_one_assignment(c, o, 5).collect()
    assert len(got) == 5000 and all(r["id"] == f"t{r['line_no']:05d}" and r["lag_days"] == 0 for r in got)


def test_positions_within_groups_match_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, id string")
    got = {(r["g"], r["id"]): r["position"] for r in position_within(df, ["g"], ["id"], slices=7).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        for i, key in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            expect[(g, key)] = i
    assert got == expect


def test_header_styles_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Order Date` int, `Item-Total ($)` int, `orderID` int")
    assert normalize_names(df, "space").columns == ["order_date", "item-total_($)", "orderid"]
    assert normalize_names(df, "nonword").columns == ["order_date", "item_total____", "orderid"]
    assert normalize_names(df, "nonword_run").columns == ["order_date", "item_total_", "orderid"]
    assert normalize_names(df, "snake").columns == ["order_date", "item_total", "order_id"]
    clash = spark.createDataFrame([(1, 2)], "`Order Date` int, `order date` int")
    with pytest.raises(ValueError):
        normalize_names(clash, "space")


def test_lag_quantiles_within_tolerance(spark, data_root):
    from ledgerlink.operators.stats import charge_lag_quantiles, unambiguous_lags
    from ledgerlink.plans.inputs import load_typed
    t = load_typed(spark, str(data_root / "sf0.001"))
    lags = {}
    for r in unambiguous_lags(t.orders, t.ledger).collect():
        lags.setdefault(r["account_id"], []).append(r["lag"])
    for r in charge_lag_quantiles(t.orders, t.ledger).collect():
        values = sorted(lags[r["account_id"]])
        n = len(values)
        assert r["pairs"] == n
        tol = max(1, 0.01 * n)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_decimal_text_of_dollars(spark):
    from ledgerlink.functions.money import dollars_text
    df = spark.createDataFrame([(-10000,), (-5500,), (-2010,), (0,), (3000,), (-1002010,), (None,)], "a bigint")
    assert [r[0] for r in df.select(dollars_text("a")).collect()] == [
        "10.0", "5.5", "2.01", "0.0", "-3.0", "1002.01", None]
    assert decimal.Decimal("2.01") == decimal.Decimal(
        df.select(dollars_text("a")).collect()[2][0])


def test_saved_json_responses_flatten_to_current_ledger(spark, tmp_path):
    import json
    from ledgerlink.sources.ledger import current_ledger, read_ledger_responses

    def txn(tid, amount, **over):
        row = {"id": tid, "date": "2024-05-01", "amount": amount, "memo": None, "approved": False,
               "flag_color": None, "account_name": "AMZ Card", "payee_name": "Shop",
               "category_id": None, "category_name": "Uncategorized",
               "transfer_transaction_id": None, "deleted": False,
               "subtransactions": [{"amount": -100, "memo": "a"}, {"amount": -50, "memo": None}]}
        row.update(over)
        return row
    # made-up saved responses: the second shows t1 approved and t2 deleted
    docs = [{"account_id": 7, "response_id": 1, "fetched_at": "2024-05-02T00:00:00",
             "data": {"transactions": [txn("t1", -150), txn("t2", -20)]}},
            {"account_id": 7, "response_id": 2, "fetched_at": "2024-05-09T00:00:00",
             "data": {"transactions": [txn("t1", -150, approved=True), txn("t2", -20, deleted=True)]}}]
    path = tmp_path / "responses"
    path.mkdir()
    (path / "r.json").write_text("\n".join(json.dumps(d) for d in docs))
    rows = read_ledger_responses(spark, str(path))
    assert rows.count() == 4
    now = current_ledger(rows).collect()
    assert [(r["id"], r["approved"]) for r in now] == [("t1", True)]
    assert [(s["amount"], s["memo"]) for s in now[0]["subtransactions"]] == [(-100, "a"), (-50, None)]


def test_latest_period_export_lines(spark):
    import datetime as dt
    from ledgerlink.sources.reports import latest_report_lines
    files = spark.createDataFrame([
        (1, 9, "items", "01-Mar-2021_to_30-Mar-2021.csv", dt.datetime(2021, 3, 31)),
        (2, 9, "items", "01-Mar-2021_to_30-Mar-2021 (1).csv", dt.datetime(2021, 4, 2)),
        (3, 9, "items", "my renamed export.csv", dt.datetime(2021, 5, 1)),
        (4, 9, "orders", "01-Mar-2021_to_30-Mar-2021.csv", dt.datetime(2021, 6, 1))],
        "file_id bigint, account_id bigint, report_kind string, file_name string, modified_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 1)], "file_id bigint, line_no int")
    got = sorted(tuple(r) for r in latest_report_lines(files, lines, "items").collect())
    assert got == [(2, 1), (2, 2)]


def test_report_dates_match_python_calendar(spark):
    from ledgerlink.functions.dates import parse_report_date
    rnd = random.Random(9)
    texts = []
    for _ in range(400):
        m, d, y = rnd.randint(0, 13), rnd.randint(0, 32), rnd.choice([rnd.randint(0, 99), rnd.randint(1990, 2030)])
        style = rnd.randint(0, 3)
        texts.append({0: f"{m:02d}/{d:02d}/{y % 100:02d}", 1: f"{m}/{d}/{y}", 2: f"{m:02d}/{d:02d}/{y}",
                      3: f"{m}-{d}-{y}"}[style])
    texts += ["", " 01/02/25", "1/2/25", "02/29/24", "02/29/25", None]

    def expected(t):
        if t is None:
            return None
        import re as _re
        hit = _re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})", t)
        if not hit:
            return None
        m, d, y = int(hit[1]), int(hit[2]), hit[3]
        year = 2000 + int(y) if len(y) == 2 else int(y)
        try:
            return dt.date(year, m, d)
        except ValueError:
            return None
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_report_date("t")).collect()]
    assert got == [expected(t) for t in texts]

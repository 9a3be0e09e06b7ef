"""Landed files, compared with what Python's own CSV and JSON readers make of them."""

import csv
import io
import json
from ledgerlink.plans.landed import reconcile_landed_files
from ledgerlink.sources.landed import ITEM_FIELDS, ORDER_FIELDS, landed_tables, read_landed_files
from ledgerlink.sources.ledger import TRANSACTION
from ledgerlink.sources.tables import Tables

LANDED = "file_id long, account_id long, kind string, file_name string, modified_at timestamp, content string"


def python_tables(spark, landed):
    """The same tables by plain Python, file by file."""
    lines, transactions = {"items": [], "orders": []}, []
    for f in landed.collect():
        if f["kind"] == "ledger":
            try:
                found = json.loads(f["content"])["data"]["transactions"]
            except (ValueError, KeyError):
                continue
            transactions += [(f["account_id"], f["file_id"], f["modified_at"], *[
                [(s["amount"], s["memo"]) for s in t[c.name]] if c.name == "subtransactions" else t[c.name] for c in TRANSACTION]) for t in found]
            continue
        records = [r for r in csv.reader(io.StringIO(f["content"].removeprefix("\ufeff"), newline="")) if r]
        names = [h.lower().replace(" ", "_") for h in records[0]] if records else []
        for i, record in enumerate(records[1:], 1):
            value = dict(zip(names, record))
            fields = ITEM_FIELDS if f["kind"] == "items" else ORDER_FIELDS
            lines[f["kind"]].append((f["file_id"], i, f["account_id"], *[value.get(c) or None for c in fields]))
    text = lambda fields: "file_id long, line_no int, account_id long, " + ", ".join(f"{c} string" for c in fields)
    txns = "account_id long, response_id long, fetched_at timestamp, " + TRANSACTION.simpleString()[len("struct<"):-1]
    return Tables(landed.selectExpr("file_id", "account_id", "kind as report_kind", "file_name", "modified_at"),
                  spark.createDataFrame(lines["items"], text(ITEM_FIELDS)), spark.createDataFrame(lines["orders"], text(ORDER_FIELDS)),
                  spark.createDataFrame(transactions, txns))


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


# The files below are made up for these tests.
ORDERS = "Order ID,Order Date,Total Charged,Shipping Charge,Total Promotions\nA-1,03/05/25,$12.50,$0.00,$0.00\n"
ITEMS = 'Order Date,Order ID,Title,Item Total\n03/05/25,A-1,"Lamp, 12"" tall\nwith shade",$7.50\n3/5/2025,A-1,Bulb,$5.00\n'
CHARGE = {"id": "t1", "date": "2025-03-06", "amount": -12500, "memo": None, "approved": False, "flag_color": None, "account_name": "AMZ Card",
          "payee_name": "Shop", "category_id": "c", "category_name": "Uncategorized", "transfer_transaction_id": None, "deleted": False,
          "subtransactions": []}
ANSWER = json.dumps({"data": {"transactions": [CHARGE, CHARGE | {"id": "t2", "amount": -1}], "server_knowledge": 5}})


def landed(spark, items=ITEMS, orders=ORDERS, *answers):
    files = [("items", items), ("orders", orders), *[("ledger", a) for a in answers or (ANSWER,)]]
    return spark.createDataFrame([(i, 7, kind, f"{i}.txt", None, content) for i, (kind, content) in enumerate(files)], LANDED).selectExpr(
        "file_id", "account_id", "kind", "file_name", "timestamp_seconds(1741651200 + file_id) as modified_at", "content")


def test_layout_does_not_matter(spark):
    plain = landed_tables(landed(spark))
    lines = [(0, 1, 7, "03/05/25", "A-1", 'Lamp, 12" tall\nwith shade', None, "$7.50"), (0, 2, 7, "3/5/2025", "A-1", "Bulb", None, "$5.00")]
    assert rows(plain.report_items) == lines
    variants = [
        "\ufeff" + ITEMS, ITEMS.rstrip("\n"), ITEMS + "\n\n", ITEMS.replace("Order Date", "order date"),
        '"Item Total","Notes","Order Date","Title","Order ID"\n"$7.50","a,b","03/05/25","Lamp, 12"" tall\nwith shade","A-1"\n'
        '"$5.00",,"3/5/2025","Bulb","A-1"\n']
    for content in variants:
        assert rows(landed_tables(landed(spark, content)).report_items) == lines, content
    assert rows(landed_tables(landed(spark, ITEMS, ORDERS.replace("\n", "\r\n"))).report_orders) == rows(plain.report_orders)
    for content in ("", "\ufeff", "Order ID,Title\n", "Order ID,Title"):
        assert rows(landed_tables(landed(spark, content)).report_items) == []
    short = landed_tables(landed(spark, 'Title,Order ID,Item Total\nX\n"",B-1,\n')).report_items
    assert rows(short) == [(0, 1, 7, None, None, "X", None, None), (0, 2, 7, None, "B-1", None, None, None)]


def test_one_run_writes_every_step(spark, tmp_path):
    broken = [ANSWER[:200], '{"error": {"id": "429", "name": "too_many_requests"}}', "", "null"]
    out = str(tmp_path / "run")
    result = reconcile_landed_files(landed(spark, ITEMS + "03/05/25,,No order,$1.00\n", ORDERS, *broken, ANSWER), out)
    memo = "(2): [-7500, -5000] -- ['Lamp, 12\" tall\nwith shade...', 'Bulb...']"
    assert {(r["id"], r["order_id"], r["memo"], r["flag_color"]) for r in result.collect()} == {
        ("t1", "A-1", memo, None), ("t2", None, "No match found", "red")}
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    assert [(r["line_no"], r["reason"]) for r in read("quarantine").collect()] == [(3, "missing_order_id")]
    assert sorted(r["file_id"] for r in read("empty_responses").collect()) == [2, 3, 4, 5]
    sent = [json.loads(r["value"]) for r in spark.read.text(f"{out}/updates").collect()]
    assert sent == [{"transactions": [{"id": "t1", "memo": memo, "flag_color": None}, {"id": "t2", "memo": "No match found", "flag_color": "red"}]}]
    assert spark.read.json(f"{out}/matches").count() == 2 and read("ledger").count() == 2


def test_reads_a_landing_folder(spark, tmp_path):
    for kind, name, content in (("items", "a b.csv", ITEMS), ("orders", "o.csv", ORDERS), ("ledger", "t.json", ANSWER)):
        folder = tmp_path / "in" / "account_id=7" / f"kind={kind}"
        folder.mkdir(parents=True)
        (folder / name).write_text(content, newline="")
    files = read_landed_files(spark, str(tmp_path / "in"))
    assert sorted(r["file_name"] for r in files.collect()) == ["a b.csv", "o.csv", "t.json"]
    assert {r["id"]: r["order_id"] for r in reconcile_landed_files(files, str(tmp_path / "out"), dry_run=True).collect()} == {"t1": "A-1", "t2": None}
    assert not (tmp_path / "out" / "updates").exists()

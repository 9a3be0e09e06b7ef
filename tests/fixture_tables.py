"""A hand-made account: item and order exports and a ledger response.

All rows are made up for the tests.  Expected results follow the library's
documented rules: exact milliunit money, 35-character short titles, a band
of five days either side, the 7- and 10-day read bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from ledgerlink.sources.ledger import SUBTRANSACTIONS

ACCOUNT = 1
ITEMS_FILE, ORDERS_FILE = 100, 200

ITEM_ROWS = [  # order_date, order_id, title, item_total
    ("03/01/21", "A", "USB cable", "$10.00"),
    ("03/01/21", "A", '27" stand, black', "$5.50"),
    ("03/02/21", "B", "Stainless steel insulated water bottle 750 ml", "$2.01"),
    ("03/03/21", "C", "Notebook", "$20.00"),
    ("03/04/21", "D", "Pen", "$7.00"),
    ("03/20/21", "E", "Ink", "$7.00"),
    ("03/05/21", "F", "Tape", "$3.00"),
    ("03/05/21", "F", "Glue", "$4.50"),
    ("03/06/21", "H", "Orphan item", "$1.10"),
]
ORDER_ROWS = [  # order_date, order_id, shipping, promotions, total
    ("03/01/21", "A", "$0.00", "$0.00", "$15.50"),
    ("03/02/21", "B", "$0.00", "$0.00", "$2.01"),
    ("03/03/21", "C", "$4.99", "$1.00", "$23.99"),
    ("03/04/21", "D", "$2.00", "$2.00", "$7.00"),
    ("03/20/21", "E", "$0.00", "$0.00", "$7.00"),
    ("03/05/21", "F", "$0.00", "$0.00", "$3.00"),
    ("03/05/21", "F", "$0.00", "$0.00", "$4.50"),
    ("03/07/21", "G", "$6.00", "$0.00", "$6.00"),
]
# id, date, amount, overrides of the default shop-card row
LEDGER_ROWS = [
    ("t1", "2021-03-06", -15500, {}),
    ("t2", "2021-03-08", -2010, {}),
    ("t3", "2021-03-03", -23990, {}),
    ("t4", "2021-03-05", -7000, {}),
    ("t5", "2021-03-06", -4500, {}),
    ("t6", "2021-03-07", -6000, {}),
    ("t7", "2021-03-09", 9990, {}),
    ("t8", "2021-03-02", -15500, {"approved": True, "category_name": "Office"}),
    ("t9", "2021-03-02", -15500, {"account_name": "Checking"}),
    ("t10", "2021-03-10", 50000, {"payee_name": "Transfer : Checking",
                                  "transfer_transaction_id": "x1", "category_name": None}),
    ("t11", "2021-02-20", -15500, {}),
]

FILES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("account_id", T.LongType()),
                      T.StructField("report_kind", T.StringType()),
                      T.StructField("file_name", T.StringType()),
                      T.StructField("modified_at", T.TimestampNTZType())])
ITEMS = T.StructType([T.StructField(n, t) for n, t in [
    ("file_id", T.LongType()), ("line_no", T.IntegerType()), ("account_id", T.LongType()),
    ("order_date", T.StringType()), ("order_id", T.StringType()), ("title", T.StringType()),
    ("quantity", T.StringType()), ("item_total", T.StringType())]])
ORDERS = T.StructType([T.StructField(n, t) for n, t in [
    ("file_id", T.LongType()), ("line_no", T.IntegerType()), ("account_id", T.LongType()),
    ("order_date", T.StringType()), ("order_id", T.StringType()),
    ("payment_method", T.StringType()), ("shipping_charge", T.StringType()),
    ("total_promotions", T.StringType()), ("total_charged", T.StringType())]])
LEDGER = T.StructType([T.StructField(n, t) for n, t in [
    ("id", T.StringType()), ("account_id", T.LongType()), ("response_id", T.LongType()),
    ("fetched_at", T.TimestampNTZType()), ("date", T.StringType()), ("amount", T.LongType()),
    ("memo", T.StringType()), ("approved", T.BooleanType()), ("flag_color", T.StringType()),
    ("account_name", T.StringType()), ("payee_name", T.StringType()),
    ("category_id", T.StringType()), ("category_name", T.StringType()),
    ("transfer_transaction_id", T.StringType()), ("deleted", T.BooleanType()),
    ("subtransactions", SUBTRANSACTIONS)]])


def ledger_row(tid, date, amount, over, account=ACCOUNT, response=1,
               fetched=dt.datetime(2021, 3, 12)):
    row = {"id": tid, "account_id": account, "response_id": response, "fetched_at": fetched,
           "date": date, "amount": amount, "memo": None, "approved": False, "flag_color": None,
           "account_name": "AMZ Card", "payee_name": "Shop", "category_id": "c0",
           "category_name": "Uncategorized", "transfer_transaction_id": None, "deleted": False,
           "subtransactions": []}
    row.update(over)
    return tuple(row[f.name] for f in LEDGER.fields)


def write_fixture(spark, folder: str, ledger_rows=None, extra_items=(), extra_files=()):
    files = [(ITEMS_FILE, ACCOUNT, "items", "01-Mar-2021_to_30-Mar-2021.csv",
              dt.datetime(2021, 3, 31)),
             (ORDERS_FILE, ACCOUNT, "orders", "01-Mar-2021_to_30-Mar-2021.csv",
              dt.datetime(2021, 3, 31)), *extra_files]
    items = [(ITEMS_FILE, i + 1, ACCOUNT, d, o, t, "1", p)
             for i, (d, o, t, p) in enumerate(ITEM_ROWS)] + list(extra_items)
    orders = [(ORDERS_FILE, i + 1, ACCOUNT, d, o, "Visa", s, pr, tot)
              for i, (d, o, s, pr, tot) in enumerate(ORDER_ROWS)]
    ledger = ledger_rows if ledger_rows is not None else [
        ledger_row(t, d, a, over) for t, d, a, over in LEDGER_ROWS]
    for name, rows, schema in [("report_files", files, FILES), ("report_items", items, ITEMS),
                               ("report_orders", orders, ORDERS), ("ledger_txns", ledger, LEDGER)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder

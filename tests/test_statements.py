"""Double charges and monthly statements, on rows made up for the tests and on the stored tables."""

from datetime import date

from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators.statements import double_charges, first_of_each_day, monthly_statement

JAN30, JAN31, FEB1, FEB3, MAR9 = date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 1), date(2025, 2, 3), date(2025, 3, 9)


def tables(spark):
    orders = [(1, 10, 1, "o1", JAN31, -500), (1, 10, 2, "o2", MAR9, -700), (1, 10, 3, "gift", MAR9, 0), (2, 11, 1, "o3", FEB1, -500)]
    charges = [(1, "a", FEB1, -500), (1, "b", FEB3, -500), (1, "c", MAR9, -900), (1, "refund", MAR9, 500), (2, "d", FEB1, -500)]
    return (spark.createDataFrame(charges, "account_id long, id string, date date, amount long"),
            spark.createDataFrame(orders, "account_id long, file_id long, line_no int, order_id string, order_date date, total_charged long"))


def test_a_second_charge_names_the_first(spark):
    assert list(map(tuple, double_charges(*tables(spark)).collect())) == [(1, "b", FEB3, -500, 10, 1, "o1", JAN31, "a", FEB1)]


def test_a_charge_meets_one_order_row_a_day(spark):
    charges, orders = tables(spark)
    more = spark.createDataFrame([(1, 10, i, f"more{i}", JAN31, -500) for i in range(3, 30)], orders.schema)
    many = spark.createDataFrame([(1, f"e{i:02}", FEB1, -500) for i in range(40)], charges.schema)
    days = first_of_each_day(orders.union(more)).where("account_id = 1 and total_charged = -500").collect()
    assert [(r.line_no, r.order_id) for r in days] == [(1, "o1")]
    found = double_charges(charges.union(many), orders.union(more)).collect()
    assert len(found) == 42 - 28 and {(r.line_no, r.order_id, r.paid_id) for r in found} == {(1, "o1", "a")}


def test_statement_by_month(spark):
    rows = {(r["account_id"], r["month"].month): tuple(r)[2:] for r in monthly_statement(*tables(spark)).collect()}
    assert rows == {(1, 1): (-500, 0, -500, 0, 0, 0), (1, 2): (0, 0, 0, -1000, -500, -500), (1, 3): (-700, -700, 0, -900, 0, -900),
                    (2, 2): (-500, 0, 0, -500, 0, 0)}


def test_laws_hold_on_stored_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    months = jobs.monthly_statement(spark, folder)
    assert months.where("charged != ordered - unpaid - paid_other_month + for_other_month + unexplained").count() == 0 < months.count()
    twice = jobs.double_charges(spark, folder).cache()
    ids = twice.select("id")
    assert twice.count() == ids.distinct().count() and twice.select(F.col("paid_id").alias("id")).intersect(ids).count() == 0

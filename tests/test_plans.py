"""Plan shape: the batch jobs stay inside Spark's join and codegen operators."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlink import jobs

JOBS = ["annotate_and_flag_charges", "annotate_matched_charges", "annotate_charges_in_window",
        "itemize_charges", "suggest_item_combinations", "review_order_memos",
        "review_open_charges", "cascade_reconcile", "explain_partial_charges",
        "match_in_date_window", "orders_without_charge", "changed_memo_updates",
        "charge_lag_quantiles", "validate_report_files", "latest_report_per_account"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python_operators(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_filters_reach_the_scan(spark, data_root):
    df = jobs.ingest_item_reports(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert "ReadSchema: struct<file_id:bigint,line_no:int,account_id:bigint,order_date:string," in plan


def test_recent_items_limit_before_the_shuffle(spark, data_root):
    df = jobs.recent_items_per_account(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def same_price(spark, n):
    """Items, orders and open charges of one price in one account."""
    day, rows = F.lit(date(2025, 3, 1)), spark.range(n).withColumn("account_id", F.lit(1))
    order = rows.select("account_id", F.format_string("o%05d", "id").alias("order_id"), day.alias("order_date"))
    items = order.select("*", F.lit(1).alias("line_no"), F.lit("pen").alias("title"), F.lit(-5990).alias("item_total"), F.lit("$5.99").alias("item_total_text"))
    ledger = rows.select("account_id", F.format_string("c%05d", "id").alias("id"), day.alias("date"), F.lit(-5990).alias("amount"),
                         F.lit("AMZ Card").alias("account_name"), F.lit(False).alias("approved"))
    return items, order.withColumn("total_charged", F.lit(-5990)), ledger

"""Reconcile online-shop order exports with a budgeting ledger on Spark.

The library turns raw order and item exports plus saved ledger responses into
typed tables, summarises orders as readable memos, matches card charges to
orders (by amount, by date band, by split sum or by item combinations), and
produces the ledger updates that follow.  Every function maps DataFrames to
DataFrames and leaves planning to Catalyst and adaptive query execution.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Each job against its reference SQL, run in DuckDB over the same files."""

from __future__ import annotations

import pytest

from ledgerlink import jobs
from ledgerlink.oracles import oracle_queries
from oracle_compare import compare

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, ORACLES[name])
    assert ok, message


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows copy of the tables")
    ok, message = compare(getattr(jobs, name)(spark, str(folder)), str(folder), ORACLES[name])
    assert ok, message

"""The command-line runner."""

from __future__ import annotations

from fixture_tables import write_fixture
from ledgerlink.__main__ import job_names, main


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert len(out) == len(job_names())
    assert all(line.split(": ", 1)[1] for line in out)


def test_runs_a_job_into_a_new_folder(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "in"))
    target = str(tmp_path / "out")
    assert main(["order_memos_count", folder, target, "--format", "json"]) == 0
    memos = {r["order_id"]: r["memo"] for r in spark.read.json(target).collect()}
    assert memos["A"] == "(2 items)"

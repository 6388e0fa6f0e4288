"""The command line lists every job and runs one."""

from __future__ import annotations

from roadside.__main__ import jobs, main
from roadside.operators.reports import REPORTS


def test_catalog_holds_the_reports_and_streams():
    names = set(jobs())
    assert set(REPORTS) <= names
    assert {"headline_metrics", "load_stop_csv", "stream_headline_metrics", "train_outcome_classifier"} <= names


def test_list_and_run(spark, sf0001, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_arrest_violations" in capsys.readouterr().out
    out = str(tmp_path / "result")
    assert main(["run", "top_arrest_violations", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5

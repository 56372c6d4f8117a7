"""The command-line entry point."""

from __future__ import annotations

from starload.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"load_all", "marketing_customer", "csv_ingest", "stream_fact_sales"} <= set(jobs)
    assert "source" not in jobs and "fresh_store" not in jobs


def test_run_a_job_to_parquet(spark, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["territory_distribution", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["--list"]) == 0
    assert "load_all" in capsys.readouterr().out

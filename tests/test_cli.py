"""The command line runs the audit and the ingest end to end."""

from __future__ import annotations

import json

from conftest import data_dir
from repairlens import cli


def test_audit_twice_then_nothing_new(spark, scratch, capsys):
    root = str(data_dir() / "odd")
    assert cli.main(["audit", "--extracts", root, "--store", f"{scratch}/store", "--run-date", "2026-01-05"]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["previous_run_date"] is None and first["new_step_cases"] == first["step_findings"] > 0
    assert cli.main(["audit", "--extracts", root, "--store", f"{scratch}/store", "--run-date", "2026-01-06"]) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert second["previous_run_date"] == "2026-01-05" and second["new_step_cases"] == 0
    assert second["critical"] is True


def test_ingest_prints_rows_per_extract(spark, scratch, capsys):
    root = str(data_dir() / "sf0.001")
    assert cli.main(["ingest", "--extracts", root, "--target", f"{scratch}/typed"]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines() if "\t" in line]
    counts = {name: int(n) for name, n in lines}
    assert counts["process_steps"] == spark.read.parquet(f"{root}/process_steps.parquet").count()
    assert len(counts) == 8

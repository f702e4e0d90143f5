"""Typed extract reading, validation, CSV round trips and the case store."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from conftest import data_dir
from helpers import bag
from repairlens.sources import extracts as ex
from repairlens.sources.case_store import CaseStore, load_previous_cases
from repairlens.sources.csv_io import contract_for, read_csv_text, read_csv_typed, write_csv_report
from repairlens.sources.schemas import EXTRACTS, STEP_CASE_SCHEMA
from small_delivery import PROCESS, text_frame


def test_missing_required_column_fails_before_reading(spark):
    steps = text_frame(spark, PROCESS).drop("workorder")
    with pytest.raises(ex.MissingColumnsError, match="process_steps.workorder"):
        ex.typed_extract(steps, EXTRACTS["process_steps"])
    report = ex.required_columns_missing({"process_steps": steps}, spark).collect()
    assert [(r[0], r[1]) for r in report] == [("process_steps", "workorder")]


def test_columns_bind_by_name_and_extras_are_ignored(spark):
    steps = text_frame(spark, PROCESS)
    shuffled = steps.select(*reversed(steps.columns), steps.step_id.alias("extra"))
    typed = ex.typed_extract(shuffled, EXTRACTS["process_steps"])
    assert typed.columns == EXTRACTS["process_steps"].column_names
    assert typed.schema == EXTRACTS["process_steps"].schema
    assert typed.count() == 9


def test_null_integer_key_fails_the_job(spark):
    # A made-up step row with no transaction sequence.
    bad = spark.createDataFrame(
        [("1", "1001", "RMA1-1001", None, "1", "RMA01", "PASS", None, None)],
        ", ".join(f"`{c}` string" for c in EXTRACTS["process_steps"].column_names),
    )
    with pytest.raises(PySparkException, match="trans_seq"):
        ex.typed_extract(bad, EXTRACTS["process_steps"]).collect()


def test_load_and_ingest_keep_every_row(spark, scratch):
    root = str(data_dir() / "odd")
    counts = {r["table_name"]: r["row_count"] for r in ex.ingest_extracts(spark, root, scratch).collect()}
    for name in EXTRACTS:
        assert counts[name] == spark.read.parquet(ex.extract_path(root, name)).count()
    stored = spark.read.parquet(ex.extract_path(scratch, "repair_status"))
    assert stored.schema == EXTRACTS["repair_status"].schema
    from repairlens.plans.findings import step_findings
    from repairlens.plans.prepare import PreparedTables

    from_typed = step_findings(PreparedTables(ex.load_extracts(spark, scratch)))
    from_raw = step_findings(PreparedTables(ex.load_extracts(spark, root)))
    assert bag(from_typed.collect()) == bag(from_raw.collect())


def test_csv_report_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up findings with awkward text: commas, quotes, line breaks, spaces, Unicode, empty text.
    rows = [
        (1, "10,01", 5, 'say "hi"\nnext line', 1, 1, "RMA01", None, " SHIPPED ", dt.datetime(2024, 1, 2, 3, 4, 5), None, "Unknown operation", dt.date(2024, 1, 3)),
        (2, "", None, "ünïcødé", 2, 3, "NA", "Debug", None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "x", dt.date(2024, 1, 4)),
    ]
    df = spark.createDataFrame(rows, STEP_CASE_SCHEMA)
    target = f"{scratch}/report"
    write_csv_report(df.limit(1), target)
    write_csv_report(df, target)
    back = read_csv_typed(spark, target, contract_for("cases", STEP_CASE_SCHEMA), na_tokens=())
    assert bag(back.collect()) == bag(df.collect())


def test_csv_scan_reads_na_tokens_as_null(spark, scratch):
    path = f"{scratch}/x.csv"
    with open(f"{scratch}/x.csv", "w", encoding="utf-8") as f:
        f.write('a,b\nNA,""\nN/A,x\n,nan\n')
    rows = read_csv_text(spark, path).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(None, ""), (None, "x"), (None, None)]


def test_previous_cases_missing_store_or_no_earlier_run(spark, scratch):
    assert load_previous_cases(spark, f"{scratch}/nothing", "2026-01-05").count() == 0
    path = str(data_dir() / "odd" / "step_case_history.parquet")
    assert load_previous_cases(spark, path, "1990-01-01").count() == 0
    prev = load_previous_cases(spark, path, "2026-01-05")
    history = spark.read.parquet(path)
    latest = history.agg({"file_date": "max"}).collect()[0][0]
    assert prev.count() == history.filter(history.file_date == latest).count()


def test_case_store_takes_only_completed_runs_as_baseline(spark, scratch):
    store = CaseStore(spark, scratch)
    rows = [(1, "a", 1, "w", 1, 1, "op", None, "s", None, None, "Unknown operation", dt.date(2024, 1, d)) for d in (1, 8)]
    store.import_snapshots(spark.createDataFrame(rows, STEP_CASE_SCHEMA))
    assert store.previous_run_date("2024-01-10") == dt.date(2024, 1, 8)
    # A partial snapshot of a later date without its summary row is not a completed run.
    store.write_step_snapshot(spark.createDataFrame(rows[:1], STEP_CASE_SCHEMA).drop("file_date"), "2024-01-09")
    assert store.previous_run_date("2024-01-10") == dt.date(2024, 1, 8)
    store.mark_complete("2024-01-09", 1, 0, 0)
    assert store.previous_run_date("2024-01-10") == dt.date(2024, 1, 9)
    assert store.previous_run_date("2024-01-09") == dt.date(2024, 1, 8)
    assert Counter(r["file_date"] for r in store.step_cases().collect()) == {
        dt.date(2024, 1, 1): 1,
        dt.date(2024, 1, 8): 1,
        dt.date(2024, 1, 9): 1,
    }


def test_csv_delivery_gives_the_same_findings(spark, scratch):
    from repairlens.plans.findings import step_findings, unit_findings
    from repairlens.plans.prepare import PreparedTables

    root = str(data_dir() / "odd")
    for name in EXTRACTS:
        write_csv_report(spark.read.parquet(ex.extract_path(root, name)), ex.extract_path(scratch, name, "csv"))
    from_parquet = PreparedTables(ex.load_extracts(spark, root))
    from_csv = PreparedTables(ex.load_extracts(spark, scratch, "csv", na_tokens=()))
    assert bag(step_findings(from_csv).collect()) == bag(step_findings(from_parquet).collect())
    assert bag(unit_findings(from_csv).collect()) == bag(unit_findings(from_parquet).collect())
    readings = ex.load_extracts(spark, scratch, "csv").parameter_readings
    assert readings.filter("parameter_value = 'N/A'").count() == 0


def test_case_history_update_replaces_only_its_date(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from repairlens.plans.audit import update_case_history

    store = CaseStore(spark, scratch)
    # Made-up captured cases of two earlier runs.
    old = [(1, "a", 1, "w", 1, 1, "op", None, "s", None, None, "Unknown operation", dt.date(2024, 1, d)) for d in (1, 8)]
    store.import_history(spark.createDataFrame(old, STEP_CASE_SCHEMA))
    findings = spark.createDataFrame(
        [(1, "a", 1, "w", 1, 1, "op", None, "s", None, None, "Unknown operation", None),
         (2, "b", None, None, 1, 1, "op", None, None, None, None, "Unknown operation", None),
         (2, "b", None, None, 1, 1, "op", None, None, None, None, "Unknown operation", None)],
        STEP_CASE_SCHEMA,
    ).drop("file_date")
    after = update_case_history(spark, findings, store, "2024-01-15").collect()
    by_date = Counter(r["file_date"] for r in after)
    assert by_date == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 8): 1, dt.date(2024, 1, 15): 2}
    again = update_case_history(spark, findings, store, "2024-01-15")
    assert bag(again.collect()) == bag(after)
    nothing_new = update_case_history(spark, findings.limit(1), store, "2024-01-22")
    assert Counter(r["file_date"] for r in nothing_new.collect()) == by_date
    dated = findings.withColumn("file_date", F.lit(dt.date(2024, 1, 9)))
    with pytest.raises(ValueError, match="other than the run date"):
        update_case_history(spark, dated, store, "2024-01-22")
    same_day = findings.withColumn("file_date", F.lit(dt.date(2024, 1, 22)))
    assert update_case_history(spark, same_day, store, "2024-01-22").count() == 4

"""Repeated run dates, and reports whose answers are worked out by hand on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import repairlens.plans.audit as audit
import small_delivery as small
from repairlens.functions.identifiers import to_rma_number
from repairlens.plans import analytics, checks
from repairlens.plans.prepare import PreparedTables
from repairlens.sources.case_store import CaseStore
from repairlens.sources.extracts import Extracts, typed_extract
from repairlens.sources.schemas import EXTRACTS, STEP_CASE_SCHEMA

DAY, NEXT = "2026-01-05", "2026-01-06"


def replace(extracts: Extracts, **new) -> Extracts:
    return Extracts(**{**extracts.as_dict(), **new})


def changed(spark, **texts):
    """The small delivery with some extracts replaced by CSV text."""
    new = {name: typed_extract(small.text_frame(spark, text), EXTRACTS[name]) for name, text in texts.items()}
    return replace(small.delivery(spark), **new)


def test_a_rerun_without_findings_leaves_empty_snapshots(spark, scratch):
    store = CaseStore(spark, scratch)
    first = audit.run_audit(spark, small.delivery(spark), store, DAY)
    before = (first.step_findings.count(), first.unit_findings.count())
    assert min(before) > 0
    none = replace(
        small.delivery(spark),
        **{n: getattr(small.delivery(spark), n).limit(0) for n in ("process_steps", "current_operation", "rma_dim")},
    )
    audit.run_audit(spark, none, store, DAY)
    later = CaseStore(spark, scratch)
    assert later.step_snapshot(DAY).count() == 0 and later.unit_snapshot(DAY).count() == 0
    assert later.step_cases().count() == 0 and later.unit_cases().count() == 0
    # Frames of the earlier attempt can still be read.
    assert (first.step_findings.count(), first.unit_findings.count()) == before


def test_a_stopped_rerun_is_no_baseline(spark, scratch, monkeypatch):
    whole = audit.run_audit(spark, small.delivery(spark), CaseStore(spark, scratch), DAY)
    n = whole.step_findings.count()

    def stop(*args):
        raise RuntimeError("stopped")

    store = CaseStore(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(store, "write_unit_snapshot", stop)
        with pytest.raises(RuntimeError):
            few = replace(small.delivery(spark), process_steps=small.delivery(spark).process_steps.limit(1))
            audit.run_audit(spark, few, store, DAY)
    after = audit.run_audit(spark, small.delivery(spark), CaseStore(spark, scratch), NEXT)
    assert str(after.previous_run_date) == DAY
    assert CaseStore(spark, scratch).step_snapshot(DAY).count() == n
    assert after.new_step_cases.count() == 0


def test_the_unit_audit_keeps_the_step_part(spark, scratch):
    whole = audit.run_audit(spark, small.delivery(spark), CaseStore(spark, scratch), DAY)
    units, new = audit.run_unit_audit(spark, small.delivery(spark), CaseStore(spark, scratch), DAY)
    assert units.count() == new.count() == whole.unit_findings.count()
    run = CaseStore(spark, scratch).runs().first()
    assert run.n_step_findings == whole.step_findings.count() and run.n_unit_findings == units.count()
    assert CaseStore(spark, scratch).step_snapshot(DAY).count() == run.n_step_findings


def test_history_update_writes_one_date(spark, scratch):
    store = CaseStore(spark, scratch)
    findings = spark.createDataFrame([], STEP_CASE_SCHEMA)
    one = audit.run_audit(spark, small.delivery(spark), store, DAY).step_findings
    audit.update_case_history(spark, one.limit(2), store, DAY)
    seen = {f for f in store.history().inputFiles()}
    audit.update_case_history(spark, one, store, NEXT)
    assert seen <= set(store.history().inputFiles())
    assert store.history().count() == one.count()
    # A rerun in which nothing is new empties that date only.
    audit.update_case_history(spark, findings.drop("file_date"), store, NEXT)
    assert [str(r[0]) for r in store.history().select("file_date").distinct().collect()] == [DAY]


def test_drift_counts_a_step_once_when_its_code_is_mapped_twice(spark):
    extracts = changed(spark, operations_mapping="operation,OPN_Map\nRMA09,Verify\nRMA09,Debug\n")
    stale = F.when(F.col("step_id") == 3, "Hold").otherwise(F.col("status"))
    t = PreparedTables(replace(extracts, current_operation=extracts.current_operation.withColumn("status", stale)))
    got = checks.current_status_drift(t).collect()
    assert [(r.step_id, r.serial_number, r.rma_number, r.current_status, r.process_status) for r in got] == [
        (3, "1001", 3000000001, "Hold", "PASS")
    ]


def test_coverage_counts_copies_once(spark):
    once = small.delivery(spark)
    twice = replace(
        once,
        process_steps=once.process_steps.union(once.process_steps),
        parameter_readings=once.parameter_readings.union(once.parameter_readings),
    )
    got = {r.OPN_Map: r for r in analytics.parameter_coverage_by_family(PreparedTables(twice)).collect()}
    # Debug: step 2 has two readings, step 4 has one. Verify: step 3 has none, step 7 has one.
    assert (got["Debug"].n_steps, got["Debug"].n_with_readings, got["Debug"].median_readings) == (2, 2, 1.5)
    assert (got["Verify"].n_steps, got["Verify"].n_with_readings, got["Verify"].median_readings) == (2, 1, 0.5)


def test_units_without_a_whole_key_have_no_span(spark):
    # Unit 7 has an RMA number but no serial; unit 4 has a serial but no RMA number.
    text = small.PROCESS + "20,,RMA3000000007-1,1,1,RMA01,PASS,2023-08-01 00:00:00,2023-09-01 00:00:00\n"
    got = {r.RMA_dim_id: r.shop_floor_hours for r in analytics.unit_turnaround(PreparedTables(changed(spark, process_steps=text))).collect()}
    assert got[7] is None and got[4] is None
    assert float(got[1]) == 5.0  # 08:00 to 13:00


def test_rework_loops_count_rounds_after_verify(spark):
    steps = ["RMA01", "RMA08", "RMA09", "RMA08", "RMA08", "RMA09", "RMA09", "RMA08"]
    lines = [
        f"{i},1001,RMA3000000001-1001,{i},1,{code},PASS,2023-08-01 {i + 8:02d}:00:00," for i, code in enumerate(steps)
    ]
    text = "\n".join([small.PROCESS.split("\n")[0], *lines, lines[3], "99,,RMA1-1,1,1,RMA08,PASS,2023-08-02 08:00:00,"])
    got = analytics.rework_loops(PreparedTables(changed(spark, process_steps=text))).collect()
    assert [tuple(r) for r in got] == [("1001", 3000000001, "Debug", 2)]


def test_floating_point_rma_numbers(spark):
    frame = spark.createDataFrame([(3000000001.0,), (12.0,), (None,)], "n double")
    assert [r[0] for r in frame.select(to_rma_number("n")).collect()] == [3000000001, 12, None]


def test_step_reports_are_packed_and_read_back_whole(spark, scratch):
    store = CaseStore(spark, scratch)
    run = audit.run_audit(spark, small.delivery(spark), store, DAY)
    for name, rows in (("step_findings", run.step_findings), ("new_step_cases", run.new_step_cases)):
        written = spark.read.option("header", True).csv(store.report_path(DAY, name))
        assert written.inputFiles() and all(f.endswith(".csv.gz") for f in written.inputFiles())
        assert written.count() == rows.count() > 0

"""Plan shape and properties that must hold for any input."""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from helpers import bag
from repairlens import jobs
from repairlens.operators.joins import anti_join, semi_join
from repairlens.plans import findings, status
from repairlens.plans.audit import run_audit
from repairlens.sources.case_store import CaseStore
from repairlens.sources.extracts import load_extracts

# Jobs that write files when called; their plans are covered through the lazy parts they run.
WRITING = {"audit_run", "audit_unit_findings", "audit_new_step_cases", "audit_new_unit_cases", "ingest_extracts", "case_history_update"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")


def plain_jobs():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        params = list(sig.parameters)
        returns_frame = sig.return_annotation in ("DataFrame", jobs.DataFrame)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "root"] and returns_frame and name not in WRITING:
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", plain_jobs())
def test_plans_stay_on_the_jvm_and_use_equi_joins(spark, name):
    if name == "unit_identity_components":
        pytest.skip("iterative; each round is a plain join and aggregate (covered by its own test)")
    df = getattr(jobs, name)(spark, str(data_dir() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_findings_do_not_depend_on_partitioning(spark):
    root = str(data_dir() / "odd")
    first = bag(jobs.audit_findings(spark, root).collect())
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        extracts = load_extracts(spark, root)
        shuffled = {name: extracts.table(name).repartition(7) for name in extracts.NAMES}
        from repairlens.plans.prepare import PreparedTables
        from repairlens.sources.extracts import Extracts

        second = bag(findings.step_findings(PreparedTables(Extracts(**shuffled))).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert first == second


def test_a_rerun_on_the_next_day_finds_nothing_new(spark, scratch):
    root = str(data_dir() / "odd")
    store = CaseStore(spark, scratch)
    first = run_audit(spark, load_extracts(spark, root), store, "2026-01-05")
    assert first.previous_run_date is None
    assert first.new_step_cases.count() == first.step_findings.count()
    second = run_audit(spark, load_extracts(spark, root), store, "2026-01-06")
    assert str(second.previous_run_date) == "2026-01-05"
    assert second.new_step_cases.count() == 0 and second.new_unit_cases.count() == 0
    rows = bag(second.step_findings.collect())
    again = run_audit(spark, load_extracts(spark, root), store, "2026-01-06")
    assert bag(again.step_findings.collect()) == rows
    assert store.runs().count() == 2


def test_status_lookup_keeps_the_base_rows(spark):
    t = jobs.tables(spark, str(data_dir() / "odd"))
    assert status.latest_repair_status(t.units, t.repair_status).count() == t.units.count()
    assert status.status_by_natural_key(t.process, t.units, t.repair_status).count() == t.process.count()


def test_semi_and_anti_joins_split_the_input(spark):
    t = jobs.tables(spark, str(data_dir() / "odd"))
    keys = ["serial_number", "rma_number"]
    matched = semi_join(t.process, t.units, keys)
    unmatched = anti_join(t.process, t.units, keys)
    assert bag(matched.unionByName(unmatched).collect()) == bag(t.process.collect())
    known = {tuple(r) for r in t.units.select(*keys).collect()}
    assert all(tuple(r) in known for r in matched.select(*keys).collect())
    assert not any(tuple(r) in known for r in unmatched.select(*keys).collect())

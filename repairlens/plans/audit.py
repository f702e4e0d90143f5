"""The daily audit run and the cumulative case history.

A run reads the eight extracts, runs the step checks and the unit check, and
keeps its findings in the case store under its run date. The step findings
are computed once, by the job that writes them as the run's snapshot; every
report, count and comparison after that reads the written snapshot, so the
checks never run twice and an executor lost after the write costs nothing.

Order of the writes, each replacing only this run date's output:

1. step and unit findings (Parquet, in a folder of this attempt);
2. one CSV folder of step findings split by rule (rules without rows make no
   folder), the unit report (a header even when empty), duplicate step keys;
3. new step and unit cases against the latest *completed* earlier run;
4. the date's published snapshots, then the run's summary row, which marks it complete.

A run that stops midway leaves no summary row, so it is never used as the
baseline, and its rerun replaces whatever it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.functions.times import as_date
from repairlens.operators.joins import stored_difference
from repairlens.plans.checks import duplicate_steps
from repairlens.plans.findings import new_cases, rule_name, step_findings, unit_findings
from repairlens.plans.prepare import PreparedTables
from repairlens.sources.case_store import CaseStore
from repairlens.sources.csv_io import write_csv_report
from repairlens.sources.extracts import Extracts, assert_required_columns
from repairlens.sources.schemas import STEP_CASE_SCHEMA, STEP_FINDING_NAMES


@dataclass(frozen=True)
class AuditResult:
    """What a run leaves behind, read from the store."""

    run_date: object
    step_findings: DataFrame
    unit_findings: DataFrame
    new_step_cases: DataFrame
    new_unit_cases: DataFrame
    previous_run_date: object
    critical: bool


def run_unit_audit(spark: SparkSession, extracts: Extracts, store: CaseStore, run_date) -> tuple[DataFrame, DataFrame]:
    """The unit part of the daily audit alone: unit findings, and those that the previous capture lacks.

    Writes the unit snapshot and reports; what the date's step audit recorded stays.
    """
    day = as_date(run_date)
    assert_required_columns(extracts.as_dict())
    previous = store.previous_run_date(day, "unit")
    store.write_unit_snapshot(unit_findings(PreparedTables(extracts)), day)
    units = store.unit_snapshot(day)
    new_units = new_cases(units, store.unit_snapshot(previous))
    write_csv_report(units, store.report_path(day, "unit_findings"))
    write_csv_report(new_units, store.report_path(day, "new_unit_cases"))
    store.mark_complete(day, None, units.count(), None)
    return units, new_units


def run_audit(spark: SparkSession, extracts: Extracts, store: CaseStore, run_date) -> AuditResult:
    """Run the daily audit for ``run_date`` and keep its findings in ``store``.

    Fails before any work when an extract lacks a required column. Rerunning
    with the same inputs and date returns the same rows. The returned frames
    read this attempt's own snapshots, so they stay valid when the date is run
    again.
    """
    day = as_date(run_date)
    assert_required_columns(extracts.as_dict())
    tables = PreparedTables(extracts)

    # The baseline is fixed before anything of this run is written.
    previous = store.previous_run_date(day)
    previous_units = store.previous_run_date(day, "unit")

    store.write_step_snapshot(step_findings(tables), day)
    store.write_unit_snapshot(unit_findings(tables), day)
    steps = store.step_snapshot(day)
    units = store.unit_snapshot(day)

    by_rule = steps.withColumn("rule", rule_name(F.col("dh_failure")))
    write_csv_report(by_rule, store.report_path(day, "step_findings"), ["rule"], compress=True)
    write_csv_report(units, store.report_path(day, "unit_findings"))
    duplicates = duplicate_steps(tables.process).checkpoint()
    write_csv_report(duplicates, store.report_path(day, "duplicate_step_keys"))

    new_steps = stored_difference(steps, store.step_snapshot(previous))
    new_units = new_cases(units, store.unit_snapshot(previous_units))
    write_csv_report(new_steps, store.report_path(day, "new_step_cases"), compress=True)
    write_csv_report(new_units, store.report_path(day, "new_unit_cases"))

    n_duplicates = duplicates.count()
    store.mark_complete(day, steps.count(), units.count(), n_duplicates)
    return AuditResult(day, steps, units, new_steps, new_units, previous, n_duplicates > 0)


def update_case_history(spark: SparkSession, findings: DataFrame, store: CaseStore, run_date) -> DataFrame:
    """Append today's new step cases to the cumulative history, stamped with ``run_date``.

    New cases equal (null equal to null, label included) no history row of any
    other date; ``file_date`` is ignored when matching. A case that already
    carries a ``file_date`` other than ``run_date`` fails the job. Only
    ``run_date``'s partition is written, replacing it on a rerun, also when no
    case is new any more. Returns the whole history after the update, which can
    still be read after the date is run again.
    """
    day = as_date(run_date)
    if "file_date" in findings.columns:
        # Checked on every incoming row, before anything is written; a check
        # inside the plan would only see the rows that survive the diff.
        misdated = findings.filter(F.col("file_date").isNotNull() & (F.col("file_date") != F.lit(day)))
        if not misdated.isEmpty():
            raise ValueError(f"incoming cases carry a file_date other than the run date {day}")
    known = store.history().filter(F.col("file_date") != F.lit(day))
    return _add_to_history(findings, known, store, day)


def _add_to_history(findings: DataFrame, known: DataFrame, store: CaseStore, day) -> DataFrame:
    """Store the findings that ``known`` lacks as the day's part of the history; ``known`` with them."""
    # The new cases are written to the session's checkpoint folder first, so the history can be read while its
    # part is replaced, and the result stays readable when the day is run again.
    fresh = new_cases(findings.select(*STEP_FINDING_NAMES), known.select(*STEP_FINDING_NAMES)).checkpoint()
    store.write_history(fresh, day)
    return known.unionByName(fresh.withColumn("file_date", F.lit(day)))


def rebuild_case_history(store: CaseStore, run_dates: list, delivery: Callable[[object], Extracts], again: bool = False) -> DataFrame:
    """Audit several past dates in order and build the cumulative case history from them.

    ``delivery`` gives the extracts as they stood on a run date. Each date adds
    the findings that equal no case of an earlier date, so cleared cases stay
    and no case stands under two dates. A date's part is complete once it is
    recorded; after a stop, the next call goes on with the first date that is
    not. With ``again`` all dates are audited anew. Returns the history up to
    the last date.
    """
    days = sorted({as_date(d) for d in run_dates})
    done = [] if again else store.history_dates()
    for i, day in enumerate(days):
        if day in done:
            continue
        # What later dates hold was compared with the old state of this one.
        done = [d for d in done if d < day]
        earlier = F.col("file_date").isin(days[:i]) if i else F.lit(False)
        extracts = delivery(day)
        assert_required_columns(extracts.as_dict())
        _add_to_history(step_findings(PreparedTables(extracts)), store.history().filter(earlier), store, day)
    return store.history().filter(F.col("file_date").isin(days))

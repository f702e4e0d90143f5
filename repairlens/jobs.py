"""Runnable jobs: each takes a Spark session and the folder holding the tables.

``root`` holds one Parquet table per extract (``<root>/<name>.parquet``) plus
the case tables captured by earlier runs (``step_case_history`` and
``unit_case_history``). Jobs that keep state write under the session's
``spark.checkpoint.dir`` in a folder derived from ``root``, so repeating a
job on the same input replaces its own earlier output.

The run dates below are keyword defaults so that each job reproduces the
audit of the delivered extracts; pass another ``run_date`` for another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairlens.functions import identifiers as ids
from repairlens.plans import analytics, checks, findings, links, status, steps, timeline
from repairlens.plans.audit import run_audit, run_unit_audit, update_case_history
from repairlens.plans.prepare import PreparedTables
from repairlens.session import work_folder
from repairlens.sources import extracts as ex
from repairlens.sources.case_store import CaseStore, load_previous_cases as load_previous
from repairlens.sources.csv_io import write_csv_report
from repairlens.sources.schemas import STEP_CASE_SCHEMA, UNIT_CASE_SCHEMA

# Run date of the delivered extracts' audit.
RUN_DATE = "2026-01-05"
# Run date at which the grace rule is reported.
GRACE_RUN_DATE = "2025-07-01"

STEP_HISTORY = "step_case_history"
UNIT_HISTORY = "unit_case_history"


def tables(spark: SparkSession, root: str) -> PreparedTables:
    """Prepared tables over the typed extracts under ``root``."""
    return PreparedTables(ex.load_extracts(spark, root))


def step_history(spark: SparkSession, root: str) -> DataFrame:
    """Step findings captured by earlier runs, with their run date."""
    return spark.read.parquet(ex.extract_path(root, STEP_HISTORY)).select(*STEP_CASE_SCHEMA.fieldNames())


def unit_history(spark: SparkSession, root: str) -> DataFrame:
    """Unit findings captured by earlier runs, with their run date."""
    return spark.read.parquet(ex.extract_path(root, UNIT_HISTORY)).select(*UNIT_CASE_SCHEMA.fieldNames())


def audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """The run's step findings as a lazy plan (no files written)."""
    return findings.step_findings(tables(spark, root))


# -- sources -----------------------------------------------------------------


def ingest_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Validate the eight extracts and store them as typed tables; rows per table."""
    return ex.ingest_extracts(spark, root, work_folder(spark, "typed-extracts", root))


def load_previous_cases(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Step cases of the latest capture before ``run_date`` (the new-case baseline)."""
    return load_previous(spark, ex.extract_path(root, STEP_HISTORY), run_date)


# -- column functions --------------------------------------------------------


def extract_rma_number(spark: SparkSession, root: str) -> DataFrame:
    """Each step's RMA number as parsed from its work order."""
    steps = ex.load_extracts(spark, root).process_steps
    text = ids.extract_rma_text("workorder")
    return steps.select("step_id", "workorder", text.alias("rma_text"), text.try_cast("long").alias("rma_number"))


def split_workorder(spark: SparkSession, root: str) -> DataFrame:
    """Each step's work order split into its RMA and serial parts."""
    steps = ex.load_extracts(spark, root).process_steps
    pieces = ids.split_workorder("workorder")
    return steps.select("step_id", "workorder", *[c.alias(n) for n, c in pieces.items()])


def normalize_serial(spark: SparkSession, root: str) -> DataFrame:
    """Each step's serial number as given and cleaned."""
    steps = ex.load_extracts(spark, root).process_steps
    return steps.select("step_id", "serial_no", ids.normalize_serial("serial_no").alias("serial_number"))


# -- prepared tables -----------------------------------------------------------


def prepare_process(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned step table: serial cleaned, operation family attached, RMA number derived."""
    return tables(spark, root).process


def prepare_current_operation(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current-step table, prepared from its own extract like the step table."""
    return tables(spark, root).current_operation


def prepare_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Measurements keyed by cleaned serial number and transaction sequence."""
    return tables(spark, root).parameters


def prepare_units(spark: SparkSession, root: str) -> DataFrame:
    """Portal units at the repair sites with their cleaned serial numbers."""
    return tables(spark, root).units


def prepare_rma_operations(spark: SparkSession, root: str) -> DataFrame:
    """RMA event log (Created, Receipt, Shipped) with dates as timestamps."""
    return tables(spark, root).rma_operations


def prepare_repair_status(spark: SparkSession, root: str) -> DataFrame:
    """Repair status log with the time of day folded into the date."""
    return tables(spark, root).repair_status


# -- status lookups ------------------------------------------------------------


def latest_repair_status(spark: SparkSession, root: str) -> DataFrame:
    """Each portal unit with its current repair status (latest log entry)."""
    t = tables(spark, root)
    return status.latest_repair_status(t.units, t.repair_status)


def latest_rma_status(spark: SparkSession, root: str) -> DataFrame:
    """Each portal unit with its current RMA status (latest event)."""
    t = tables(spark, root)
    return status.latest_rma_status(t.units, t.rma_operations)


def milestone_date(spark: SparkSession, root: str) -> DataFrame:
    """Each portal unit paired with the date of every Shipped event."""
    t = tables(spark, root)
    return status.milestone_date(t.units, t.rma_operations)


def status_by_natural_key(spark: SparkSession, root: str) -> DataFrame:
    """Each step with its unit's current repair status, looked up by unit key."""
    t = tables(spark, root)
    looked_up = status.status_by_natural_key(t.process, t.units, t.repair_status)
    return looked_up.select("step_id", "serial_number", "rma_number", "Current_Repair_Status")


# -- checks --------------------------------------------------------------------


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns missing from any extract (empty when the delivery is complete)."""
    raw = {name: ex.read_raw_extract(spark, root, name) for name in ex.EXTRACTS}
    return ex.required_columns_missing(raw, spark)


def check_duplicate_steps(spark: SparkSession, root: str) -> DataFrame:
    """Step keys (serial, transaction sequence, attribute code) held by more than one step row."""
    return checks.duplicate_steps(tables(spark, root).process)


def check_unknown_operation(spark: SparkSession, root: str) -> DataFrame:
    """Steps whose operation has no family."""
    return checks.unknown_operation(tables(spark, root))


def check_step_without_unit(spark: SparkSession, root: str) -> DataFrame:
    """Steps whose unit is not among the portal's repair-site units."""
    return checks.step_without_unit(tables(spark, root))


def check_workorder_format(spark: SparkSession, root: str) -> DataFrame:
    """Steps whose work order does not read RMA<number>-<own serial>."""
    return checks.workorder_format(tables(spark, root))


def check_closed_status(spark: SparkSession, root: str) -> DataFrame:
    """Current steps of units closed in the portal without a closing status."""
    return checks.closed_status(tables(spark, root))


def check_missing_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis steps with no measurement for their transaction."""
    return checks.missing_parameters(tables(spark, root))


def check_late_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis steps whose latest measurement was entered after checkout."""
    return checks.late_parameters(tables(spark, root))


def check_shipped_in_wip(spark: SparkSession, root: str) -> DataFrame:
    """Every step of a unit the portal records as shipped."""
    return checks.shipped_in_wip(tables(spark, root))


def check_open_unit_absent(spark: SparkSession, root: str) -> DataFrame:
    """Units still open in repair with no step on the shop floor."""
    return checks.open_unit_absent(tables(spark, root))


def check_open_unit_absent_grace(spark: SparkSession, root: str, run_date=GRACE_RUN_DATE, grace_days: int = 3) -> DataFrame:
    """Open units absent from the shop floor, received at least grace_days before run_date."""
    return checks.open_unit_absent_grace(tables(spark, root), run_date, grace_days)


def check_freshness(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Whether the step extract holds any activity on or after run_date."""
    return checks.freshness(ex.load_extracts(spark, root).process_steps, run_date)


def check_current_operation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Portal units with no row in the current-step extract."""
    return checks.current_operation_coverage(tables(spark, root))


def shipped_units_in_debug(spark: SparkSession, root: str) -> DataFrame:
    """Current Debug steps of units the portal has shipped."""
    return checks.shipped_units_in_debug(tables(spark, root))


# -- findings ------------------------------------------------------------------


def group_failures(spark: SparkSession, root: str) -> DataFrame:
    """One line per flagged step with all its labels joined in rule order."""
    return findings.group_failures(audit_findings(spark, root))


def findings_count_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Findings per rule at step and unit grain, 0 for rules without rows."""
    t = tables(spark, root)
    return findings.count_by_rule(spark, findings.step_findings(t), findings.unit_findings(t))


def new_cases_guarded(spark: SparkSession, root: str) -> DataFrame:
    """New step cases against all captured history, with every guard on."""
    return findings.new_cases_guarded(audit_findings(spark, root), step_history(spark, root), require_same_labels=True)


def fetch_head(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The first findings in a stable total order."""
    return findings.fetch_head(audit_findings(spark, root), limit)


def fetch_sample(spark: SparkSession, root: str, limit: int = 100, seed: int = 7) -> DataFrame:
    """A seeded sample of findings drawn without replacement."""
    return findings.fetch_sample(audit_findings(spark, root), limit, seed)


# -- the daily run -------------------------------------------------------------


def audit_store(spark: SparkSession, root: str) -> CaseStore:
    """The case store of ``root``'s audit, seeded with the captured history."""
    store = CaseStore(spark, work_folder(spark, "case-store", root))
    store.import_snapshots(step_history(spark, root), unit_history(spark, root))
    return store


def daily_audit(spark: SparkSession, root: str, run_date=RUN_DATE):
    """Run the daily audit into ``root``'s case store; returns what it left behind."""
    return run_audit(spark, ex.load_extracts(spark, root), audit_store(spark, root), run_date)


def audit_run(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Run the daily audit (writes snapshots and reports); this run's step findings."""
    return daily_audit(spark, root, run_date).step_findings


def audit_unit_findings(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Run the unit part of the daily audit; this run's unit findings."""
    return run_unit_audit(spark, ex.load_extracts(spark, root), audit_store(spark, root), run_date)[0]


def audit_new_step_cases(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Run the daily audit; step findings the previous completed run did not capture."""
    return daily_audit(spark, root, run_date).new_step_cases


def audit_new_unit_cases(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Run the unit part of the daily audit; unit findings the previous capture did not hold."""
    return run_unit_audit(spark, ex.load_extracts(spark, root), audit_store(spark, root), run_date)[1]


def case_history_update(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Append the run's new step cases to the cumulative history; the history after."""
    store = CaseStore(spark, work_folder(spark, "case-history", root))
    store.import_history(step_history(spark, root))
    return update_case_history(spark, audit_findings(spark, root), store, run_date)


# -- reports -------------------------------------------------------------------


def findings_by_operation(spark: SparkSession, root: str) -> DataFrame:
    """Findings counted per operation family and rule."""
    return analytics.findings_by_operation(audit_findings(spark, root))


def unit_finding_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: findings, distinct steps and distinct labels."""
    return analytics.unit_finding_summary(audit_findings(spark, root))


def approx_distinct_units_per_rule(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct units per rule (HyperLogLog)."""
    return analytics.approx_units_per_rule(audit_findings(spark, root))


def approx_step_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate step duration quantiles per operation family."""
    return analytics.step_duration_quantiles(tables(spark, root).process)


def approx_top_serials(spark: SparkSession, root: str) -> DataFrame:
    """Serial numbers with the most steps, by a frequent-items sketch."""
    return analytics.top_serials(ex.load_extracts(spark, root).process_steps)


def case_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per captured case: first and last capture date and number of runs."""
    return analytics.case_first_seen(step_history(spark, root))


def open_case_age(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Per finding: first capture date and days open."""
    return analytics.open_case_age(audit_findings(spark, root), step_history(spark, root), run_date)


def cleared_cases(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Cases of the previous capture that today's findings no longer hold."""
    return analytics.cleared_cases(audit_findings(spark, root), step_history(spark, root), run_date)


def reopened_cases(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Findings captured before the previous run, missed by it, raised again today."""
    return analytics.reopened_cases(audit_findings(spark, root), step_history(spark, root), run_date)


def rule_trend_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Captured cases per run date, grain and rule."""
    return analytics.rule_trend(step_history(spark, root), unit_history(spark, root))


def rule_delta_vs_previous(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Per rule: today's count, the previous capture's count and the difference."""
    t = tables(spark, root)
    return analytics.rule_delta(
        spark,
        findings.step_findings(t),
        findings.unit_findings(t),
        step_history(spark, root),
        unit_history(spark, root),
        run_date,
    )


def unit_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per portal unit: statuses, receipt and ship dates, step count."""
    return analytics.unit_current_state(tables(spark, root))


def unit_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Serial and RMA numbers linked through steps or units, grouped into components."""
    return analytics.unit_identity_components(tables(spark, root))



# -- consistency between extracts ----------------------------------------------


def current_status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Current steps whose status differs from the same step in the full extract."""
    return checks.current_status_drift(tables(spark, root))


def current_steps_missing_from_process(spark: SparkSession, root: str) -> DataFrame:
    """Current steps absent from the full step extract."""
    return checks.current_steps_missing_from_process(tables(spark, root))


def redelivered_step_copies(spark: SparkSession, root: str) -> DataFrame:
    """Step ids delivered more than once, with their row count."""
    return checks.redelivered_step_copies(ex.load_extracts(spark, root).process_steps)


def unit_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: receipt-to-ship days and the shop-floor span."""
    return analytics.unit_turnaround(tables(spark, root))


def rule_persistence(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Per rule: previous cases still open, cleared, and today's new cases."""
    t = tables(spark, root)
    return analytics.rule_persistence(
        spark,
        findings.step_findings(t),
        findings.unit_findings(t),
        step_history(spark, root),
        unit_history(spark, root),
        run_date,
    )


def workorder_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Work-order findings counted by why the work order fails."""
    return analytics.workorder_shapes(tables(spark, root))


def parameter_coverage_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Per operation family: share of steps with measurements and median readings per step."""
    return analytics.parameter_coverage_by_family(tables(spark, root))


def rework_loops(spark: SparkSession, root: str) -> DataFrame:
    """Units that return to an operation family after Verify; also writes the number of units per family."""
    loops = analytics.rework_loops(tables(spark, root)).checkpoint()
    per_family = loops.groupBy("OPN_Map").count().withColumnRenamed("count", "n_units")
    write_csv_report(per_family, f"{work_folder(spark, 'rework-loops', root)}/units_per_family")
    return loops


# -- for the data owners ---------------------------------------------------------


def stored_run_review(spark: SparkSession, root: str, run_date="2025-12-24") -> DataFrame:
    """Review sheet of a stored run: each flagged step with its labels, the new ones, and since when."""
    return findings.review_run(step_history(spark, root), run_date)


def publish_clean_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps with a key of their own; writes them as a table, and the clashing ones as another."""
    return steps.publish_clean_steps(spark, ex.load_extracts(spark, root).process_steps, work_folder(spark, "clean-steps", root))


def trace_unmatched_steps(spark: SparkSession, root: str) -> DataFrame:
    """For each step without a portal unit, the unit it most likely belongs to."""
    return links.trace_unmatched_steps(tables(spark, root))


def check_broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Rows that point to a missing parent, counted per table; also writes the rows."""
    return links.broken_links(spark, ex.load_extracts(spark, root), work_folder(spark, "broken-links", root))


def unit_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded event of each portal unit."""
    return timeline.unit_timeline(tables(spark, root), step_history(spark, root), unit_history(spark, root))


def suggest_serial_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Portal serials one typing slip away from those that only the shop floor has."""
    return links.suggest_serial_corrections(ex.load_extracts(spark, root))


def overlapping_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps during which the same serial was checked in elsewhere."""
    return steps.overlapping_steps(ex.load_extracts(spark, root).process_steps)

"""Data-quality checks over the prepared tables.

Each step check returns the offending prepared step rows, repeats kept, plus a
constant ``dh_failure`` label; the unit check returns portal units. Units of
the two systems are compared by (serial_number, rma_number) with null equal to
null. Checks are lazy plans; nothing runs until their findings are written or
counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.functions.identifiers import extract_rma_number, normalize_serial, split_workorder
from repairlens.functions.times import as_date
from repairlens.operators.joins import anti_join, semi_join
from repairlens.plans.prepare import PreparedTables
from repairlens.plans.rules import (
    CLOSING_STATUSES,
    DEBUG_FAMILY,
    DIAGNOSIS_OPERATIONS,
    LABELS,
    RECEIPT,
    REPAIR_CLOSE,
    SHIPPED,
)
from repairlens.plans.status import latest_repair_status, units_with_event
from repairlens.sources.schemas import PREPARED_STEP_COLUMNS, UNIT_KEY

STEP_KEY = ["serial_number", "trans_seq", "sn_attr_code"]
READING_KEY = ["serial_number", "trans_seq"]


def _label(df: DataFrame, rule: str) -> DataFrame:
    return df.select(*PREPARED_STEP_COLUMNS, F.lit(LABELS[rule]).alias("dh_failure"))


def duplicate_steps(process: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Step keys held by more than one prepared step row, with their row count.

    Null parts of the key group together; exact repeated rows count.
    """
    k = key or STEP_KEY
    return process.groupBy(*k).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def has_duplicate_steps(process: DataFrame) -> bool:
    """The run's critical flag: some step key occurs more than once."""
    return not duplicate_steps(process).isEmpty()


def flag_unknown_operation(process: DataFrame) -> DataFrame:
    """Prepared steps whose operation has no family: unmapped, or mapped to null.

    Row-local, so it runs unchanged on a stream of prepared steps.
    """
    return _label(process.filter(F.col("OPN_Map").isNull()), "unknown_operation")


def unknown_operation(t: PreparedTables) -> DataFrame:
    """Steps whose operation has no family: unmapped, or mapped to null."""
    return flag_unknown_operation(t.process)


def step_without_unit(t: PreparedTables) -> DataFrame:
    """Steps whose unit is not among the portal's repair-site units."""
    return _label(anti_join(t.process, t.units, UNIT_KEY), "step_without_unit")


def workorder_format(t: PreparedTables) -> DataFrame:
    """Steps whose work order does not read RMA<number>-<the step's own serial>."""
    return flag_workorder_format(t.process)


def workorder_passes() -> Column:
    """Whether a prepared step's work order reads RMA<number>-<own serial>; never null."""
    pieces = split_workorder("workorder")
    return F.coalesce(pieces["wo_numeric"] & (pieces["wo_serial_number"] == F.col("serial_number")), F.lit(False))


def flag_workorder_format(process: DataFrame) -> DataFrame:
    """Prepared steps whose work order does not read RMA<number>-<own serial>.

    Adds the work-order pieces; rows without 'RMA' have them null and fail.
    Row-local, so it runs unchanged on a stream of prepared steps.
    """
    pieces = split_workorder("workorder")
    flagged = process.filter(~workorder_passes())
    return flagged.select(
        *PREPARED_STEP_COLUMNS,
        F.lit(LABELS["workorder_format"]).alias("dh_failure"),
        pieces["wo_extract"].alias("wo_extract"),
        pieces["wo_rma_number"].alias("wo_rma_number"),
        pieces["wo_serial_number"].alias("wo_serial_number"),
    )


def closed_units(t: PreparedTables) -> DataFrame:
    """Units whose latest repair status is exactly 'Repair Close'."""
    status = latest_repair_status(t.units, t.repair_status)
    return status.filter(F.col("Current_Repair_Status") == F.lit(REPAIR_CLOSE)).select(*UNIT_KEY)


def closed_status(t: PreparedTables) -> DataFrame:
    """Current steps of closed units whose upper-cased status is not a closing one.

    A null status is flagged.
    """
    current = semi_join(t.current_operation, closed_units(t), UNIT_KEY)
    ok = F.coalesce(F.upper(F.col("status")).isin(*CLOSING_STATUSES), F.lit(False))
    return _label(current.filter(~ok), "closed_status")


def diagnosis_steps(process: DataFrame) -> DataFrame:
    """Debug and Verify steps, by exact operation code."""
    return process.filter(F.col("operation").isin(*DIAGNOSIS_OPERATIONS))


def missing_parameters(t: PreparedTables) -> DataFrame:
    """Diagnosis steps with no reading on (serial_number, trans_seq), null equal to null."""
    return _label(anti_join(diagnosis_steps(t.process), t.parameters, READING_KEY), "missing_parameters")


def latest_reading_times(parameters: DataFrame) -> DataFrame:
    """Greatest reading time per (serial_number, trans_seq) with both parts non-null."""
    keyed = parameters.filter(F.col("serial_number").isNotNull() & F.col("trans_seq").isNotNull())
    return keyed.groupBy(*READING_KEY).agg(F.max("datetime_script").alias("max_parameter_entry_datetime"))


def late_parameters(t: PreparedTables) -> DataFrame:
    """Diagnosis steps whose latest reading was entered after checkout."""
    return flag_late_parameters(t.process, latest_reading_times(t.parameters))


def flag_late_parameters(process: DataFrame, maxima: DataFrame) -> DataFrame:
    """Diagnosis steps whose latest reading time (from ``maxima``) is after checkout.

    Plain equality on the reading key (null matches nothing); equal times, a
    null checkout or a null latest time pass.
    """
    joined = diagnosis_steps(process).join(maxima, READING_KEY, "inner")
    late = joined.filter(F.coalesce(F.col("max_parameter_entry_datetime") > F.col("datetime_checkout"), F.lit(False)))
    return late.select(
        *PREPARED_STEP_COLUMNS,
        F.lit(LABELS["late_parameters"]).alias("dh_failure"),
        "max_parameter_entry_datetime",
    )


def shipped_in_wip(t: PreparedTables) -> DataFrame:
    """Every step of a unit the portal records as shipped (a dated Shipped event).

    Each step row once however often its unit shipped; no rows when nothing
    has shipped.
    """
    shipped = units_with_event(t.units, t.rma_operations, SHIPPED)
    return _label(semi_join(t.process, shipped, UNIT_KEY), "shipped_in_wip")


def shipped_units_in_debug(t: PreparedTables) -> DataFrame:
    """Current steps in the Debug family of units the portal has shipped."""
    shipped = units_with_event(t.units, t.rma_operations, SHIPPED)
    debug = t.current_operation.filter(F.col("OPN_Map") == F.lit(DEBUG_FAMILY))
    return _label(semi_join(debug, shipped, UNIT_KEY), "shipped_in_wip")


def open_unit_absent(t: PreparedTables) -> DataFrame:
    """Units still open in repair (a latest status, not 'Repair Close') with no step at all."""
    status = latest_repair_status(t.units, t.repair_status)
    open_units = status.filter(
        F.col("Current_Repair_Status").isNotNull() & (F.col("Current_Repair_Status") != F.lit(REPAIR_CLOSE))
    )
    absent = anti_join(open_units, t.process, UNIT_KEY)
    return absent.select(
        "RMA_dim_id",
        "rma_number",
        "serial_number",
        F.col("Current_Repair_Status").alias("current_repair_status"),
        F.lit(LABELS["open_unit_absent"]).alias("dh_failure"),
    )


def first_event_dates(rma_operations: DataFrame, process_status: str, column: str) -> DataFrame:
    """Least non-null date of each unit's log rows of ``process_status``."""
    events = rma_operations.filter(
        (F.col("process_status") == F.lit(process_status)) & F.col("date").isNotNull()
    )
    return events.groupBy("RMA_dim_id").agg(F.min("date").alias(column))


def open_unit_absent_grace(t: PreparedTables, run_date, grace_days: int = 3) -> DataFrame:
    """Open units absent from the shop floor, first received ``grace_days`` or more before ``run_date``.

    Units without a dated receipt drop out.
    """
    received = first_event_dates(t.rma_operations, RECEIPT, "__first_receipt")
    day = F.lit(as_date(run_date))
    aged = received.filter(F.datediff(day, F.to_date("__first_receipt")) >= grace_days).select("RMA_dim_id")
    return open_unit_absent(t).join(aged, "RMA_dim_id", "left_semi")


def freshness(process_steps: DataFrame, run_date) -> DataFrame:
    """One row telling whether the step extract is stale on ``run_date``.

    ``latest_activity`` is the greatest non-null check-in or checkout; the
    extract is stale when there is none or it is before ``run_date`` midnight.
    """
    day = as_date(run_date)
    midnight = F.lit(day).cast("timestamp_ntz")
    latest = process_steps.agg(
        F.max(F.greatest("datetime_checkin", "datetime_checkout")).alias("latest_activity")
    )
    return latest.select(
        F.lit(day).alias("run_date"),
        "latest_activity",
        (F.col("latest_activity").isNull() | (F.col("latest_activity") < midnight)).alias("stale"),
    )


def current_operation_coverage(t: PreparedTables) -> DataFrame:
    """Portal units with no row in the current-step extract."""
    return anti_join(t.units, t.current_operation, UNIT_KEY)


# Step checks in report order, by rule name.
STEP_CHECKS = {
    "unknown_operation": unknown_operation,
    "step_without_unit": step_without_unit,
    "workorder_format": workorder_format,
    "closed_status": closed_status,
    "missing_parameters": missing_parameters,
    "late_parameters": late_parameters,
    "shipped_in_wip": shipped_in_wip,
}


# -- consistency between the two step extracts ----------------------------------


def current_status_drift(t: PreparedTables) -> DataFrame:
    """Current steps whose status differs from the same step in the full extract.

    The current-step extract is delivered separately and can carry a stale
    status. Compared by ``step_id`` with null equal to null; each current row
    once per differing status of its step (re-delivered copies of a step
    share one status), however many families its operation code maps to.
    """
    full = t.extracts.process_steps.select("step_id", F.col("status").alias("process_status")).distinct()
    current = t.extracts.current_operation.select(
        "step_id",
        normalize_serial("serial_no").alias("serial_number"),
        extract_rma_number("workorder").alias("rma_number"),
        "workorder",
        "status",
    )
    joined = current.join(full, "step_id", "inner")
    drift = joined.filter(~F.col("status").eqNullSafe(F.col("process_status")))
    return drift.select(
        "step_id", "serial_number", "rma_number", "workorder", F.col("status").alias("current_status"), "process_status"
    )


def current_steps_missing_from_process(t: PreparedTables) -> DataFrame:
    """Current steps whose ``step_id`` is absent from the full step extract (newer than it).

    A step whose operation code maps to several families has one row for each.
    """
    return t.current_operation.join(t.extracts.process_steps.select("step_id").distinct(), "step_id", "left_anti")


def redelivered_step_copies(process_steps: DataFrame) -> DataFrame:
    """Step ids delivered more than once in the full step extract, with their row count."""
    counted = process_steps.groupBy("step_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.filter(F.col("n_rows") > 1)

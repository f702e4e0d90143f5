"""Everything recorded about each portal unit, as one dated history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.functions.identifiers import extract_rma_number, normalize_serial
from repairlens.operators.joins import spread_join
from repairlens.plans.prepare import PreparedTables
from repairlens.sources.schemas import UNIT_KEY


def _event(source: str, time: str, event: str, ref_id: str | None) -> Column:
    ref = F.lit(None) if ref_id is None else F.col(ref_id)
    return F.struct(
        F.lit(source).alias("source"), F.col(time).cast("timestamp_ntz").alias("event_time"), F.col(event).alias("event"), ref.cast("long").alias("ref_id")
    )


def unit_timeline(t: PreparedTables, step_cases: DataFrame, unit_cases: DataFrame) -> DataFrame:
    """One row per event of each portal unit at the repair sites; equal rows appear once.

    Events are step check-ins and check-outs, RMA events, repair statuses and the
    findings of earlier runs. ``ref_id`` names the row an event comes from. Steps
    and step findings belong to the units with their serial and RMA number, where
    null matches nothing; the others name their unit. Events without a time stay,
    except the check-outs of steps that are still open.

    A step meets its units as one row and is split into its events after that.
    """
    steps = t.extracts.process_steps.select(
        "step_id", "operation", "datetime_checkin", "datetime_checkout", normalize_serial("serial_no").alias("serial_number"), extract_rma_number("workorder").alias("rma_number")
    )
    check_out = F.when(F.col("datetime_checkout").isNotNull(), _event("check-out", "datetime_checkout", "operation", "step_id"))
    visits = F.array_compact(F.array(_event("check-in", "datetime_checkin", "operation", "step_id"), check_out))
    cases = step_cases.select(*UNIT_KEY, _event("finding", "file_date", "dh_failure", "step_id").alias("e"))
    by_id = [
        t.rma_operations.select("RMA_dim_id", _event("rma", "date", "process_status", "id").alias("e")),
        t.repair_status.select("RMA_dim_id", _event("repair", "date", "status", "id").alias("e")),
        unit_cases.select("RMA_dim_id", _event("finding", "file_date", "dh_failure", None).alias("e")),
    ]
    columns = ["RMA_dim_id", *UNIT_KEY, "e.*"]
    units = t.units
    found = [
        spread_join(steps, units, UNIT_KEY).select("RMA_dim_id", *UNIT_KEY, F.explode(visits).alias("e")),
        spread_join(cases, units, UNIT_KEY),
        reduce(DataFrame.unionByName, by_id).join(units, "RMA_dim_id"),
    ]
    return reduce(DataFrame.unionByName, [df.select(*columns) for df in found]).distinct()

"""Prepared tables: the extracts cleaned and linked for the checks.

``PreparedTables`` builds each table once per object and hands out the same
DataFrame to every check, so a single action over several checks plans one
scan per extract and Spark can reuse identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions.identifiers import extract_rma_number, normalize_serial
from repairlens.functions.times import combine_date_time
from repairlens.plans.rules import NON_RMA_ORIGIN, REPAIR_SITES
from repairlens.sources.extracts import Extracts
from repairlens.sources.schemas import PREPARED_STEP_COLUMNS


def prepare_steps(steps: DataFrame, mapping: DataFrame) -> DataFrame:
    """Cleaned step table: serial cleaned, operation family attached, RMA number derived.

    The operation code matches the mapping exactly (null equal to null). A code
    absent from the mapping gives one row with a null ``OPN_Map``; a code mapped
    twice gives two rows. The mapping is a small code table, so the planner
    broadcasts it by its measured size; if it ever grew past the broadcast
    threshold the same plan falls back to a shuffled join.
    """
    cleaned = steps.select(
        "step_id",
        normalize_serial("serial_no").alias("serial_number"),
        "workorder",
        "trans_seq",
        "sn_attr_code",
        "operation",
        "status",
        "datetime_checkin",
        "datetime_checkout",
        extract_rma_number("workorder").alias("rma_number"),
    )
    codes = mapping.select(F.col("operation").alias("__operation"), "OPN_Map")
    joined = cleaned.join(codes, F.col("operation").eqNullSafe(F.col("__operation")), "left")
    return joined.select(*PREPARED_STEP_COLUMNS)


def prepare_parameters(readings: DataFrame) -> DataFrame:
    """Measurements keyed by cleaned serial number and transaction sequence."""
    return readings.select(
        "parameter_id",
        normalize_serial("serial_no").alias("serial_number"),
        "trans_seq",
        "sn_attr_code",
        "attribute_code",
        "parameter_name",
        "parameter_value",
        "datetime_script",
    )


def prepare_units(rma_dim: DataFrame, serialship: DataFrame) -> DataFrame:
    """Portal units handled by the repair sites, with cleaned serial numbers.

    Keeps units at the repair sites (exact text) that are not non-RMA
    (a null origin stays). Each unit takes the serial rows of its
    ``Serial_detail_id``; with none it stays once with a null serial.
    """
    units = rma_dim.filter(
        F.col("FA_location").isin(*REPAIR_SITES) & ~F.col("created_from").eqNullSafe(F.lit(NON_RMA_ORIGIN))
    ).select(F.col("id").alias("RMA_dim_id"), "rma_number", "Serial_detail_id")
    serials = serialship.select(F.col("id").alias("__serial_id"), normalize_serial("serial_number").alias("serial_number"))
    joined = units.join(serials, F.col("Serial_detail_id") == F.col("__serial_id"), "left")
    return joined.select("RMA_dim_id", "rma_number", "serial_number")


def prepare_rma_operations(rma_operations: DataFrame) -> DataFrame:
    """RMA event log with its date as a naive timestamp at midnight."""
    return rma_operations.select(
        "id", "process_status", F.col("date").cast("timestamp_ntz").alias("date"), "RMA_dim_id"
    )


def prepare_repair_status(repair_status: DataFrame) -> DataFrame:
    """Repair status log with the time-of-day text folded into its date."""
    return repair_status.select(
        "id", "status", combine_date_time("date", "time").alias("date"), "RMA_dim_id"
    )


class PreparedTables:
    """The six prepared tables of one delivery, each built once."""

    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    @cached_property
    def process(self) -> DataFrame:
        return prepare_steps(self.extracts.process_steps, self.extracts.operations_mapping)

    @cached_property
    def current_operation(self) -> DataFrame:
        return prepare_steps(self.extracts.current_operation, self.extracts.operations_mapping)

    @cached_property
    def parameters(self) -> DataFrame:
        return prepare_parameters(self.extracts.parameter_readings)

    @cached_property
    def units(self) -> DataFrame:
        return prepare_units(self.extracts.rma_dim, self.extracts.serialship)

    @cached_property
    def rma_operations(self) -> DataFrame:
        return prepare_rma_operations(self.extracts.rma_operations)

    @cached_property
    def repair_status(self) -> DataFrame:
        return prepare_repair_status(self.extracts.repair_status)

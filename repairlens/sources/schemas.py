"""Contracts of the extracts and of the findings tables.

Each extract is read by column name: extra columns are ignored and a missing
required column is an error. Types are declared here and never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TS = TimestampNTZType()
DATE = DateType()


@dataclass(frozen=True)
class TableContract:
    """Columns of one extract, their declared types and the non-null keys."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    required_non_null: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, t, True) for c, t in self.columns])

    @property
    def text_schema(self) -> StructType:
        """All columns as text, for CSV scans that are typed afterwards."""
        return StructType([StructField(c, TEXT, True) for c, _ in self.columns])


_STEP_COLUMNS = (
    ("step_id", LONG),
    ("serial_no", TEXT),
    ("workorder", TEXT),
    ("trans_seq", LONG),
    ("sn_attr_code", LONG),
    ("operation", TEXT),
    ("status", TEXT),
    ("datetime_checkin", TS),
    ("datetime_checkout", TS),
)

# The eight extracts, in load order. Dates of the two portal logs are
# delivered as yyyy-MM-dd text and typed as dates.
EXTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in (
        TableContract("process_steps", _STEP_COLUMNS, ("step_id", "trans_seq", "sn_attr_code")),
        TableContract("current_operation", _STEP_COLUMNS, ("step_id", "trans_seq", "sn_attr_code")),
        TableContract("operations_mapping", (("operation", TEXT), ("OPN_Map", TEXT))),
        TableContract(
            "parameter_readings",
            (
                ("parameter_id", LONG),
                ("serial_no", TEXT),
                ("trans_seq", LONG),
                ("sn_attr_code", LONG),
                ("attribute_code", LONG),
                ("parameter_name", TEXT),
                ("parameter_value", TEXT),
                ("datetime_script", TS),
            ),
            ("parameter_id", "trans_seq", "sn_attr_code", "attribute_code"),
        ),
        TableContract(
            "rma_dim",
            (
                ("id", LONG),
                ("rma_number", LONG),
                ("FA_location", TEXT),
                ("Serial_detail_id", LONG),
                ("created_from", TEXT),
            ),
            ("id", "Serial_detail_id"),
        ),
        TableContract("serialship", (("id", LONG), ("serial_number", TEXT)), ("id",)),
        TableContract(
            "rma_operations",
            (("id", LONG), ("process_status", TEXT), ("date", DATE), ("RMA_dim_id", LONG)),
            ("RMA_dim_id",),
        ),
        TableContract(
            "repair_status",
            (("id", LONG), ("status", TEXT), ("date", DATE), ("time", TEXT), ("RMA_dim_id", LONG)),
            ("RMA_dim_id",),
        ),
    )
}

# Columns of a step finding, in report order.
STEP_FINDING_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("step_id", LONG),
    ("serial_number", TEXT),
    ("rma_number", LONG),
    ("workorder", TEXT),
    ("trans_seq", LONG),
    ("sn_attr_code", LONG),
    ("operation", TEXT),
    ("OPN_Map", TEXT),
    ("status", TEXT),
    ("datetime_checkin", TS),
    ("datetime_checkout", TS),
    ("dh_failure", TEXT),
)
STEP_FINDING_NAMES = [c for c, _ in STEP_FINDING_COLUMNS]
STEP_FINDING_SCHEMA = StructType([StructField(c, t, True) for c, t in STEP_FINDING_COLUMNS])

# Step findings as kept in the case history: the finding plus its run date.
STEP_CASE_COLUMNS = STEP_FINDING_COLUMNS + (("file_date", DATE),)
STEP_CASE_SCHEMA = StructType([StructField(c, t, True) for c, t in STEP_CASE_COLUMNS])

# Columns of a unit finding, in report order.
UNIT_FINDING_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("RMA_dim_id", LONG),
    ("serial_number", TEXT),
    ("rma_number", LONG),
    ("dh_failure", TEXT),
)
UNIT_FINDING_NAMES = [c for c, _ in UNIT_FINDING_COLUMNS]
UNIT_FINDING_SCHEMA = StructType([StructField(c, t, True) for c, t in UNIT_FINDING_COLUMNS])
UNIT_CASE_SCHEMA = StructType(
    [StructField(c, t, True) for c, t in UNIT_FINDING_COLUMNS + (("file_date", DATE),)]
)

# The prepared step table (full extract and current-step extract).
PREPARED_STEP_COLUMNS = [
    "step_id",
    "serial_number",
    "workorder",
    "trans_seq",
    "sn_attr_code",
    "operation",
    "status",
    "datetime_checkin",
    "datetime_checkout",
    "OPN_Map",
    "rma_number",
]

# Key of a unit on both systems.
UNIT_KEY = ["serial_number", "rma_number"]

# Work-order pieces added by the format check.
WORKORDER_PIECES = StructType(
    [
        StructField("wo_extract", ArrayType(TEXT), True),
        StructField("wo_rma_number", TEXT, True),
        StructField("wo_serial_number", TEXT, True),
        StructField("wo_numeric", BooleanType(), True),
    ]
)

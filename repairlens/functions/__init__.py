"""Column expressions used across the audit (all JVM-side built-ins)."""

from repairlens.functions.identifiers import (
    extract_rma_text,
    extract_rma_number,
    normalize_serial,
    split_workorder,
    text_after_rma,
    to_rma_number,
)
from repairlens.functions.times import (
    combine_date_time,
    parse_date_text,
    parse_timestamp_text,
    run_date_folder,
)

__all__ = [
    "extract_rma_text",
    "extract_rma_number",
    "normalize_serial",
    "split_workorder",
    "text_after_rma",
    "to_rma_number",
    "combine_date_time",
    "parse_date_text",
    "parse_timestamp_text",
    "run_date_folder",
]

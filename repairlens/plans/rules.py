"""Codes and labels of the audit.

The labels are written into every report and case snapshot and are compared
exactly with those of earlier runs, so they must never change spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

# Operation codes of diagnosis steps (Debug and Verify).
DIAGNOSIS_OPERATIONS = ("RMA08", "RMA09")
# Upper-cased step statuses that are acceptable for a unit closed in the portal.
# 'SCRAPED' is the spelling the shop floor uses.
CLOSING_STATUSES = ("SALVAGE", "SHIPPED", "SCRAPED")
# Repair status of a closed unit in the portal (exact text).
REPAIR_CLOSE = "Repair Close"
# Repair sites whose units the shop floor handles, and the origin that is not a return.
REPAIR_SITES = ("FBN", "FPT")
NON_RMA_ORIGIN = "NONRMA"
# RMA event names in the portal's event log.
CREATED = "Created"
RECEIPT = "Receipt"
SHIPPED = "Shipped"
# Operation family of debug steps.
DEBUG_FAMILY = "Debug"


@dataclass(frozen=True)
class Rule:
    """A check: its short name (used for report folders), label and grain."""

    name: str
    label: str
    grain: str


# Step rules in their report order, which is also the order labels are joined in.
STEP_RULES: tuple[Rule, ...] = (
    Rule("unknown_operation", "Unknown operation", "step"),
    Rule("step_without_unit", "RMA not found in Portal", "step"),
    Rule("workorder_format", "Incorrect workorder format", "step"),
    Rule("closed_status", "Repair Close status incorrect", "step"),
    Rule("missing_parameters", "trans_seq not found in Parameter", "step"),
    Rule("late_parameters", "Parameter entry made after process checkout", "step"),
    Rule("shipped_in_wip", "Oracle shipped units still in WIP", "step"),
)
UNIT_RULES: tuple[Rule, ...] = (Rule("open_unit_absent", "Absent from FITS", "unit"),)
ALL_RULES: tuple[Rule, ...] = STEP_RULES + UNIT_RULES

LABELS = {r.name: r.label for r in ALL_RULES}

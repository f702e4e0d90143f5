"""Status lookups: each unit's latest repair or RMA status and milestone dates.

The latest log row per key is chosen by ``latest_per_key`` (greatest date,
then greatest id, null ranking highest), which aggregates partially before
the shuffle, and is then attached to the base rows with a left join, so the
base keeps its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.operators.joins import left_join_by
from repairlens.operators.latest import latest_per_key
from repairlens.plans.rules import SHIPPED
from repairlens.sources.schemas import UNIT_KEY


def _status_key(base: DataFrame, log: DataFrame) -> list[str]:
    """Portal id when both sides carry it, else the natural unit key."""
    if "RMA_dim_id" in base.columns and "RMA_dim_id" in log.columns:
        return ["RMA_dim_id"]
    if all(k in base.columns and k in log.columns for k in UNIT_KEY):
        return list(UNIT_KEY)
    raise ValueError("status lookup needs RMA_dim_id or (serial_number, rma_number) on both sides")


def current_status(
    base: DataFrame,
    log: DataFrame,
    value_column: str,
    status_column: str | None,
    date_column: str | None = None,
) -> DataFrame:
    """``base`` with the status (and/or date) of each key's latest ``log`` row.

    ``None`` omits an output; asking for neither, or for a name ``base``
    already has, raises ``ValueError``.
    """
    if status_column is None and date_column is None:
        raise ValueError("ask for a status column, a date column or both")
    for name in (status_column, date_column):
        if name is not None and name in base.columns:
            raise ValueError(f"column {name} already exists")
    keys = _status_key(base, log)
    latest = latest_per_key(log, keys, ["date", "id"], [value_column, "date"])
    renames = []
    if status_column is not None:
        renames.append(F.col(value_column).alias(status_column))
    if date_column is not None:
        renames.append(F.col("date").alias(date_column))
    latest = latest.select(*keys, *renames)
    values = [c for c in (status_column, date_column) if c is not None]
    return left_join_by(base, latest, keys, values)


def latest_repair_status(
    base: DataFrame,
    repair_status: DataFrame,
    status_column: str | None = "Current_Repair_Status",
    date_column: str | None = None,
) -> DataFrame:
    """Each base row with its unit's current repair status (null with no log row)."""
    return current_status(base, repair_status, "status", status_column, date_column)


def latest_rma_status(
    base: DataFrame,
    rma_operations: DataFrame,
    status_column: str | None = "Current_RMA_status",
    date_column: str | None = None,
) -> DataFrame:
    """Each base row with its unit's current RMA status (Created, Receipt, Shipped)."""
    return current_status(base, rma_operations, "process_status", status_column, date_column)


def milestone_date(
    base: DataFrame,
    rma_operations: DataFrame,
    process_status: str = SHIPPED,
    new_column: str = "shipped_date",
    require_present: bool = True,
) -> DataFrame:
    """Each base row paired with the date of every log row of ``process_status``.

    No de-duplication: a unit shipped twice gives two rows; a unit with no such
    event stays once with a null date. With ``require_present``, a status that
    no log row holds raises ``ValueError`` (checked with a short-circuiting
    ``isEmpty`` on the filtered log).
    """
    events = rma_operations.filter(F.col("process_status") == F.lit(process_status))
    if require_present and events.isEmpty():
        raise ValueError(f"no RMA event has status {process_status!r}")
    keys = _status_key(base, events)
    dated = events.select(*keys, F.col("date").alias(new_column))
    return left_join_by(base, dated, keys, [new_column])


def units_with_event(units: DataFrame, rma_operations: DataFrame, process_status: str) -> DataFrame:
    """Distinct unit keys that have a dated log row of ``process_status``."""
    events = rma_operations.filter(
        (F.col("process_status") == F.lit(process_status)) & F.col("date").isNotNull()
    ).select("RMA_dim_id").distinct()
    return units.join(events, "RMA_dim_id", "left_semi").select(*UNIT_KEY).distinct()


def status_by_natural_key(base: DataFrame, units: DataFrame, repair_status: DataFrame) -> DataFrame:
    """Current repair status of each base row, looked up by its unit key.

    The shop floor has no portal id, so log rows take the unit of their
    ``RMA_dim_id`` (rows without a unit drop out) and the latest row is chosen
    per unit, null parts of the key equal to each other. The unit key is
    cleaned before ranking.
    """
    keyed_log = repair_status.join(units.select("RMA_dim_id", *UNIT_KEY), "RMA_dim_id", "inner").drop("RMA_dim_id")
    return latest_repair_status(base, keyed_log)

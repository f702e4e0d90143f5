"""Streams of the portal's repair log and of shop-floor measurements.

Both keep a per-key maximum as streaming state (no watermark: an entry may
arrive any time later and still count). Each micro-batch emits only the keys
it changed (update mode); the changes are stored per batch id, so replaying a
batch after a failure replaces its own output. Because the kept value is a
maximum, the current value of a key is the maximum over its stored changes,
whatever order entries arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repairlens.operators.latest import latest_per_key
from repairlens.plans.checks import READING_KEY, flag_late_parameters
from repairlens.plans.prepare import prepare_parameters, prepare_repair_status
from repairlens.sources.case_store import read_or_empty
from repairlens.streaming.runner import batch_writer, compact_change_log, current_state, read_extract_stream, start
from repairlens.streaming.steps import prepared_step_stream

STATUS_ORDER = ["date", "id"]
STATUS_VALUES = ["status", "date", "id"]


def stream_repair_status(
    spark: SparkSession,
    landing: str,
    changes: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Track each unit's latest repair log entry as entries land.

    The latest entry has the greatest date, a null date ranking above every
    date, then the greatest id (null highest). An entry that arrives later but
    is dated earlier never replaces a later-dated one.
    """
    log = prepare_repair_status(read_extract_stream(spark, landing, "repair_status", fmt))
    latest = latest_per_key(log, ["RMA_dim_id"], STATUS_ORDER, STATUS_VALUES)
    writer = latest.writeStream.outputMode("update").foreachBatch(batch_writer(changes))
    return start(writer, checkpoint, trigger)


CHANGE_SCHEMA = "RMA_dim_id long, status string, date timestamp_ntz, id long, batch_id long"
READING_CHANGE_SCHEMA = "serial_number string, trans_seq long, max_parameter_entry_datetime timestamp_ntz, batch_id long"


def _fold_status(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(rows, ["RMA_dim_id"], STATUS_ORDER, STATUS_VALUES)
    return latest.select("RMA_dim_id", "status", "date", "id")


def _fold_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*READING_KEY).agg(F.max("max_parameter_entry_datetime").alias("max_parameter_entry_datetime"))


def current_repair_status(spark: SparkSession, changes: str, compacted: str | None = None) -> DataFrame:
    """One row per unit seen so far with its latest repair log entry.

    With ``compacted``, the latest compaction is combined with only the change
    batches written after it.
    """
    return current_state(spark, changes, CHANGE_SCHEMA, _fold_status, compacted)


def compact_repair_status(spark: SparkSession, changes: str, compacted: str) -> int | None:
    """Fold the repair-status change log into a snapshot; see ``compact_change_log``."""
    return compact_change_log(spark, changes, CHANGE_SCHEMA, _fold_status, compacted)


def stream_late_parameter_inputs(
    spark: SparkSession,
    steps_landing: str,
    readings_landing: str,
    mapping: DataFrame,
    state: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Keep the two inputs of the late-measurement check current as files land.

    Steps are appended, prepared, to ``<state>/steps``; the greatest reading
    time per (serial_number, trans_seq) is kept as streaming state and its
    changes stored under ``<state>/reading_max``. Either side may arrive
    before or after the other.
    """
    steps = prepared_step_stream(spark, steps_landing, mapping, fmt)
    steps_query = start(
        steps.writeStream.format("parquet").option("path", f"{state}/steps").outputMode("append"),
        f"{state}/_checkpoints/steps",
        trigger,
    )
    readings = prepare_parameters(read_extract_stream(spark, readings_landing, "parameter_readings", fmt))
    keyed = readings.filter(F.col("serial_number").isNotNull() & F.col("trans_seq").isNotNull())
    maxima = keyed.groupBy(*READING_KEY).agg(F.max("datetime_script").alias("max_parameter_entry_datetime"))
    readings_query = start(
        maxima.writeStream.outputMode("update").foreachBatch(batch_writer(f"{state}/reading_max")),
        f"{state}/_checkpoints/reading_max",
        trigger,
    )
    return [steps_query, readings_query]


def late_parameter_findings(spark: SparkSession, state: str) -> DataFrame:
    """Diagnosis steps whose latest reading so far was entered after checkout.

    Each step row appears once with its current maximum, not once per update.
    """
    steps = spark.read.parquet(f"{state}/steps")
    maxima = current_state(spark, f"{state}/reading_max", READING_CHANGE_SCHEMA, _fold_readings, f"{state}/reading_max_compacted")
    return flag_late_parameters(steps, maxima)


def compact_late_parameter_state(spark: SparkSession, state: str) -> int | None:
    """Fold the stored reading maxima into a snapshot; see ``compact_change_log``."""
    return compact_change_log(spark, f"{state}/reading_max", READING_CHANGE_SCHEMA, _fold_readings, f"{state}/reading_max_compacted")

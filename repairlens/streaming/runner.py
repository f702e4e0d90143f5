"""Reading extract files as they land, and running streams to completion.

Streams read a landing folder with the extract's declared schema (never
inferred) and are typed and validated exactly like the batch extracts.
Progress lives in the checkpoint folder, so a restarted query resumes after
the last committed batch. The default trigger processes everything that has
landed and stops (``availableNow``), which suits scheduled runs; pass another
trigger for a long-running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repairlens.sources.extracts import typed_extract
from repairlens.sources.schemas import EXTRACTS

AVAILABLE_NOW = {"availableNow": True}


def read_extract_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of one extract's files landing under ``landing``, typed by its contract.

    Parquet files carry typed columns and are bound by name. CSV files are
    read as text and typed afterwards; their header must list the contract's
    columns in contract order.
    """
    contract = EXTRACTS[table]
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        from repairlens.sources.csv_io import clean_csv_text, csv_read_options

        # A stream needs its schema up front, and Spark binds CSV columns to it
        # by position; checking the header against it makes files whose
        # columns differ from the contract fail instead of binding wrongly.
        options = {**csv_read_options(), "enforceSchema": False}
        raw = reader.schema(contract.text_schema).options(**options).load(landing)
        return typed_extract(clean_csv_text(raw), contract)
    reader = reader.schema(_file_schema(table))
    return typed_extract(reader.load(landing), contract)


def _file_schema(table: str):
    """Schema of an extract as delivered in typed files (dates of the logs as text)."""
    from pyspark.sql.types import StringType, StructField, StructType

    contract = EXTRACTS[table]
    fields = []
    for name, dtype in contract.columns:
        if table in ("rma_operations", "repair_status") and name == "date":
            dtype = StringType()
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and trigger."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_writer(path: str, partition: str = "batch_id"):
    """A ``foreachBatch`` function that stores each micro-batch under its own id.

    Replaying a batch after a failure replaces that batch's partition, so
    every batch is stored exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(partition, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(path)
        )

    return write


def overwrite_writer(path: str):
    """A ``foreachBatch`` function that replaces the table at ``path`` with each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def current_state(
    spark: SparkSession,
    changes: str,
    change_schema: str,
    fold: Callable[[DataFrame], DataFrame],
    compacted: str | None = None,
) -> DataFrame:
    """The current state kept in a change log written by ``batch_writer``.

    ``fold`` reduces rows (without ``batch_id``) to one row per key and must
    be idempotent (a maximum, a latest-per-key pick), so folding a snapshot
    together with newer changes gives the same state as folding every change.
    With ``compacted``, the latest snapshot is read together with only the
    change batches after it (``batch_id`` is a partition, so older batches
    are pruned).
    """
    from repairlens.sources.case_store import read_or_empty

    stored = read_or_empty(spark, changes, change_schema)
    rows = stored.drop("batch_id")
    if compacted is not None:
        snapshots = read_or_empty(spark, compacted, f"{_without_batch(change_schema)}, batch_upto long")
        upto = snapshots.agg(F.max("batch_upto").alias("n")).first()["n"]
        if upto is not None:
            base = snapshots.filter(F.col("batch_upto") == F.lit(upto)).drop("batch_upto")
            rows = base.unionByName(stored.filter(F.col("batch_id") > F.lit(upto)).drop("batch_id"))
    return fold(rows)


def compact_change_log(
    spark: SparkSession,
    changes: str,
    change_schema: str,
    fold: Callable[[DataFrame], DataFrame],
    compacted: str,
) -> int | None:
    """Fold every stored change batch into a snapshot of the current state.

    The snapshot is written as partition ``batch_upto=<last batch folded>`` of
    ``compacted``; readers then skip the batches it covers, so reading the
    state no longer costs more as the stream ages. Because ``fold`` is
    idempotent, compacting again (or after a failure) gives the same rows.
    Returns the last batch id folded, or ``None`` when there is nothing.
    """
    from repairlens.sources.case_store import read_or_empty

    last = read_or_empty(spark, changes, change_schema).agg(F.max("batch_id").alias("n")).first()["n"]
    if last is None:
        return None
    state = current_state(spark, changes, change_schema, fold, compacted)
    # The snapshot is read from the table it is written to; cut the lineage
    # first by materialising it in the session's checkpoint folder.
    snapshot = state.withColumn("batch_upto", F.lit(last).cast("long")).checkpoint(eager=True)
    (
        snapshot.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_upto")
        .parquet(compacted)
    )
    return last


def _without_batch(change_schema: str) -> str:
    return ", ".join(part.strip() for part in change_schema.split(",") if not part.strip().startswith("batch_id"))

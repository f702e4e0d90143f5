"""Streams of step extract files: ingest, row-local findings and their counts.

The operation mapping is a static table joined to each micro-batch
(stream-static join), so a step is prepared exactly as in the batch table.
The file sink keeps a log of committed files next to its output, which makes
each batch appear in the target exactly once across stops and restarts;
readers of the target see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repairlens.plans.checks import workorder_passes
from repairlens.plans.findings import label_array, narrow_step_findings
from repairlens.plans.prepare import prepare_steps
from repairlens.plans.rules import LABELS
from repairlens.streaming.runner import overwrite_writer, read_extract_stream, start

ROW_RULES = ("unknown_operation", "workorder_format")


def prepared_step_stream(spark: SparkSession, landing: str, mapping: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Step rows landing under ``landing``, prepared like the batch step table."""
    return prepare_steps(read_extract_stream(spark, landing, "process_steps", fmt), mapping)


def ingest_steps(
    spark: SparkSession,
    landing: str,
    mapping: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every landed step, prepared, to the Parquet table at ``target`` exactly once."""
    stream = prepared_step_stream(spark, landing, mapping, fmt)
    writer = stream.writeStream.format("parquet").option("path", target).outputMode("append")
    return start(writer, checkpoint, trigger)


def row_findings(prepared: DataFrame) -> DataFrame:
    """Row-local step findings (unknown operation, bad work order) of prepared steps."""
    broken = label_array([(F.col("OPN_Map").isNull(), "unknown_operation"), (~workorder_passes(), "workorder_format")])
    return narrow_step_findings(prepared.withColumn("dh_failure", F.explode(broken)))


def stream_row_findings(
    spark: SparkSession,
    landing: str,
    mapping: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the row-local findings of every landed step to ``target``, each once."""
    findings = row_findings(prepared_step_stream(spark, landing, mapping, fmt))
    writer = findings.writeStream.format("parquet").option("path", target).outputMode("append")
    return start(writer, checkpoint, trigger)


def stream_findings_counts(
    spark: SparkSession,
    landing: str,
    mapping: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep running counts of row-local findings per rule in the table at ``target``.

    The counts are streaming state (one row per rule); each micro-batch
    replaces the small result table, so replaying a batch is harmless.
    """
    findings = row_findings(prepared_step_stream(spark, landing, mapping, fmt))
    counts = findings.groupBy("dh_failure").agg(F.count(F.lit(1)).alias("n_rows"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(overwrite_writer(target))
    return start(writer, checkpoint, trigger)


def findings_counts(spark: SparkSession, target: str) -> DataFrame:
    """The latest running counts, with 0 for a row-local rule that has no findings yet."""
    from repairlens.sources.case_store import read_or_empty

    rules = spark.createDataFrame([(LABELS[r],) for r in ROW_RULES], "dh_failure string")
    counts = read_or_empty(spark, target, "dh_failure string, n_rows long")
    joined = rules.join(counts, "dh_failure", "left")
    return joined.select("dh_failure", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


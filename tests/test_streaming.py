"""Streams of landing files give the batch results, once, across restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from helpers import bag
from repairlens.plans import checks, findings
from repairlens.plans.prepare import PreparedTables, prepare_steps
from repairlens.sources.extracts import typed_extract
from repairlens.sources.schemas import EXTRACTS, STEP_FINDING_NAMES
from repairlens.streaming import status as stream_status
from repairlens.streaming import steps as stream_steps
from repairlens.streaming.runner import run
from small_delivery import MAPPING, PARAMETERS, PROCESS, REPAIR_STATUS, delivery, text_frame


def typed_steps(spark):
    return typed_extract(text_frame(spark, PROCESS), EXTRACTS["process_steps"])


def land(df, folder, parts):
    """Write ``df``'s rows in ``parts`` batches of files, returning the batch filters."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    for i in range(parts):
        yield lambda i=i: df.filter(bucket == i).write.mode("append").parquet(folder)


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    mapping = text_frame(spark, MAPPING)
    steps = typed_steps(spark)
    steps = steps.unionByName(steps.filter(F.col("step_id") == 1))
    for write in land(steps, f"{scratch}/in", 3):
        write()
        run(stream_steps.ingest_steps(spark, f"{scratch}/in", mapping, f"{scratch}/out", f"{scratch}/ck"))
    run(stream_steps.ingest_steps(spark, f"{scratch}/in", mapping, f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/out")
    assert bag(got.collect()) == bag(prepare_steps(steps, mapping).collect())


def test_row_findings_and_counts(spark, scratch):
    mapping = text_frame(spark, MAPPING)
    steps = typed_steps(spark)
    for write in land(steps, f"{scratch}/in", 2):
        write()
        run(stream_steps.stream_row_findings(spark, f"{scratch}/in", mapping, f"{scratch}/rows", f"{scratch}/ck1"))
        run(stream_steps.stream_findings_counts(spark, f"{scratch}/in", mapping, f"{scratch}/counts", f"{scratch}/ck2"))
    t = PreparedTables(delivery(spark))
    expected = findings.step_findings(t, ["unknown_operation", "workorder_format"])
    assert bag(spark.read.parquet(f"{scratch}/rows").select(*STEP_FINDING_NAMES).collect()) == bag(expected.collect())
    counts = {r[0]: r[1] for r in stream_steps.findings_counts(spark, f"{scratch}/counts").collect()}
    assert counts == {"Unknown operation": 2, "Incorrect workorder format": 4}


def test_latest_repair_status_with_late_entries(spark, scratch):
    text = text_frame(spark, REPAIR_STATUS)
    log = text.select(F.col("id").cast("long"), "status", "date", "time", F.col("RMA_dim_id").cast("long"))
    # A made-up entry that arrives last but is dated before the unit's latest one.
    late = spark.createDataFrame([(9, "In Repair", "2023-07-01", "23:00:00", 2)], log.schema)
    for i, batch in enumerate([log, late]):
        batch.write.mode("append").parquet(f"{scratch}/in")
        run(stream_status.stream_repair_status(spark, f"{scratch}/in", f"{scratch}/changes", f"{scratch}/ck"))
    got = {r["RMA_dim_id"]: r["status"] for r in stream_status.current_repair_status(spark, f"{scratch}/changes").collect()}
    assert got == {1: "In Repair", 2: "Repair Close", 3: "In Repair", 4: "Repair Close", 8: "Repair Close"}


def test_late_parameters_in_any_arrival_order(spark, scratch):
    mapping = text_frame(spark, MAPPING)
    steps = typed_steps(spark)
    readings = typed_extract(text_frame(spark, PARAMETERS), EXTRACTS["parameter_readings"])
    # Readings first, then steps, then a later reading for a step that was on time.
    readings.write.mode("append").parquet(f"{scratch}/readings")
    steps.limit(0).write.mode("append").parquet(f"{scratch}/steps")
    for query in stream_status.stream_late_parameter_inputs(spark, f"{scratch}/steps", f"{scratch}/readings", mapping, f"{scratch}/state"):
        run(query)
    steps.write.mode("append").parquet(f"{scratch}/steps")
    extra = spark.createDataFrame(
        [(9, "1002", 1, 1, 10, "note", "late", None)], readings.schema
    ).withColumn("datetime_script", F.lit("2023-08-02 09:30:00").cast("timestamp_ntz"))
    extra.write.mode("append").parquet(f"{scratch}/readings")
    for query in stream_status.stream_late_parameter_inputs(spark, f"{scratch}/steps", f"{scratch}/readings", mapping, f"{scratch}/state"):
        run(query)
    got = stream_status.late_parameter_findings(spark, f"{scratch}/state").collect()
    assert Counter(r["step_id"] for r in got) == {2: 1, 4: 1}
    t = PreparedTables(delivery(spark))
    assert checks.late_parameters(t).count() == 1


def test_csv_files_stream_like_the_batch_reader(spark, scratch):
    from repairlens.sources.csv_io import read_csv_typed, write_csv_report

    mapping = text_frame(spark, MAPPING)
    steps = typed_steps(spark)
    write_csv_report(steps, f"{scratch}/in")
    run(stream_steps.ingest_steps(spark, f"{scratch}/in", mapping, f"{scratch}/out", f"{scratch}/ck", fmt="csv"))
    batch = prepare_steps(read_csv_typed(spark, f"{scratch}/in", EXTRACTS["process_steps"]), mapping)
    assert bag(spark.read.parquet(f"{scratch}/out").collect()) == bag(batch.collect())
    assert spark.read.parquet(f"{scratch}/out").count() == 9


def test_csv_stream_rejects_reordered_columns(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from repairlens.sources.csv_io import write_csv_report

    steps = typed_steps(spark)
    write_csv_report(steps.select(*reversed(steps.columns)), f"{scratch}/in")
    with pytest.raises(PySparkException):
        run(stream_steps.ingest_steps(spark, f"{scratch}/in", text_frame(spark, MAPPING), f"{scratch}/out", f"{scratch}/ck", fmt="csv"))


def test_compacted_repair_status_equals_the_full_change_log(spark, scratch):
    text = text_frame(spark, REPAIR_STATUS)
    log = text.select(F.col("id").cast("long"), "status", "date", "time", F.col("RMA_dim_id").cast("long"))
    # A made-up entry that arrives last but is dated before the unit's latest one.
    late = spark.createDataFrame([(9, "In Repair", "2023-07-01", "23:00:00", 2)], log.schema)
    # A made-up entry that arrives after compaction and is the unit's newest.
    newer = spark.createDataFrame([(10, "In Repair", "2023-09-01", "08:00:00", 8)], log.schema)
    for i, batch in enumerate([log, late, newer]):
        batch.write.mode("append").parquet(f"{scratch}/in")
        run(stream_status.stream_repair_status(spark, f"{scratch}/in", f"{scratch}/changes", f"{scratch}/ck"))
        if i < 2:
            stream_status.compact_repair_status(spark, f"{scratch}/changes", f"{scratch}/compacted")
    full = bag(stream_status.current_repair_status(spark, f"{scratch}/changes").collect())
    compacted = bag(stream_status.current_repair_status(spark, f"{scratch}/changes", f"{scratch}/compacted").collect())
    assert full == compacted
    got = {r["RMA_dim_id"]: r["status"] for r in stream_status.current_repair_status(spark, f"{scratch}/changes", f"{scratch}/compacted").collect()}
    assert got[2] == "Repair Close" and got[3] == "In Repair" and got[8] == "In Repair"


def test_late_parameter_state_compacts(spark, scratch):
    mapping = text_frame(spark, MAPPING)
    steps = typed_steps(spark)
    readings = typed_extract(text_frame(spark, PARAMETERS), EXTRACTS["parameter_readings"])
    for write in land(readings, f"{scratch}/readings", 2):
        write()
        steps.limit(0).write.mode("append").parquet(f"{scratch}/steps")
        for query in stream_status.stream_late_parameter_inputs(spark, f"{scratch}/steps", f"{scratch}/readings", mapping, f"{scratch}/state"):
            run(query)
        stream_status.compact_late_parameter_state(spark, f"{scratch}/state")
    steps.write.mode("append").parquet(f"{scratch}/steps")
    for query in stream_status.stream_late_parameter_inputs(spark, f"{scratch}/steps", f"{scratch}/readings", mapping, f"{scratch}/state"):
        run(query)
    got = [r["step_id"] for r in stream_status.late_parameter_findings(spark, f"{scratch}/state").collect()]
    assert got == [2]

"""The step extract on its own: publishing it clean, overlapping steps, and what changed between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repairlens.functions.identifiers import normalize_serial
from repairlens.operators.joins import left_join_by
from repairlens.plans.checks import STEP_KEY


def publish_clean_steps(spark: SparkSession, process_steps: DataFrame, target: str) -> DataFrame:
    """Store the steps as two tables: those with a key of their own, and those whose key another step holds too.

    Rows with equal ``step_id`` are copies and stored once. A key is the cleaned
    serial number, ``trans_seq`` and ``sn_attr_code``, null equal to null. One
    job writes both tables, ``<target>/kind=published`` and
    ``<target>/kind=quarantine``, and replaces what was there, so together they
    always hold every step once. Returns the published steps.
    """
    columns = ["step_id", "serial_number", *(c for c in process_steps.columns if c not in ("step_id", "serial_no"))]
    steps = process_steps.withColumn("serial_number", normalize_serial("serial_no")).select(*columns)
    # Counted before copies are dropped: a key clashes when its least and greatest step differ.
    clashes = (
        steps.groupBy(*STEP_KEY).agg(F.min("step_id").alias("low"), F.max("step_id").alias("high"))
        .filter("low < high").withColumn("clash", F.lit(True))
    )
    flagged = left_join_by(steps.dropDuplicates(["step_id"]), clashes, STEP_KEY, ["clash"])
    kind = F.when(F.col("clash"), F.lit("quarantine")).otherwise(F.lit("published"))
    flagged.select(*columns, kind.alias("kind")).write.mode("overwrite").partitionBy("kind").parquet(target)
    stored = spark.read.schema(f"{_ddl(steps)}, kind string").parquet(target)
    return stored.filter("kind = 'published'").select(*columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def overlapping_steps(process_steps: DataFrame) -> DataFrame:
    """Steps during which their serial number was also checked in at another step.

    A step lasts from its check-in to its check-out; one that begins when another
    ends doesn't overlap it. Steps without a serial number or a time, or that
    don't end after they begin, take no part; copies of a step count once.

    A step overlaps all steps that begin before it ends, except those that ended
    by the time it begins, and itself. Both numbers are running counts over the
    serial number's times. They are taken within each day and added to the
    counts of the days before, so a serial number with very many steps is spread
    over tasks by day.
    """
    steps = (
        process_steps.select(
            "step_id", normalize_serial("serial_no").alias("serial_number"), "operation", "datetime_checkin", "datetime_checkout"
        )
        .filter("serial_number is not null and datetime_checkin < datetime_checkout")
        .dropDuplicates(["step_id"])
    )
    ends = F.array(F.struct(F.col("datetime_checkin").alias("time"), F.lit(1).alias("begin")), F.struct(F.col("datetime_checkout").alias("time"), F.lit(0).alias("begin")))
    times = (
        steps.select("serial_number", F.explode(ends).alias("e")).groupBy("serial_number", "e.time")
        .agg(F.sum("e.begin").alias("begun"), F.sum(1 - F.col("e.begin")).alias("ended"))
        .withColumn("day", F.to_date("time"))
    )
    days = times.groupBy("serial_number", "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    earlier = Window.partitionBy("serial_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("serial_number", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("begun", "ended")))
    same_day = Window.partitionBy("serial_number", "day").orderBy("time")
    running = times.withColumns(
        {
            "begun_before": F.sum("begun").over(same_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("begun"),
            "ended_by": F.sum("ended").over(same_day.rowsBetween(Window.unboundedPreceding, 0)),
        }
    ).join(days, ["serial_number", "day"])
    begun = running.select("serial_number", F.col("time").alias("datetime_checkout"), (F.col("begun_before") + F.col("begun_earlier")).alias("begun"))
    ended = running.select("serial_number", F.col("time").alias("datetime_checkin"), (F.col("ended_by") + F.col("ended_earlier")).alias("ended"))
    counted = steps.join(begun, ["serial_number", "datetime_checkout"]).join(ended, ["serial_number", "datetime_checkin"])
    n = (F.col("begun") - F.col("ended") - 1).alias("n_overlaps")
    return counted.select("step_id", "serial_number", "operation", "datetime_checkin", "datetime_checkout", n).filter("n_overlaps > 0")


def compare_deliveries(older: DataFrame, newer: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """Records that were added, are gone or differ between two deliveries of an extract.

    Records are matched by ``key`` (null equal to null) and compared in
    ``columns``, by default all others of the older delivery; null equals null
    only. Returns the key, ``change`` (added, gone or changed) and
    ``changed_columns``, in order of name and empty unless changed. Rows with an
    equal key are copies of one record; should they differ, the greatest counts.
    Both deliveries are grouped together once, so each row is shuffled once.
    """
    columns = sorted(columns or [c for c in older.columns if c not in key])
    record = F.struct(*columns)
    both = older.select(*key, record.alias("old"), F.lit(None).cast(older.select(record).schema[0].dataType).alias("new")).unionByName(
        newer.select(*key, F.lit(None).cast(older.select(record).schema[0].dataType).alias("old"), record.alias("new"))
    )
    grouped = both.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differing = F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "gone").otherwise("changed")
    names = F.when(change == "changed", F.array_compact(differing)).otherwise(F.array().cast("array<string>"))
    compared = grouped.select(*key, change.alias("change"), names.alias("changed_columns"))
    return compared.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))

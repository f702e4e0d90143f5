"""Links between the extracts: rows whose parent is missing, and what an unmatched step probably belongs to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.functions.identifiers import extract_rma_number, normalize_serial
from repairlens.operators.joins import anti_join
from repairlens.plans.checks import first_event_dates, step_without_unit
from repairlens.plans.prepare import PreparedTables
from repairlens.plans.rules import RECEIPT
from repairlens.sources.extracts import Extracts

# Each table that needs a parent, with its key in the order of the parent's.
LINKS = {
    "parameter_readings": (["serial_number", "trans_seq"], "process_steps", ["serial_number", "trans_seq"]),
    "rma_dim": (["Serial_detail_id"], "serialship", ["id"]),
    "rma_operations": (["RMA_dim_id"], "rma_dim", ["id"]),
    "repair_status": (["RMA_dim_id"], "rma_dim", ["id"]),
}


def broken_links(spark: SparkSession, extracts: Extracts, target: str) -> DataFrame:
    """Rows that point to a missing parent, counted per table; the rows themselves go to ``target``.

    Readings belong to steps by cleaned serial (null equal to null) and
    ``trans_seq``, units to serials, log entries to units. Always one row per
    table: its rows, those without a parent (repeats count in both) and the
    distinct parents missing. The orphans of each table replace the Parquet
    table ``<target>/<table>``, columns as delivered.
    """
    with_serial = {
        name: extracts.table(name).withColumn("serial_number", normalize_serial("serial_no"))
        for name in ("process_steps", "parameter_readings")
    }
    counts = []
    for name, (key, parent, parent_key) in LINKS.items():
        rows = with_serial.get(name, extracts.table(name))
        orphans = anti_join(rows, with_serial.get(parent, extracts.table(parent)), key, parent_key)
        path = f"{target}/{name}"
        orphans.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(orphans.schema).parquet(path)
        # Counted per missing parent first, so the distinct ones need no second pass.
        missing = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        none = F.lit(0).cast("long")
        counts.append(missing.agg(none.alias("n_rows"), F.sum("n").alias("n_orphans"), F.count(F.lit(1)).alias("n_missing")).withColumn("table_name", F.lit(name)))
        total = extracts.table(name).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(total.select("n_rows", none.alias("n_orphans"), none.alias("n_missing"), F.lit(name).alias("table_name")))
    sums = (F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_orphans", "n_missing"))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*sums)


def _portal_units(extracts: Extracts) -> DataFrame:
    """Every portal unit, at any site and of any origin, with its cleaned serial numbers."""
    serials = extracts.serialship.select(F.col("id").alias("Serial_detail_id"), normalize_serial("serial_number").alias("serial_number"))
    return extracts.rma_dim.join(serials, "Serial_detail_id", "left")


def trace_unmatched_steps(t: PreparedTables) -> DataFrame:
    """For each step whose unit the portal doesn't have, the portal unit that it most likely belongs to.

    Candidates hold the step's serial number and either its RMA number or a
    first receipt no later than the day of its check-in. One with the RMA number
    comes first, then the one received last, then the least id. One row per
    step; without a candidate the suggestion is null.

    Each serial number becomes one row that lists its best unit per day of
    receipt, so a step meets one row however many units or steps share the
    serial number, and the list is no longer than the days covered.
    """
    steps = step_without_unit(t).select("step_id", "serial_number", "rma_number", "workorder", "datetime_checkin").dropDuplicates(["step_id"])
    received = first_event_dates(t.rma_operations, RECEIPT, "received")
    units = _portal_units(t.extracts).join(received, F.col("id") == F.col("RMA_dim_id"), "left").filter("serial_number is not null")
    unit = F.struct(*(F.col(c) for c in ("id", "rma_number", "FA_location", "created_from")))

    # The greatest entry is the latest receipt, null before any, and the least id.
    newest = F.max_by(unit, F.struct("received", -F.col("id")))
    same_rma = units.filter("rma_number is not null").groupBy("serial_number", "rma_number").agg(newest.alias("same"))
    by_day = units.filter("received is not null").groupBy("serial_number", "received").agg(F.min_by(unit, "id").alias("unit"))
    by_serial = by_day.groupBy("serial_number").agg(F.sort_array(F.collect_list(F.struct("received", "unit")), asc=False).alias("days"))

    in_time = F.filter("days", lambda d: d["received"] <= F.date_trunc("day", F.col("datetime_checkin")).cast("timestamp_ntz"))
    best = F.coalesce(F.col("same"), F.get(in_time, 0)["unit"])
    traced = steps.join(same_rma, ["serial_number", "rma_number"], "left").join(by_serial, "serial_number", "left")
    return traced.select("step_id", "serial_number", "rma_number", "workorder", best.alias("best")).select(
        "step_id", "serial_number", "rma_number", "workorder",
        F.col("best.id").alias("suggested_id"), F.col("best.rma_number").alias("suggested_rma_number"), "best.FA_location", "best.created_from",
    )


def _shortened(text: str) -> Column:
    """The text, and every text that leaving out one of its characters gives."""
    c = F.col(text)
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    rest = F.transform(places, lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), rest))


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one character inserted, removed or replaced, or two neighbours swapped, turns one text into the other."""
    x, y = F.col(a), F.col(b)
    places = F.sequence(F.lit(1), F.greatest(F.length(x) - 1, F.lit(1)))

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.lit(1)), F.substring(x, i, F.lit(1)), F.substring(x, i + 2, F.length(x)))

    distance = F.levenshtein(x, y)
    return (distance == 1) | ((distance == 2) & (F.length(x) == F.length(y)) & F.exists(places, lambda i: swapped(i) == y))


def suggest_serial_corrections(extracts: Extracts) -> DataFrame:
    """Portal serial numbers one typing slip away from those that only the shop floor has.

    Two texts one slip apart share a text in which one of them, or both, lack a
    character. So both sides list these shortened texts, an equality join finds
    the candidates, and each is then confirmed. ``n_steps`` counts the steps with
    the unknown serial; ``same_rma`` tells whether one of them carries the RMA
    number of a unit with the suggested one. Null serials take no part.
    """
    steps = extracts.process_steps.select(
        "step_id", normalize_serial("serial_no").alias("serial_number"), extract_rma_number("workorder").alias("rma_number")
    )
    known = extracts.serialship.select(normalize_serial("serial_number").alias("suggested_serial")).dropna().distinct()
    unknown = steps.dropna(subset=["serial_number"]).join(known, F.col("serial_number") == F.col("suggested_serial"), "left_anti")
    serials = unknown.groupBy("serial_number", "step_id").agg(F.lit(1).alias("one")).groupBy("serial_number").agg(F.count("one").alias("n_steps"))
    pairs = (
        serials.withColumn("short", F.explode(_shortened("serial_number")))
        .join(known.withColumn("short", F.explode(_shortened("suggested_serial"))), "short")
        .filter(one_slip_apart("serial_number", "suggested_serial"))
        .select("serial_number", "suggested_serial", "n_steps")
        .distinct()
    )
    units = _portal_units(extracts).select(F.col("serial_number").alias("suggested_serial"), "rma_number").dropna().distinct()
    shared = unknown.select("serial_number", "rma_number").dropna().distinct().join(pairs, "serial_number").join(units, ["suggested_serial", "rma_number"])
    flagged = shared.select("serial_number", "suggested_serial", F.lit(True).alias("same")).distinct()
    joined = pairs.join(flagged, ["serial_number", "suggested_serial"], "left")
    return joined.select("serial_number", "suggested_serial", "n_steps", F.coalesce("same", F.lit(False)).alias("same_rma"))

"""Reports over a run's findings and the case history.

These summarise what the checks found (per rule, per unit, per line area),
how cases evolve between runs (new, cleared, reopened, age), and the state of
each portal unit. Each is one lazy plan of aggregations and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repairlens.functions.identifiers import extract_rma_number, normalize_serial, split_workorder, text_after_rma
from repairlens.functions.times import as_date
from repairlens.operators.components import connected_components
from repairlens.operators.joins import anti_join, bag_difference, left_join_by, null_safe_key, semi_join
from repairlens.operators.sketches import approx_distinct, approx_heavy_hitters, approx_quantiles
from repairlens.plans.checks import READING_KEY, first_event_dates, workorder_format
from repairlens.plans.findings import count_by_rule
from repairlens.plans.prepare import PreparedTables
from repairlens.plans.rules import ALL_RULES, RECEIPT, SHIPPED
from repairlens.plans.status import latest_repair_status, latest_rma_status
from repairlens.sources.case_store import latest_date_before
from repairlens.sources.schemas import STEP_FINDING_NAMES, UNIT_FINDING_NAMES, UNIT_KEY


def findings_by_operation(findings: DataFrame) -> DataFrame:
    """Findings counted per (operation family, rule); a null family is its own group."""
    return findings.groupBy("OPN_Map", "dh_failure").agg(F.count(F.lit(1)).alias("n_rows"))


def unit_finding_summary(findings: DataFrame) -> DataFrame:
    """Per unit: findings, distinct steps and the distinct labels (sorted)."""
    return findings.groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.countDistinct("step_id").alias("n_steps"),
        F.array_sort(F.collect_set("dh_failure")).alias("labels"),
    )


def approx_units_per_rule(findings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct units hit by each rule."""
    return approx_distinct(findings, ["dh_failure"], UNIT_KEY, "approx_units", rsd)


def step_duration_quantiles(process: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of step duration in hours per operation family.

    Only steps with both times, checkout not before check-in, count.
    """
    timed = process.filter(
        F.col("datetime_checkin").isNotNull()
        & F.col("datetime_checkout").isNotNull()
        & (F.col("datetime_checkout") >= F.col("datetime_checkin"))
    )
    hours = F.expr("timestampdiff(MICROSECOND, datetime_checkin, datetime_checkout)") / F.lit(3.6e9)
    return approx_quantiles(timed, ["OPN_Map"], hours, (0.5, 0.9, 0.99), ["p50", "p90", "p99"], accuracy, "n_steps")


def top_serials(process_steps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` serial numbers with the most steps, counted by a frequent-items sketch."""
    serials = process_steps.select(normalize_serial("serial_no").alias("serial_number"))
    return approx_heavy_hitters(serials, "serial_number", k, "serial_number", "approx_steps")


def case_first_seen(history: DataFrame) -> DataFrame:
    """Per distinct captured case: first and last capture date and number of runs."""
    return history.groupBy(*STEP_FINDING_NAMES).agg(
        F.min("file_date").alias("first_seen"),
        F.max("file_date").alias("last_seen"),
        F.countDistinct("file_date").alias("n_runs"),
    )


def open_case_age(findings: DataFrame, history: DataFrame, run_date) -> DataFrame:
    """Per distinct finding: first capture date (``run_date`` if never) and days open."""
    day = F.lit(as_date(run_date))
    first = history.groupBy(*STEP_FINDING_NAMES).agg(F.min("file_date").alias("__first"))
    distinct = findings.select(*STEP_FINDING_NAMES).distinct()
    joined = left_join_by(distinct, first, STEP_FINDING_NAMES, ["__first"])
    first_seen = F.coalesce(F.col("__first"), day)
    return joined.select(
        *STEP_FINDING_NAMES,
        first_seen.alias("first_seen"),
        F.datediff(day, first_seen).cast("long").alias("days_open"),
    )


def snapshot_before(history: DataFrame, run_date) -> tuple[object, DataFrame]:
    """The latest capture date strictly before ``run_date`` and that capture's rows."""
    prev = latest_date_before(history.select("file_date"), run_date)
    if prev is None:
        return None, history.limit(0)
    return prev, history.filter(F.col("file_date") == F.lit(prev))


def cleared_cases(findings: DataFrame, history: DataFrame, run_date) -> DataFrame:
    """Cases of the previous capture that today's findings no longer hold."""
    _, previous = snapshot_before(history, run_date)
    return bag_difference(previous.select(*STEP_FINDING_NAMES), findings.select(*STEP_FINDING_NAMES))


def reopened_cases(findings: DataFrame, history: DataFrame, run_date) -> DataFrame:
    """Distinct findings captured before the previous run but not by it: cleared, then back."""
    prev, previous = snapshot_before(history, run_date)
    distinct = findings.select(*STEP_FINDING_NAMES).distinct()
    if prev is None:
        return distinct.withColumn("last_seen", F.lit(None).cast("date")).limit(0)
    earlier = history.filter(F.col("file_date") < F.lit(prev)).groupBy(*STEP_FINDING_NAMES).agg(
        F.max("file_date").alias("last_seen")
    )
    seen_before = left_join_by(semi_join(distinct, earlier, STEP_FINDING_NAMES), earlier, STEP_FINDING_NAMES, ["last_seen"])
    return anti_join(seen_before, previous, STEP_FINDING_NAMES)


def rule_trend(step_history: DataFrame, unit_history: DataFrame) -> DataFrame:
    """Captured cases per (run date, grain, rule) over the whole history."""
    rows = step_history.select("file_date", F.lit("step").alias("grain"), "dh_failure").unionByName(
        unit_history.select("file_date", F.lit("unit").alias("grain"), "dh_failure")
    )
    return rows.groupBy("file_date", "grain", "dh_failure").agg(F.count(F.lit(1)).alias("n_cases"))


def rule_delta(
    spark: SparkSession,
    step: DataFrame,
    unit: DataFrame,
    step_history: DataFrame,
    unit_history: DataFrame,
    run_date,
) -> DataFrame:
    """Per rule: today's count, the previous capture's count (per grain) and the difference."""
    today = count_by_rule(spark, step, unit).select("dh_failure", "grain", F.col("n_rows").alias("n_today"))
    _, step_prev = snapshot_before(step_history, run_date)
    _, unit_prev = snapshot_before(unit_history, run_date)
    previous = count_by_rule(spark, step_prev.select("dh_failure"), unit_prev.select("dh_failure")).select(
        "dh_failure", "grain", F.col("n_rows").alias("n_previous")
    )
    joined = today.join(previous, ["dh_failure", "grain"], "inner")
    return joined.select(
        "dh_failure", "n_today", "n_previous", (F.col("n_today") - F.col("n_previous")).alias("delta")
    )


def unit_current_state(t: PreparedTables) -> DataFrame:
    """One row per portal unit: current statuses, receipt and ship dates, step count.

    Steps are counted per unit key on the raw step extract (not multiplied by
    the operation mapping), aggregated before they meet the units.
    """
    state = latest_repair_status(t.units, t.repair_status)
    state = latest_rma_status(state, t.rma_operations)
    receipts = first_event_dates(t.rma_operations, RECEIPT, "first_receipt")
    shipped = (
        t.rma_operations.filter((F.col("process_status") == F.lit(SHIPPED)) & F.col("date").isNotNull())
        .groupBy("RMA_dim_id")
        .agg(F.max("date").alias("last_shipped"))
    )
    state = state.join(receipts, "RMA_dim_id", "left").join(shipped, "RMA_dim_id", "left")
    steps = t.extracts.process_steps.select(
        normalize_serial("serial_no").alias("serial_number"), extract_rma_number("workorder").alias("rma_number")
    )
    counts = steps.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("n_steps"))
    state = left_join_by(state, counts, UNIT_KEY, ["n_steps"])
    return state.select(
        "RMA_dim_id",
        "rma_number",
        "serial_number",
        "Current_Repair_Status",
        "Current_RMA_status",
        "first_receipt",
        "last_shipped",
        F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"),
    )


def unit_identity_components(t: PreparedTables) -> DataFrame:
    """Serial numbers and RMA numbers linked through steps or portal units, grouped.

    Nodes are 's:<serial>' and 'r:<rma number>'; each step or unit row with both
    parts links its two nodes. Every node gets the least label of its
    component and the component's size.
    """
    pairs = t.process.select(*UNIT_KEY).unionByName(t.units.select(*UNIT_KEY))
    labelled = pairs.select(
        F.when(F.col("serial_number").isNotNull(), F.concat(F.lit("s:"), F.col("serial_number"))).alias("s"),
        F.when(F.col("rma_number").isNotNull(), F.concat(F.lit("r:"), F.col("rma_number").cast("string"))).alias("r"),
    ).distinct()
    nodes = labelled.select(F.col("s").alias("node")).unionByName(labelled.select(F.col("r").alias("node")))
    nodes = nodes.filter(F.col("node").isNotNull()).distinct()
    edges = labelled.filter(F.col("s").isNotNull() & F.col("r").isNotNull()).select(
        F.col("s").alias("src"), F.col("r").alias("dst")
    )
    return connected_components(nodes, edges)



def unit_turnaround(t: PreparedTables) -> DataFrame:
    """Per portal unit: days from first receipt to last shipment, and its shop-floor span.

    The span runs from the unit's earliest step check-in to its latest step
    checkout on the raw step extract; a unit or step without a serial or RMA
    number belongs to no known unit, so such units have no span. Step times are
    aggregated per unit before they meet the units.
    """
    receipts = first_event_dates(t.rma_operations, RECEIPT, "first_receipt")
    shipped = (
        t.rma_operations.filter((F.col("process_status") == F.lit(SHIPPED)) & F.col("date").isNotNull())
        .groupBy("RMA_dim_id")
        .agg(F.max("date").alias("last_shipped"))
    )
    steps = t.extracts.process_steps.select(
        normalize_serial("serial_no").alias("serial_number"),
        extract_rma_number("workorder").alias("rma_number"),
        "datetime_checkin",
        "datetime_checkout",
    )
    spans = steps.dropna(subset=UNIT_KEY).groupBy(*UNIT_KEY).agg(
        F.min("datetime_checkin").alias("first_checkin"), F.max("datetime_checkout").alias("last_checkout")
    )
    state = t.units.join(receipts, "RMA_dim_id", "left").join(shipped, "RMA_dim_id", "left")
    state = left_join_by(state, spans, UNIT_KEY, ["first_checkin", "last_checkout"])
    hours = F.expr("timestampdiff(SECOND, first_checkin, last_checkout)") / F.lit(3600.0)
    return state.select(
        "RMA_dim_id",
        "rma_number",
        "serial_number",
        "first_receipt",
        "last_shipped",
        F.datediff(F.to_date("last_shipped"), F.to_date("first_receipt")).cast("long").alias("days_receipt_to_ship"),
        "first_checkin",
        "last_checkout",
        hours.alias("shop_floor_hours"),
    )


def _persistence(today: DataFrame, previous: DataFrame, columns: list[str], grain: str) -> DataFrame:
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    still = semi_join(previous, today, columns).select("dh_failure", zero.alias("p"), one.alias("s"), zero.alias("n"))
    prev = previous.select("dh_failure", one.alias("p"), zero.alias("s"), zero.alias("n"))
    new = anti_join(today, previous, columns).select("dh_failure", zero.alias("p"), zero.alias("s"), one.alias("n"))
    counted = prev.unionByName(still).unionByName(new).groupBy("dh_failure").agg(
        F.sum("p").alias("n_previous"), F.sum("s").alias("n_still_open"), F.sum("n").alias("n_new")
    )
    return counted.withColumn("grain", F.lit(grain))


def rule_persistence(
    spark: SparkSession,
    step: DataFrame,
    unit: DataFrame,
    step_history: DataFrame,
    unit_history: DataFrame,
    run_date,
) -> DataFrame:
    """Per rule: the previous capture's cases still raised today, cleared since, and today's new cases.

    Cases are whole rows (null equal to null); the previous capture is the
    latest before ``run_date`` in the history of each grain. Counts are rows,
    repeats included. Every rule has a row.
    """
    _, step_prev = snapshot_before(step_history, run_date)
    _, unit_prev = snapshot_before(unit_history, run_date)
    parts = _persistence(step.select(*STEP_FINDING_NAMES), step_prev.select(*STEP_FINDING_NAMES), STEP_FINDING_NAMES, "step")
    parts = parts.unionByName(
        _persistence(unit.select(*UNIT_FINDING_NAMES), unit_prev.select(*UNIT_FINDING_NAMES), UNIT_FINDING_NAMES, "unit")
    )
    rules = spark.createDataFrame([(r.label, r.grain) for r in ALL_RULES], "dh_failure string, grain string")
    joined = rules.join(parts, ["dh_failure", "grain"], "left")
    n_previous = F.coalesce("n_previous", F.lit(0)).cast("long")
    n_still = F.coalesce("n_still_open", F.lit(0)).cast("long")
    return joined.select(
        "dh_failure",
        "grain",
        n_previous.alias("n_previous"),
        n_still.alias("n_still_open"),
        (n_previous - n_still).alias("n_cleared"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
    )


# Shapes of a malformed work order, in the order they are tested.
WORKORDER_SHAPES = (
    "missing work order",
    "no RMA marker",
    "RMA part not numeric",
    "no serial part",
    "step has no serial",
    "serial differs",
)


def workorder_shapes(t: PreparedTables) -> DataFrame:
    """Work-order findings counted by why the work order fails, for its data owners.

    Each flagged step gets the first shape that applies: no work order; no
    'RMA' marker; the RMA part is empty or not all number characters (a 'T'
    suffix, a space, a letter); no part after the first '-'; the step has no
    serial; or the serial part differs from the step's serial. One row per
    shape, 0 when none.
    """
    pieces = split_workorder("workorder")
    flagged = workorder_format(t)
    shape = (
        F.when(F.col("workorder").isNull(), F.lit(WORKORDER_SHAPES[0]))
        .when(text_after_rma("workorder").isNull(), F.lit(WORKORDER_SHAPES[1]))
        .when(~pieces["wo_numeric"], F.lit(WORKORDER_SHAPES[2]))
        .when(pieces["wo_serial_number"].isNull(), F.lit(WORKORDER_SHAPES[3]))
        .when(F.col("serial_number").isNull(), F.lit(WORKORDER_SHAPES[4]))
        .otherwise(F.lit(WORKORDER_SHAPES[5]))
    )
    counted = flagged.groupBy(shape.alias("shape")).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = t.extracts.process_steps.sparkSession
    shapes = spark.createDataFrame([(i, s) for i, s in enumerate(WORKORDER_SHAPES)], "shape_order int, shape string")
    joined = shapes.join(counted, "shape", "left")
    return joined.select("shape", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))



def parameter_coverage_by_family(t: PreparedTables) -> DataFrame:
    """Per operation family: steps, steps with any reading, their share, median readings per step.

    Re-delivered copies count once, by ``step_id`` and ``parameter_id``. Readings are counted per reading key (serial number, transaction sequence;
    null equal to null, as in the missing-measurement rule) before they meet
    the steps, so a key with many readings is one row in the join. A null
    family is its own group.
    """
    keyed = t.parameters.select("parameter_id", *null_safe_key(t.parameters, READING_KEY, "__p"))
    counts = keyed.groupBy(*keyed.columns[1:]).agg(F.count_distinct("parameter_id").alias("__readings"))
    steps = t.process.select("step_id", "OPN_Map", *READING_KEY).distinct()
    steps = steps.select("OPN_Map", *null_safe_key(steps, READING_KEY, "__s"))
    cond = [F.col(f"__s{i}{x}") == F.col(f"__p{i}{x}") for i in range(2) for x in ("v", "n")]
    joined = steps.join(counts, cond, "left").select("OPN_Map", F.coalesce("__readings", F.lit(0)).alias("n"))
    summary = joined.groupBy("OPN_Map").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count(F.when(F.col("n") > 0, 1)).alias("n_with_readings"),
        F.median("n").cast("double").alias("median_readings"),
    )
    return summary.select(
        "OPN_Map",
        "n_steps",
        "n_with_readings",
        (F.col("n_with_readings") / F.col("n_steps")).alias("share_with_readings"),
        "median_readings",
    )


def rework_loops(t: PreparedTables) -> DataFrame:
    """Per unit and operation family: how often the unit came back to it after Verify.

    A step's round is the number of distinct check-in times of its unit's
    Verify steps before its own check-in. ``n_returns`` is the number of rounds
    that hold the family, less one; families in a single round have no row.
    Steps without a serial number, RMA number, check-in or family are left out.
    """
    known = t.process.dropna(subset=[*UNIT_KEY, "datetime_checkin", "OPN_Map"])
    # One row per unit and time, so copies of steps are gone before the times are ordered.
    times = known.groupBy(*UNIT_KEY, "datetime_checkin").agg(F.collect_set("OPN_Map").alias("families"))
    earlier = Window.partitionBy(*UNIT_KEY).orderBy("datetime_checkin").rowsBetween(Window.unboundedPreceding, -1)
    verified = F.array_contains("families", "Verify").cast("int")
    rounds = times.withColumn("round", F.coalesce(F.sum(verified).over(earlier), F.lit(0)))
    visits = rounds.select(*UNIT_KEY, "round", F.explode("families").alias("OPN_Map")).filter("OPN_Map != 'Verify'")
    returns = visits.groupBy(*UNIT_KEY, "OPN_Map").agg((F.count_distinct("round") - 1).alias("n_returns"))
    return returns.filter("n_returns > 0")

"""Findings: gathering, grouping, diffing against earlier runs, counting, review.

A step finding is a prepared step row narrowed to twelve columns plus its
label; a unit finding has four columns. A case's identity is the whole row,
label included, with null equal to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.functions.identifiers import split_workorder
from repairlens.functions.times import as_date
from repairlens.operators.joins import bag_difference, null_safe_key, null_safe_match
from repairlens.plans.checks import READING_KEY, STEP_CHECKS, open_unit_absent
from repairlens.plans.prepare import PreparedTables
from repairlens.plans.rules import ALL_RULES, DIAGNOSIS_OPERATIONS, LABELS, SHIPPED, STEP_RULES
from repairlens.sources.case_store import latest_date_before
from repairlens.sources.schemas import PREPARED_STEP_COLUMNS, STEP_FINDING_NAMES, UNIT_FINDING_NAMES, UNIT_KEY


def narrow_step_findings(df: DataFrame) -> DataFrame:
    """A check's output narrowed to the twelve step-finding columns."""
    return df.select(*STEP_FINDING_NAMES)


def narrow_unit_findings(df: DataFrame) -> DataFrame:
    """A unit check's output narrowed to the four unit-finding columns."""
    return df.select(*UNIT_FINDING_NAMES)


def step_findings_by_check(t: PreparedTables, rules: list[str] | None = None) -> DataFrame:
    """Bag union of the named step checks' findings, each check its own plan."""
    names = rules or list(STEP_CHECKS)
    parts = [narrow_step_findings(STEP_CHECKS[n](t)) for n in names]
    return reduce(DataFrame.unionByName, parts)


def _unit_flags(t: PreparedTables) -> DataFrame:
    """One row per portal unit key with whether the portal records it as shipped."""
    shipped_ids = (
        t.rma_operations.filter((F.col("process_status") == F.lit(SHIPPED)) & F.col("date").isNotNull())
        .select("RMA_dim_id")
        .distinct()
        .withColumn("__shipped", F.lit(True))
    )
    units = t.units.join(shipped_ids, "RMA_dim_id", "left")
    keyed = units.select(*null_safe_key(units, UNIT_KEY, "__u"), F.coalesce("__shipped", F.lit(False)).alias("__shipped"))
    return keyed.groupBy(*[c for c in keyed.columns if c != "__shipped"]).agg(F.max("__shipped").alias("__shipped"))


def _reading_flags(t: PreparedTables) -> DataFrame:
    """One row per reading key (null parts grouped) with its greatest reading time."""
    keyed = t.parameters.select(*null_safe_key(t.parameters, READING_KEY, "__p"), "datetime_script")
    return keyed.groupBy(*[c for c in keyed.columns if c != "datetime_script"]).agg(
        F.max("datetime_script").alias("__max_reading")
    )


def label_array(flags: list[tuple[Column, str]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(LABELS[rule])) for cond, rule in flags]), lambda x: x.isNotNull())


def step_findings(t: PreparedTables, rules: list[str] | None = None) -> DataFrame:
    """Bag union of the step checks' findings, repeats kept.

    A step flagged by k rules appears k times with different labels. For the
    full rule set the checks on the step extract run as one pass: each step
    meets its unit's flags (in the portal, shipped) in one join on the unit
    key, diagnosis steps additionally meet their reading key's latest reading
    time in a second join, and each step then emits one row per rule it
    breaks. The step extract is thus shuffled once by unit, and only
    diagnosis steps once more by reading key. The current-step rule runs on
    its own extract and is added by union.
    """
    if rules is not None and list(rules) != list(STEP_CHECKS):
        return step_findings_by_check(t, rules)
    units = _unit_flags(t)
    with_units = t.process.join(units, null_safe_match(t.process, UNIT_KEY, "__u"), "left").select(
        *PREPARED_STEP_COLUMNS,
        F.col("__u0n").isNotNull().alias("__in_portal"),
        F.coalesce("__shipped", F.lit(False)).alias("__shipped"),
    )
    diagnosis = F.coalesce(F.col("operation").isin(*DIAGNOSIS_OPERATIONS), F.lit(False))

    pieces = split_workorder("workorder")
    workorder_ok = F.coalesce(pieces["wo_numeric"] & (pieces["wo_serial_number"] == F.col("serial_number")), F.lit(False))
    common = [
        (F.col("OPN_Map").isNull(), "unknown_operation"),
        (~F.col("__in_portal"), "step_without_unit"),
        (~workorder_ok, "workorder_format"),
    ]

    other = with_units.filter(~diagnosis).withColumn(
        "__labels", label_array(common + [(F.col("__shipped"), "shipped_in_wip")])
    )
    readings = _reading_flags(t)
    diag = with_units.filter(diagnosis)
    diag = diag.join(readings, null_safe_match(diag, READING_KEY, "__p"), "left")
    has_key = F.col("serial_number").isNotNull() & F.col("trans_seq").isNotNull()
    late = F.coalesce(has_key & (F.col("__max_reading") > F.col("datetime_checkout")), F.lit(False))
    diag = diag.withColumn(
        "__labels",
        label_array(
            common
            + [
                (F.col("__p0n").isNull(), "missing_parameters"),
                (late, "late_parameters"),
                (F.col("__shipped"), "shipped_in_wip"),
            ]
        ),
    )
    columns = [c for c in STEP_FINDING_NAMES if c != "dh_failure"]
    flagged = [
        df.select(*columns, F.explode("__labels").alias("dh_failure")) for df in (other, diag)
    ]
    closed = narrow_step_findings(STEP_CHECKS["closed_status"](t))
    return flagged[0].unionByName(flagged[1]).unionByName(closed).select(*STEP_FINDING_NAMES)


def unit_findings(t: PreparedTables) -> DataFrame:
    """Unit findings of the run: open units absent from the shop floor."""
    return narrow_unit_findings(open_unit_absent(t))


def rule_order(label: Column) -> Column:
    """Position of a label in the report's rule order; unknown labels go last."""
    expr = None
    for i, rule in enumerate(STEP_RULES):
        expr = (F.when(label == F.lit(rule.label), F.lit(i)) if expr is None else expr.when(label == F.lit(rule.label), F.lit(i)))
    return expr.otherwise(F.lit(len(STEP_RULES)))


def rule_name(label: Column) -> Column:
    """Short rule name of a label (for report folders); 'other' when unknown."""
    expr = None
    for rule in ALL_RULES:
        expr = (F.when(label == F.lit(rule.label), F.lit(rule.name)) if expr is None else expr.when(label == F.lit(rule.label), F.lit(rule.name)))
    return expr.otherwise(F.lit("other"))


def group_failures(findings: DataFrame, drop_null_keys: bool = False, separator: str = " | ") -> DataFrame:
    """One row per distinct step (all columns but the label) with its labels joined.

    Labels follow the rule order and repeats are kept: a row present twice
    with the same label lists it twice. Rows are first counted per (step,
    label), so each group collects at most one entry per label however many
    copies of a row exist. With ``drop_null_keys``, steps holding a null in any
    column are left out.
    """
    keys = [c for c in findings.columns if c != "dh_failure"]
    rows = findings
    if drop_null_keys:
        rows = rows.dropna(how="any", subset=keys)
    counted = rows.groupBy(*keys, "dh_failure").agg(F.count(F.lit(1)).alias("__n"))
    entry = F.struct(rule_order(F.col("dh_failure")).alias("o"), F.col("dh_failure").alias("l"), F.col("__n").alias("n"))
    grouped = counted.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("__labels"))
    joined = F.array_join(
        F.flatten(F.transform("__labels", lambda x: F.array_repeat(x["l"], x["n"].cast("int")))), separator
    )
    return grouped.select(*keys, joined.alias("dh_failure"))


def review_run(history: DataFrame, run_date) -> DataFrame:
    """One line per step that the stored run of ``run_date`` flagged, for reviewers.

    ``history`` holds the findings of stored runs with their ``file_date``; the
    extracts are not needed. ``labels`` are the step's labels in that run,
    ``new_labels`` those that the run before it didn't hold for the same row,
    ``first_seen`` is the first run up to this one that flagged the row at all.
    Later runs and repeated rows don't matter. A label is one of a few rules, so
    the lists stay short, and the history is grouped once.
    """
    day = F.lit(as_date(run_date))
    keys = [c for c in STEP_FINDING_NAMES if c != "dh_failure"]
    previous = F.lit(latest_date_before(history.select("file_date"), run_date)).cast("date")

    def labels_of(date: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("file_date") == date, F.col("dh_failure"))))

    grouped = history.filter(F.col("file_date") <= day).groupBy(*keys).agg(
        labels_of(day).alias("labels"), labels_of(previous).alias("__before"), F.min("file_date").alias("first_seen")
    )
    flagged = grouped.filter(F.size("labels") > 0)
    return flagged.select(*keys, "labels", F.array_except("labels", "__before").alias("new_labels"), "first_seen")


def new_cases(findings: DataFrame, previous: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Findings equal on every column (null equal to null) to no previous case.

    A step whose status, checkout or label changed counts as new; all copies
    of a known row are removed.
    """
    return bag_difference(findings, previous, columns or findings.columns)


def new_cases_guarded(
    findings: DataFrame,
    existing: DataFrame,
    ignore: tuple[str, ...] = ("file_date",),
    require_same_labels: bool = False,
) -> DataFrame:
    """New cases behind guards, in order.

    Either side empty returns ``findings``. Different column sets (ignoring
    ``ignore``) raise ``ValueError``. With ``require_same_labels``, different
    sets of labels return no rows. Otherwise the bag difference on all
    columns. All guards come from one job over the two sides' distinct
    labels, which returns a single summary row.
    """
    f_cols = [c for c in findings.columns if c not in ignore]
    e_cols = [c for c in existing.columns if c not in ignore]
    # The guards and the result both read the findings; materialise them once
    # in the session's checkpoint folder instead of computing them twice.
    findings = findings.checkpoint(eager=True)
    f_labels = findings.select("dh_failure").distinct().withColumn("__f", F.lit(True))
    e_labels = existing.select("dh_failure").distinct().withColumn("__e", F.lit(True))
    # All guards from one small summary: per label, which side holds it.
    sides = f_labels.join(e_labels, f_labels["dh_failure"].eqNullSafe(e_labels["dh_failure"]), "full")
    guard = sides.agg(
        F.count("__f").alias("f_labels"),
        F.count("__e").alias("e_labels"),
        F.count(F.when(F.col("__f").isNull() | F.col("__e").isNull(), 1)).alias("unmatched"),
    ).first()
    if guard["f_labels"] == 0 or guard["e_labels"] == 0:
        return findings
    if set(f_cols) != set(e_cols):
        raise ValueError(f"findings and existing cases differ in columns: {sorted(set(f_cols) ^ set(e_cols))}")
    if require_same_labels and guard["unmatched"] > 0:
        return findings.limit(0)
    return bag_difference(findings, existing.select(*f_cols), f_cols)


def count_by_rule(spark: SparkSession, step: DataFrame, unit: DataFrame) -> DataFrame:
    """Rows per label of every rule, at step and unit grain; 0 for a rule without rows.

    Always one row per rule: the counts are aggregated where the findings are
    and joined to the small static list of rules.
    """
    rules = spark.createDataFrame(
        [(i, r.label, r.grain) for i, r in enumerate(ALL_RULES)], "__order int, dh_failure string, grain string"
    )
    counted = (
        step.select("dh_failure", F.lit("step").alias("grain"))
        .unionByName(unit.select("dh_failure", F.lit("unit").alias("grain")))
        .groupBy("dh_failure", "grain")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    joined = rules.join(counted, ["dh_failure", "grain"], "left")
    return joined.select("dh_failure", "grain", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def _check_limit(limit: int | None) -> int:
    if limit is None:
        return 0
    if limit < 0:
        raise ValueError("limit must not be negative")
    return limit


def fetch_head(findings: DataFrame, limit: int | None = 100, order: list[str] | None = None) -> DataFrame:
    """The first ``limit`` rows in a stable total order (ascending, nulls first).

    A limit of 0 or ``None`` returns all rows; a negative limit raises. The
    top rows are picked per partition and merged (``TakeOrderedAndProject``),
    so no full sort is needed.
    """
    n = _check_limit(limit)
    cols = order or findings.columns
    ordered = findings.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return ordered.limit(n) if n else ordered


def fetch_sample(findings: DataFrame, limit: int | None = 100, seed: int = 7) -> DataFrame:
    """``limit`` rows drawn without replacement, the same for the same seed and data.

    Every copy of a row stands for an independent uniform key derived from a
    hash of the seed, the row and the copy number; the rows whose copies hold
    the ``limit`` smallest keys are returned. The result never holds a row
    more often than the input and does not depend on partitioning or row
    order. A limit of 0 or ``None`` returns all rows.

    Rows are first counted, so a row delivered n times is one group. Only
    the ``min(n, limit)`` smallest of its n keys can ever be chosen, and
    those are generated directly as uniform order statistics
    (``1 - u_(j) = prod_{i<=j} v_i ** (1 / (n - i + 1))``), so the work per
    row is bounded by the limit however many copies it has.
    """
    n = _check_limit(limit)
    if not n:
        return findings
    cols = findings.columns
    counted = findings.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    # The hash skips nulls, so where they stand is hashed as well.
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])

    def uniform(j):
        # In (0, 1]: 53 random bits of a hash of the row and the copy number.
        return (F.pmod(F.xxhash64(row_hash, j), F.lit(1 << 53)) + F.lit(1)) / F.lit(float(1 << 53))

    copies = F.sequence(F.lit(1), F.least(F.col("__n"), F.lit(n)))
    logs = F.transform(copies, lambda j: F.log(uniform(j)) / (F.col("__n") - j + F.lit(1)))
    start = F.struct(F.array().cast("array<double>").alias("keys"), F.lit(0.0).alias("total"))
    prefix = F.aggregate(
        logs,
        start,
        lambda acc, x: F.struct(
            F.concat(acc["keys"], F.array(acc["total"] + x)).alias("keys"), (acc["total"] + x).alias("total")
        ),
    )["keys"]
    keyed = counted.select(*cols, F.explode(prefix).alias("__log_rest"))
    # A smaller remaining mass log(1 - u) means a larger key u.
    ordered = keyed.orderBy(F.col("__log_rest").desc(), *[F.col(c).asc_nulls_first() for c in cols])
    return ordered.limit(n).select(*cols)

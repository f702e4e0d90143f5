"""The case store: findings carried from one run to the next.

Layout under the store's root (a shared folder every executor can reach)::

    step_cases/file_date=YYYY-MM-DD/   step findings of the date's run (Parquet), for other programs to read
    unit_cases/file_date=YYYY-MM-DD/   unit findings of the date's run
    runs/file_date=YYYY-MM-DD/         one summary row per *completed* run
    case_history/file_date=YYYY-MM-DD/ cumulative history of first-seen cases
    history_runs/file_date=YYYY-MM-DD/ one row per date whose history part is complete
    reports/YYYYMMDD/...               CSV reports of each run
    attempts/...                       what each attempt of a run wrote

Each run writes only its own date's partitions and writes its summary row,
which names the attempts that count, last. The baseline of a run is the
latest *completed* run strictly before its date, so an attempt that stopped
midway is never taken as history, and a rerun of a date gives the same result
as a clean run. State is kept in Parquet because case identity is the whole
row and CSV could blur empty text and null or lose sub-second precision.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from repairlens.functions.identifiers import normalize_serial
from repairlens.functions.times import as_date, run_date_folder
from repairlens.sources.schemas import (
    STEP_CASE_SCHEMA,
    STEP_FINDING_NAMES,
    STEP_FINDING_SCHEMA,
    UNIT_CASE_SCHEMA,
    UNIT_FINDING_NAMES,
)

# One summary row per completed run.
RUN_SCHEMA = StructType(
    [
        StructField("n_step_findings", LongType(), True),
        StructField("n_unit_findings", LongType(), True),
        StructField("n_duplicate_step_keys", LongType(), True),
        StructField("critical", BooleanType(), True),
        StructField("step_attempt", StringType(), True),
        StructField("unit_attempt", StringType(), True),
        StructField("file_date", DateType(), True),
    ]
)
# One row per date of the cumulative history; without a count while the date's part is being written.
HISTORY_RUN_SCHEMA = StructType([StructField("n_new_cases", LongType(), True), StructField("file_date", DateType(), True)])
# Snapshots brought in from an earlier case history.
IMPORTED = "imported"
# Snapshots are the store's largest tables and are written once for each read, so they are packed tightly.
SNAPSHOT_COMPRESSION = "zstd"


def _is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; no rows when the path does not exist.

    Any other read failure propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def write_partition(df: DataFrame, path: str, *partition: str) -> None:
    """Write ``df`` partitioned by ``partition`` (default ``file_date``), replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition or ("file_date",)))
        .parquet(path)
    )


def latest_date_before(dates: DataFrame, run_date, column: str = "file_date") -> dt.date | None:
    """Greatest ``column`` value strictly before ``run_date`` (one scalar to the driver)."""
    day = as_date(run_date)
    row = dates.filter(F.col(column) < F.lit(day)).agg(F.max(column).alias("d")).first()
    return row["d"] if row is not None else None


def load_previous_cases(spark: SparkSession, path: str, run_date, clean_serial: bool = True) -> DataFrame:
    """Step cases of the latest capture strictly before ``run_date``.

    ``path`` holds a case table with a ``file_date`` column (a plain table or
    one partitioned by it). The twelve finding columns are returned, repeats
    kept, with the serial number cleaned. A missing store or no earlier
    capture gives no rows with the same columns.
    """
    history = read_or_empty(spark, path, STEP_CASE_SCHEMA)
    prev = latest_date_before(history.select("file_date"), run_date)
    if prev is None:
        return spark.createDataFrame([], STEP_FINDING_SCHEMA)
    rows = history.filter(F.col("file_date") == F.lit(prev))
    if clean_serial:
        rows = rows.withColumn("serial_number", normalize_serial("serial_number"))
    return rows.select(*STEP_FINDING_NAMES)


class CaseStore:
    """Findings of completed runs, dated reports and the cumulative case history.

    Every attempt of a run first writes its findings into a folder of its own.
    When all its outputs are there, they replace the date's published snapshot,
    and the run's summary row, written last, names the attempts that count.
    Reads go through that row. So a snapshot table holds each date once, an
    attempt that stops midway is never taken for a result, and frames read from
    an older attempt stay readable. Folders of attempts that no summary names
    can be removed by the storage's own retention rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[tuple[str, dt.date], str] = {}

    # -- locations ---------------------------------------------------------
    @property
    def step_cases_path(self) -> str:
        return f"{self.root}/step_cases"

    @property
    def unit_cases_path(self) -> str:
        return f"{self.root}/unit_cases"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def history_path(self) -> str:
        return f"{self.root}/case_history"

    @property
    def history_runs_path(self) -> str:
        return f"{self.root}/history_runs"

    def attempts_path(self, grain: str) -> str:
        return f"{self.root}/attempts/{grain}_cases"

    def report_path(self, run_date, name: str) -> str:
        return f"{self.root}/reports/{run_date_folder(run_date)}/{name}"

    # -- reading -------------------------------------------------------------
    def runs(self) -> DataFrame:
        return read_or_empty(self.spark, self.runs_path, RUN_SCHEMA)

    def previous_run_date(self, run_date, grain: str = "step") -> dt.date | None:
        """Latest completed run strictly before ``run_date`` that captured findings of this grain."""
        return latest_date_before(self.runs().filter(F.col(f"{grain}_attempt").isNotNull()).select("file_date"), run_date)

    def _attempts(self, grain: str, schema: StructType) -> DataFrame:
        columns = StructType([*schema.fields, StructField("attempt", StringType(), True)])
        return read_or_empty(self.spark, self.attempts_path(grain), columns)

    def _cases(self, grain: str, schema: StructType) -> DataFrame:
        counted = self.runs().select("file_date", F.col(f"{grain}_attempt").alias("attempt"))
        return self._attempts(grain, schema).join(counted, ["file_date", "attempt"], "left_semi").select(*schema.fieldNames())

    def step_cases(self) -> DataFrame:
        """Step findings of all completed runs."""
        return self._cases("step", STEP_CASE_SCHEMA)

    def unit_cases(self) -> DataFrame:
        return self._cases("unit", UNIT_CASE_SCHEMA)

    def _attempt_path(self, grain: str, day: dt.date, attempt: str) -> str:
        return f"{self.attempts_path(grain)}/file_date={day}/attempt={attempt}"

    def _snapshot(self, grain: str, schema: StructType, file_date) -> DataFrame:
        """The findings this store object wrote for the date, or else those of its completed run."""
        day = None if file_date is None else as_date(file_date)
        attempt = self._written.get((grain, day))
        if attempt is None and day is not None:
            run = self.runs().filter(F.col("file_date") == F.lit(day)).first()
            attempt = run and run[f"{grain}_attempt"]
        fields = StructType([f for f in schema.fields if f.name != "file_date"])
        if not attempt:
            return self.spark.createDataFrame([], fields)
        return read_or_empty(self.spark, self._attempt_path(grain, day, attempt), fields)

    def step_snapshot(self, file_date) -> DataFrame:
        """Step findings captured by the run of ``file_date`` (none for ``None``)."""
        return self._snapshot("step", STEP_CASE_SCHEMA, file_date).select(*STEP_FINDING_NAMES)

    def unit_snapshot(self, file_date) -> DataFrame:
        return self._snapshot("unit", UNIT_CASE_SCHEMA, file_date).select(*UNIT_FINDING_NAMES)

    def history(self) -> DataFrame:
        return read_or_empty(self.spark, self.history_path, STEP_CASE_SCHEMA)

    # -- writing -------------------------------------------------------------
    def _write_snapshot(self, grain: str, findings: DataFrame, run_date) -> None:
        day, attempt = as_date(run_date), uuid.uuid4().hex
        findings.write.option("compression", SNAPSHOT_COMPRESSION).parquet(self._attempt_path(grain, day, attempt))
        self._written[grain, day] = attempt

    def write_step_snapshot(self, findings: DataFrame, run_date) -> None:
        self._write_snapshot("step", findings.select(*STEP_FINDING_NAMES), run_date)

    def write_unit_snapshot(self, findings: DataFrame, run_date) -> None:
        self._write_snapshot("unit", findings.select(*UNIT_FINDING_NAMES), run_date)

    def mark_complete(self, run_date, n_step: int | None, n_unit: int | None, n_duplicate_keys: int | None) -> None:
        """Publish the run's snapshots and record it as complete; called only after all its outputs are written.

        None stands for a part that this run left alone; what an earlier run of
        the date recorded for it stays.
        """
        day = as_date(run_date)
        if ("step", day) in self._written:
            published = self.step_snapshot(day).write.mode("overwrite").option("compression", SNAPSHOT_COMPRESSION)
            published.parquet(f"{self.step_cases_path}/file_date={day}")
        if ("unit", day) in self._written:
            self.unit_snapshot(day).write.mode("overwrite").parquet(f"{self.unit_cases_path}/file_date={day}")
        earlier = self.runs().filter(F.col("file_date") == F.lit(day)).first()
        old = earlier.asDict() if earlier else {}
        new = {
            "n_step_findings": n_step,
            "n_unit_findings": n_unit,
            "n_duplicate_step_keys": n_duplicate_keys,
            "critical": None if n_duplicate_keys is None else n_duplicate_keys > 0,
            "step_attempt": self._written.get(("step", day)),
            "unit_attempt": self._written.get(("unit", day)),
            "file_date": day,
        }
        row = {name: old.get(name) if value is None else value for name, value in new.items()}
        write_partition(self.spark.createDataFrame([row], RUN_SCHEMA), self.runs_path)

    def import_snapshots(self, step_history: DataFrame, unit_history: DataFrame | None = None) -> None:
        """Bring findings captured by earlier runs into the store, as completed runs.

        Each ``file_date`` of the inputs becomes one run's snapshot. Dates the
        store already holds as completed runs are left as they are, so
        importing the same history again writes nothing. The run summaries are
        computed from the stored snapshots.
        """
        done = F.broadcast(self.runs().select("file_date"))  # one row a run
        steps_in = step_history.select(*STEP_CASE_SCHEMA.fieldNames()).join(done, "file_date", "left_anti")
        units_in = None
        if unit_history is not None:
            units_in = unit_history.select(*UNIT_CASE_SCHEMA.fieldNames()).join(done, "file_date", "left_anti")
        new_dates = steps_in.select("file_date")
        if units_in is not None:
            new_dates = new_dates.unionByName(units_in.select("file_date"))
        # One value per captured run, so the list stays small.
        dates = [row["file_date"] for row in new_dates.distinct().collect()]
        if not dates:
            return
        mark = F.lit(IMPORTED).alias("attempt")
        write_partition(steps_in.select("*", mark), self.attempts_path("step"), "file_date", "attempt")
        write_partition(steps_in, self.step_cases_path)
        if units_in is not None:
            write_partition(units_in.select("*", mark), self.attempts_path("unit"), "file_date", "attempt")
            write_partition(units_in, self.unit_cases_path)
        new = F.col("file_date").isin(dates) & (F.col("attempt") == IMPORTED)
        steps = self._attempts("step", STEP_CASE_SCHEMA).filter(new).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("n_step_findings"), F.first("attempt").alias("step_attempt")
        )
        units = self._attempts("unit", UNIT_CASE_SCHEMA).filter(new).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("n_unit_findings"), F.first("attempt").alias("unit_attempt")
        )
        dates = steps.join(units, "file_date", "full")
        summary = dates.select(
            F.coalesce("n_step_findings", F.lit(0)).cast("long").alias("n_step_findings"),
            F.coalesce("n_unit_findings", F.lit(0)).cast("long").alias("n_unit_findings"),
            F.lit(None).cast("long").alias("n_duplicate_step_keys"),
            F.lit(None).cast("boolean").alias("critical"),
            "step_attempt",
            "unit_attempt",
            "file_date",
        )
        write_partition(summary, self.runs_path)

    def import_history(self, history: DataFrame) -> None:
        """Seed the cumulative case history with cases of dates that it doesn't hold yet."""
        held = self.history().select("file_date").distinct()
        fresh = history.select(*STEP_CASE_SCHEMA.fieldNames()).join(held, "file_date", "left_anti")
        if not fresh.isEmpty():
            write_partition(fresh, self.history_path)

    def history_dates(self) -> list[dt.date]:
        """Dates whose part of the cumulative history is complete, in order (one row a run)."""
        runs = read_or_empty(self.spark, self.history_runs_path, HISTORY_RUN_SCHEMA)
        return sorted(row["file_date"] for row in runs.filter("n_new_cases is not null").select("file_date").collect())

    def _record_history(self, n_new_cases: int | None, day: dt.date) -> None:
        write_partition(self.spark.createDataFrame([(n_new_cases, day)], HISTORY_RUN_SCHEMA), self.history_runs_path)

    def write_history(self, cases: DataFrame, run_date) -> None:
        """Replace the date's part of the cumulative history, then record it as complete.

        Other dates' files stay as they are. Nothing is written for a date that
        neither has new cases nor had any.
        """
        day = as_date(run_date)
        if day in self.history_dates():
            self._record_history(None, day)  # incomplete until the new part is there
        held = self.history().filter(F.col("file_date") == F.lit(day))
        if not cases.isEmpty() or not held.isEmpty():
            cases.select(*STEP_FINDING_NAMES).write.mode("overwrite").parquet(f"{self.history_path}/file_date={day}")
        self._record_history(cases.count(), day)

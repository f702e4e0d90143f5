"""Typed reading and validation of the eight extracts.

Extracts are bound by column name, never by position. Each column is cast to
its declared type; a null in an integer key or unparsable date text fails the
job. Validation is expressed inside the projection (``raise_error``), so it
costs no extra pass over the data and runs wherever the rows are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from repairlens.functions.identifiers import to_rma_number
from repairlens.functions.times import parse_date_text, parse_timestamp_text
from repairlens.sources.schemas import EXTRACTS, TableContract


class MissingColumnsError(ValueError):
    """Raised when an extract lacks a required column."""


def required_columns_missing(tables: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """One row per (table_name, column_name) required by a contract but absent.

    Names match exactly (case counts); extra columns are not reported. Only
    the schemas are inspected, so this reads no data.
    """
    rows = []
    for name, contract in EXTRACTS.items():
        if name not in tables:
            continue
        present = set(tables[name].columns)
        rows.extend((name, c) for c in contract.column_names if c not in present)
    schema = StructType([StructField("table_name", StringType(), True), StructField("column_name", StringType(), True)])
    return spark.createDataFrame(rows, schema)


def assert_required_columns(tables: dict[str, DataFrame]) -> None:
    """Fail before any check runs when an extract lacks a required column."""
    missing = []
    for name, df in tables.items():
        contract = EXTRACTS.get(name)
        if contract is None:
            continue
        present = set(df.columns)
        missing.extend(f"{name}.{c}" for c in contract.column_names if c not in present)
    if missing:
        raise MissingColumnsError("required columns missing: " + ", ".join(missing))


def _typed(col: Column, source: DataType, target: DataType, timestamp_formats: tuple[str, ...] = ()) -> Column:
    if isinstance(target, LongType):
        if isinstance(source, LongType):
            return col
        if isinstance(source, IntegralType):
            return col.cast("long")
        return to_rma_number(col)
    if isinstance(target, TimestampNTZType):
        return parse_timestamp_text(col, source, timestamp_formats)
    if isinstance(target, DateType):
        return parse_date_text(col, source)
    if isinstance(source, StringType):
        return col
    return col.cast(target)


def _not_null(col: Column, table: str, name: str) -> Column:
    return F.when(col.isNull(), F.raise_error(F.lit(f"null in key column {table}.{name}"))).otherwise(col)


def typed_extract(
    df: DataFrame, contract: TableContract, validate: bool = True, timestamp_formats: tuple[str, ...] = ()
) -> DataFrame:
    """The contract's columns of ``df``, by name, cast to their declared types.

    ``timestamp_formats`` are the patterns of timestamps that arrive as text,
    such as ``dd/MM/yyyy HH:mm:ss``; without any, they are ISO text. Text that
    fits none fails the job.

    With ``validate``, a null in one of the contract's integer keys fails the
    job when the rows are read.
    """
    assert_required_columns({contract.name: df})
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, target in contract.columns:
        col = _typed(F.col(name), source_types[name], target, timestamp_formats)
        if validate and name in contract.required_non_null:
            col = _not_null(col, contract.name, name)
        cols.append(col.alias(name))
    return df.select(*cols)


def extract_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of an extract under ``root``: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


class Extracts:
    """The eight extracts of one delivery, typed by their contracts.

    Built from ready DataFrames (``Extracts(process_steps=df, ...)``) or from a
    loader that reads an extract the first time it is used, so a job opens
    only the tables it needs.
    """

    NAMES = tuple(EXTRACTS)

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown extracts: {sorted(unknown)}")
        self._loader = loader
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(f"extract {name} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.NAMES}

    process_steps = property(lambda self: self.table("process_steps"))
    current_operation = property(lambda self: self.table("current_operation"))
    operations_mapping = property(lambda self: self.table("operations_mapping"))
    parameter_readings = property(lambda self: self.table("parameter_readings"))
    rma_dim = property(lambda self: self.table("rma_dim"))
    serialship = property(lambda self: self.table("serialship"))
    rma_operations = property(lambda self: self.table("rma_operations"))
    repair_status = property(lambda self: self.table("repair_status"))


def read_raw_extract(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **csv_options) -> DataFrame:
    """One extract as delivered under ``root``, columns untyped."""
    if fmt == "parquet":
        return spark.read.parquet(extract_path(root, name, fmt))
    if fmt == "csv":
        from repairlens.sources.csv_io import read_csv_text

        return read_csv_text(spark, extract_path(root, name, fmt), **csv_options)
    raise ValueError(f"unsupported extract format: {fmt}")


def load_extracts(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    validate: bool = True,
    timestamp_formats: tuple[str, ...] = (),
    **csv_options,
) -> Extracts:
    """The eight extracts under ``root``, each read and typed when first used.

    A missing required column fails as soon as its extract is used;
    ``Extracts.as_dict()`` touches all eight. ``timestamp_formats`` are the
    patterns of timestamps delivered as text (ISO text when empty);
    ``csv_options`` (``na_tokens``, ``multi_line``) apply to CSV deliveries.
    """

    def load(name: str) -> DataFrame:
        raw = read_raw_extract(spark, root, name, fmt, **csv_options)
        return typed_extract(raw, EXTRACTS[name], validate, timestamp_formats)

    return Extracts(loader=load)


def ingest_extracts(
    spark: SparkSession, source_root: str, target_root: str, fmt: str = "parquet", **reading
) -> DataFrame:
    """Read the eight extracts, validate them and store them as typed Parquet.

    Every row is kept (no de-duplication). ``reading`` are further settings of
    ``load_extracts``. A missing required column, a null
    integer key or unparsable date text fails the job. Returns one row per
    extract with the number of rows stored, counted from the stored tables
    (Parquet row counts come from file footers).
    """
    extracts = load_extracts(spark, source_root, fmt, validate=True, **reading)
    counts = []
    for name, df in extracts.as_dict().items():
        path = extract_path(target_root, name, "parquet")
        df.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        )
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result

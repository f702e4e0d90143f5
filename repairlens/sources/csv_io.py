"""CSV scans and CSV reports.

Extracts may arrive as CSV with a header; reports are written as CSV with a
header. Both directions are set up so that a report read back gives the same
rows: quotes are doubled inside quoted fields, spaces are never trimmed, line
breaks inside quoted fields are kept, and null (an empty field) stays distinct
from empty text (a quoted empty field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from repairlens.sources.extracts import typed_extract
from repairlens.sources.schemas import TableContract

# Text that reads as null in extracts, as the upstream export tools write it.
DEFAULT_NA_TOKENS = ("NA", "N/A", "NULL", "nan")

# Text that the source systems' own exports write for a missing value. Empty fields, quoted or not, are missing too.
EXPORT_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Stand-in for a quoted empty field while reading; mapped back to '' after.
_EMPTY_SENTINEL = "\u0000"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}

# Report formats: naive timestamps keep their microseconds, dates are ISO.
REPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
REPORT_DATE_FORMAT = "yyyy-MM-dd"


def csv_read_options(multi_line: bool = True) -> dict:
    """Reader options shared by batch and streaming CSV scans."""
    return {
        **_COMMON,
        "multiLine": multi_line,
        "inferSchema": False,
        "nullValue": "",
        "emptyValue": _EMPTY_SENTINEL,
    }


def clean_csv_text(raw: DataFrame, na_tokens: tuple[str, ...] = DEFAULT_NA_TOKENS) -> DataFrame:
    """Text columns of a raw CSV scan with quoted empty fields as '' and NA tokens as null.

    An empty token makes quoted empty fields null as well.
    """
    tokens = [t or _EMPTY_SENTINEL for t in na_tokens]
    cols = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c.isin(tokens), F.lit(None)).when(c == _EMPTY_SENTINEL, F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_csv_text(
    spark: SparkSession,
    path: str,
    na_tokens: tuple[str, ...] = DEFAULT_NA_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """All columns of a CSV file (or folder of part files) as text, by header name.

    An empty field is null, a quoted empty field is empty text unless
    ``na_tokens`` holds '', and text equal to one of ``na_tokens`` is null. ``multi_line`` keeps line breaks inside
    quoted fields intact; it stops Spark from splitting one file across tasks,
    so large deliveries should arrive as many files.
    """
    raw = spark.read.options(**csv_read_options(multi_line)).option("mode", "FAILFAST").csv(path)
    return clean_csv_text(raw, na_tokens)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    contract: TableContract,
    na_tokens: tuple[str, ...] = DEFAULT_NA_TOKENS,
    multi_line: bool = True,
    validate: bool = True,
) -> DataFrame:
    """A CSV extract's contract columns, bound by header name and typed."""
    return typed_extract(read_csv_text(spark, path, na_tokens, multi_line), contract, validate)


def contract_for(name: str, schema: StructType) -> TableContract:
    """A contract that takes every column of ``schema`` as declared."""
    return TableContract(name, tuple((f.name, f.dataType) for f in schema.fields))


def write_csv_report(df: DataFrame, path: str, partition_by: list[str] | None = None, compress: bool = False) -> None:
    """Write ``df`` as CSV with a header under ``path``, replacing what was there.

    Each task writes its own part file, so nothing is funnelled through one
    task. An empty table still gets a header. With ``partition_by``, one
    sub-folder per value is written and values without rows make none. With
    ``compress``, the part files are gzip files (``.csv.gz``), for reports that
    are large; every reader here takes them like plain ones.
    """
    writer = (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", REPORT_TIMESTAMP_FORMAT)
        .option("dateFormat", REPORT_DATE_FORMAT)
    )
    if compress:
        writer = writer.option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)

"""Identifier cleaning and time parsing on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repairlens.functions.identifiers import (
    extract_rma_number,
    extract_rma_text,
    normalize_serial,
    split_workorder,
    to_rma_number,
)
from repairlens.functions.times import combine_date_time, parse_date_text, parse_timestamp_text

WORKORDERS = [
    ("RMA3000000001-1001", "3000000001", 3000000001, True),
    ("xRMA007-1001-B", "007", 7, True),
    ("RMA12T3-1001", "12", 12, False),
    ("RMA12", "12", 12, False),
    ("RMA12-1001.0", "12", 12, False),
    ("RMA3000010000RMA", None, None, False),
    ("RMAx-RMA5-1001", None, None, False),
    ("RMA 12-1001", None, None, False),
    ("RMA-1001", None, None, False),
    ("rma12-1001", None, None, False),
    ("RMA１２-1001", None, None, True),
    ("RMA99999999999999999999-1001", "99999999999999999999", None, True),
    (None, None, None, False),
]


def test_rma_number_from_workorder(spark):
    df = spark.createDataFrame([(w,) for w, *_ in WORKORDERS], "workorder string")
    rows = df.select(extract_rma_text("workorder"), extract_rma_number("workorder")).collect()
    assert [(r[0], r[1]) for r in rows] == [(t, n) for _, t, n, _ in WORKORDERS]


def test_workorder_format_pieces(spark):
    df = spark.createDataFrame([(w,) for w, *_ in WORKORDERS], "workorder string")
    p = split_workorder("workorder")
    rows = df.select(p["wo_extract"], p["wo_rma_number"], p["wo_serial_number"], p["wo_numeric"]).collect()
    passes = [bool(r[3]) and r[2] == "1001" for r in rows]
    assert passes == [ok for *_, ok in WORKORDERS]
    assert rows[2][0] == ["12T3", "1001"] and rows[3][2] is None and rows[8][0] == ["", "1001"]
    assert rows[-1][3] is None and rows[8][3] is False


def test_normalize_serial(spark):
    values = ["1001.0", "0042", "A.B.C", ".5", None, "1001 "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(normalize_serial("s")).collect()] == ["1001", "0042", "A", "", None, "1001 "]


def test_to_rma_number(spark):
    df = spark.createDataFrame([("12",), ("12.0",), (None,)], "v string")
    assert [r[0] for r in df.select(to_rma_number("v")).collect()] == [12, 12, None]
    for bad in ("12.5", "abc"):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "v string").select(to_rma_number("v")).collect()


def test_combine_date_time(spark):
    df = spark.createDataFrame(
        [("2023-08-01", "25:00:00"), ("2023-08-01", None), (None, "01:00:00"), ("2023-08-01", "09:30:15")],
        "d string, t string",
    )
    rows = df.select(combine_date_time(parse_date_text("d"), "t")).collect()
    assert [r[0] for r in rows] == [
        dt.datetime(2023, 8, 2, 1, 0),
        dt.datetime(2023, 8, 1),
        None,
        dt.datetime(2023, 8, 1, 9, 30, 15),
    ]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("2023-08-01", "9h")], "d string, t string").select(
            combine_date_time(parse_date_text("d"), "t")
        ).collect()


def test_unparsable_dates_and_timestamps_fail(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("2023-13-45",)], "d string").select(parse_date_text("d")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("yesterday",)], "d string").select(parse_timestamp_text("d")).collect()
    ok = spark.createDataFrame([("2023-08-01 10:00:00",), (None,)], "d string").select(parse_timestamp_text("d"))
    assert [r[0] for r in ok.collect()] == [dt.datetime(2023, 8, 1, 10), None]
    assert ok.schema.fields[0].dataType.typeName() == "timestamp_ntz"
    fmt = spark.createDataFrame([("01/08/2023 10:00",)], "d string").select(
        parse_timestamp_text("d", formats=("dd/MM/yyyy HH:mm",))
    )
    assert fmt.collect()[0][0] == dt.datetime(2023, 8, 1, 10)


def test_text_columns_are_not_trimmed_or_folded(spark):
    df = spark.createDataFrame([("RMA12-1001 ",)], "workorder string")
    p = split_workorder(F.col("workorder"))
    assert df.select(p["wo_serial_number"]).collect()[0][0] == "1001 "

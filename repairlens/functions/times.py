"""Parsing of dates, times and timestamps from extract text.

All times are naive (no zone); they are typed ``TIMESTAMP_NTZ`` and parsed
without the session time zone, so no daylight-saving gap can shift them.
Unparsable non-null text fails the job instead of silently becoming null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from repairlens.functions.util import as_column

# Date text format of the portal logs.
DATE_FORMAT = "yyyy-MM-dd"
# Time-of-day text of the repair log: hours (may exceed 23), minutes, seconds.
DURATION_PATTERN = r"\A([0-9]+):([0-5][0-9]):([0-5][0-9](?:\.[0-9]+)?)\z"


def _fail(message: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(text.cast("string"), F.lit("null"))))


def _parsed_as(text: Column, fmt: str) -> Column:
    """``text`` read by one pattern; null when it doesn't fit.

    The text is read as a time in UTC and counted from 1970, so the session's
    time zone and its daylight saving play no part.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))
    seconds = (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_timestamp_text(value, data_type=None, formats: tuple[str, ...] = ()) -> Column:
    """Naive timestamp from a column of text, date or timestamp values.

    Text is parsed with the patterns in ``formats``, in their order, or as ISO
    ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]`` when none are given. Non-null text that
    matches none of them fails the job. ``data_type`` is the column's current type when known; typed
    columns are cast without parsing.
    """
    col = as_column(value)
    if isinstance(data_type, TimestampNTZType):
        return col
    if isinstance(data_type, (DateType, TimestampType)):
        return col.cast("timestamp_ntz")
    text = col.cast("string") if data_type is not None and not isinstance(data_type, StringType) else col
    parsed = F.coalesce(*(_parsed_as(text, fmt) for fmt in formats)) if formats else text.try_cast("timestamp_ntz")
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(_fail("unparsable timestamp: ", text).cast("timestamp_ntz"))


def parse_date_text(value, data_type=None, fmt: str = DATE_FORMAT) -> Column:
    """Date from ``yyyy-MM-dd`` text (or a typed date/timestamp column).

    Null stays null; non-null text that does not parse fails the job.
    """
    col = as_column(value)
    if isinstance(data_type, DateType):
        return col
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.to_date(col)
    text = col.cast("string") if data_type is not None and not isinstance(data_type, StringType) else col
    parsed = F.try_to_date(text, fmt)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        _fail("unparsable date: ", text).cast("date")
    )


def combine_date_time(date_col, time_col) -> Column:
    """Midnight of ``date_col`` plus the ``H:MM:SS`` duration in ``time_col``.

    Hours may exceed 23 and roll into later days; a null time adds nothing; a
    null date gives null. Non-null time text of another shape fails the job.
    """
    day = as_column(date_col).cast("timestamp_ntz")
    text = as_column(time_col).cast("string")
    ok = text.rlike(DURATION_PATTERN)
    hours = F.regexp_extract(text, DURATION_PATTERN, 1).cast("int")
    minutes = F.regexp_extract(text, DURATION_PATTERN, 2).cast("int")
    seconds = F.regexp_extract(text, DURATION_PATTERN, 3).cast("decimal(18,6)")
    offset = F.make_dt_interval(F.lit(0), hours, minutes, seconds)
    return (
        F.when(day.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(text.isNull(), day)
        .when(ok, day + offset)
        .otherwise(_fail("unparsable time of day: ", text).cast("timestamp_ntz"))
    )


def as_date(value) -> dt.date:
    """A run date given as ``date``, ``datetime`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def run_date_folder(run_date) -> str:
    """Folder name of a run: its date as ``yyyyMMdd``."""
    return as_date(run_date).strftime("%Y%m%d")

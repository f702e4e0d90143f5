"""Cleaning of serial numbers and RMA numbers.

The shop floor and the returns portal share no id. Their link is the cleaned
serial number plus the RMA number, which the shop floor only carries inside
the free-text work order, expected as ``RMA<digits>-<serial>``. Every function
here returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation.

Matching is exact throughout: no trimming and no case folding, except where a
rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repairlens.functions.util import as_column

# Marker that opens the RMA part of a work order (case-sensitive).
RMA_MARKER = "RMA"


def normalize_serial(serial) -> Column:
    """Serial number cut before its first '.'; the whole text if there is none.

    Extracts deliver serials with a float artefact such as ``1001.0``. Null
    stays null; leading zeros, case and spaces are kept. ``substring_index``
    is used rather than ``split`` because '.' would be a regex there.
    """
    return F.substring_index(as_column(serial).cast("string"), ".", 1)


def text_after_rma(workorder) -> Column:
    """Text after the first 'RMA' of the work order; null when there is none."""
    wo = as_column(workorder)
    pos = F.instr(wo, RMA_MARKER)
    return F.when(pos > 0, F.substring(wo, pos + F.lit(len(RMA_MARKER)), F.lit(1 << 30)))


def extract_rma_text(workorder) -> Column:
    """RMA digits of a work order as text, or null when they are not clean.

    Takes the text after the first 'RMA', cuts it before its first '-', then
    before its first 'T'. The result is null when empty or when any character
    is not an ASCII digit, so spaces, letters and full-width digits all give
    null. The shortcut ``RMA(\\d+)`` would accept ``RMA12x-..`` and is wrong.
    """
    cut = F.substring_index(F.substring_index(text_after_rma(workorder), "-", 1), "T", 1)
    return F.when(cut.rlike(r"\A[0-9]+\z"), cut)


def to_rma_number(value) -> Column:
    """Nullable 64-bit RMA number from text or a number.

    Accepts integral text such as ``12`` or ``12.0``; null stays null. Text
    beyond the 64-bit range gives null so one bad work order cannot stop a run.
    Any other non-null text fails the job. Numbers may come as floating point,
    which prints large values with an exponent.
    """
    col = as_column(value)
    # Text that reads as a number with an exponent is written out in full first.
    plain = col.cast("string")
    written = F.when(plain.rlike(r"\A-?[0-9.]+E[0-9]+\z"), plain.try_cast("decimal(38,6)").cast("string"))
    text = F.coalesce(written, plain)
    integral = F.regexp_extract(text, r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z", 1)
    parsed = integral.try_cast("long")
    ok = text.rlike(r"\A\s*[+-]?[0-9]+(?:\.0*)?\s*\z")
    return (
        F.when(col.isNull(), F.lit(None).cast("long"))
        .when(ok, parsed)
        .otherwise(F.raise_error(F.concat(F.lit("not an integral RMA number: "), text)).cast("long"))
    )


def extract_rma_number(workorder) -> Column:
    """RMA number parsed from a work order, as a nullable 64-bit integer."""
    return extract_rma_text(workorder).try_cast("long")


def split_workorder(workorder) -> dict[str, Column]:
    """Pieces of a work order for the format check.

    ``wo_extract`` is the text after the first 'RMA' split at every '-' (empty
    pieces kept, no cut at 'T'); ``wo_rma_number`` and ``wo_serial_number`` are
    items 0 and 1 (null when missing); ``wo_numeric`` tells whether item 0 is a
    non-empty run of Unicode number characters (general category N), null when
    item 0 is null.
    """
    parts = F.split(text_after_rma(workorder), "-", -1)
    rma_part = F.get(parts, 0)
    return {
        "wo_extract": parts,
        "wo_rma_number": rma_part,
        "wo_serial_number": F.get(parts, 1),
        "wo_numeric": F.when(rma_part.isNotNull(), rma_part.rlike(r"\A\p{N}+\z")),
    }

"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A column name or a ``Column`` as a ``Column``."""
    return value if isinstance(value, Column) else F.col(value)

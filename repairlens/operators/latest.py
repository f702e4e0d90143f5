"""Latest row per key.

The status logs are ranked per key by date, then id, with a null date or id
ranking above every value (an undated entry counts as the newest). Rather than
a window over each key, which sends all rows of a key to one task, the latest
row is picked with ``max`` over a struct whose leading fields encode that
order. ``max`` aggregates partially before the shuffle, so a key holding a
large share of the log costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank_fields(order: list[str]) -> list[Column]:
    fields = []
    for i, name in enumerate(order):
        c = F.col(name)
        # A null ranks highest: the flag sorts true above false, so a null
        # value is only ever compared with another null.
        fields.append(c.isNull().alias(f"__null{i}"))
        fields.append(c.alias(f"__value{i}"))
    return fields


def latest_per_key(log: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per distinct ``keys`` holding ``values`` of its latest log row.

    ``order`` lists the ranking columns, most significant first; each ranks
    descending with null above every value. Remaining ties pick one of the
    tied rows.
    """
    ranked = F.struct(*_rank_fields(order), *[F.col(v).alias(v) for v in values])
    picked = log.groupBy(*keys).agg(F.max(ranked).alias("__latest"))
    return picked.select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])

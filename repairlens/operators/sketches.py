"""Approximate aggregates for cheap summaries at scale.

All of them are mergeable sketches that Spark aggregates partially on each
task before the shuffle, so a summary over billions of rows moves only
sketch-sized state between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_by: list[str], columns: list[str], alias: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``columns`` combinations per group (HyperLogLog++).

    The combination is taken as a struct, so null parts form their own values.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    value = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*group_by).agg(F.approx_count_distinct(value, rsd).cast("double").alias(alias))


def approx_quantiles(
    df: DataFrame,
    group_by: list[str],
    value: Column,
    quantiles: tuple[float, ...],
    names: list[str],
    accuracy: int = 10000,
    count_alias: str | None = None,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group.

    The rank of each returned value lies within ``1/accuracy`` of the group
    size of the requested rank.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy).alias("__q")
    aggs = [q]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    out = df.groupBy(*group_by).agg(*aggs)
    cols = [*group_by]
    if count_alias:
        cols.append(count_alias)
    cols += [F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    return out.select(*cols)


def approx_heavy_hitters(df: DataFrame, column: str, k: int, alias_item: str, alias_count: str, max_items_tracked: int = 8192) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with estimated counts.

    Uses a frequent-items sketch (``approx_top_k``); each count is within about
    ``3.5 / max_items_tracked`` of the row total of its true value.
    """
    top = df.filter(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_items_tracked)})").alias("__top")
    )
    return top.select(F.explode("__top").alias("__t")).select(
        F.col("__t.item").alias(alias_item), F.col("__t.count").cast("long").alias(alias_count)
    )

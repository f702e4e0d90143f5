"""Contiguous shards of equal size from global prefix sums.

Rows are range-partitioned by their order. Each partition's total, summed over
the partitions before it, tells where its rows start among all bytes; running
sums inside the partition give every row's place. Cuts at equal steps of the
total then make shards that differ by about one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_shards(rows: DataFrame, order_by: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Rows follow ``order_by`` (nulls first; ties keep any order), and shards are
    runs of that order. A row belongs to the shard in which its middle byte
    falls. ``size`` must be a positive number. Columns named shard or slot are
    replaced; those starting with two underscores are used inside. Pass only
    the columns needed, as all are shuffled.
    """
    order = [*order_by, "__tie"]
    # Rows with equal keys may fill several partitions, as the row's own number is part of the order.
    placed = (
        rows.drop("shard", "slot")
        .withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint()
    )
    totals = placed.groupBy("__part").agg(F.sum(size).alias("__sum"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = totals.select(
        "__part",
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__bytes"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__rows"),
        F.sum("__sum").over(Window.partitionBy()).alias("__total"),
    )
    inside = Window.partitionBy("__part").orderBy(*order)
    middle = (F.col("__bytes") + F.col("__running")) * 2 - F.col(size)
    numbered = (
        placed.withColumn("__running", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__row", F.row_number().over(inside))
        .join(starts, "__part")
        .withColumn("shard", F.least(F.floor(middle * shards / (F.col("__total") * 2)), F.lit(shards - 1)).cast("int"))
        .withColumn("__row", F.col("__row") + F.col("__rows"))
    )
    firsts = numbered.groupBy("shard").agg(F.min("__row").alias("__first"))
    out = numbered.join(firsts, "shard").withColumn("slot", F.col("__row") - F.col("__first"))
    return out.select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")

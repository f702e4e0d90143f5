"""Null-safe key joins.

Keys built from dirty extracts are often null (a work order without a clean
RMA number, a unit without a serial row), and the audit treats null as equal
to null when it compares units or whole findings. Each key is therefore
normalised into two never-null columns -- the value with nulls replaced by a
typed default, and a null flag -- and the join is a plain equi-join on those
columns. Doing this explicitly (rather than with ``<=>``) lets the lookup
side's de-duplication and the join share one hash partitioning, so the
lookup side is shuffled once. Only the lookup side holds them as columns; the
probe side works them out in the join condition, so its rows are shuffled as
they are, without a second copy of the key.

The lookup side of a semi or anti join is reduced to its distinct keys first:
the partial aggregation runs before the shuffle and shrinks it whenever the
lookup side repeats keys (many readings per step, many steps per unit).
Skewed keys on the probe side are left to adaptive execution, which splits
oversized partitions of the left side of semi, anti and left outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def _default(dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    if isinstance(dtype, DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    raise TypeError(f"no null-safe key form for {dtype.simpleString()}")


def _null_safe_parts(df: DataFrame, columns: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [part for c in columns for part in (F.coalesce(F.col(c), _default(types[c])), F.col(c).isNull())]


def null_safe_key(df: DataFrame, columns: list[str], prefix: str) -> list[Column]:
    """Never-null key columns standing for ``columns`` with null equal to null."""
    return [part.alias(name) for part, name in zip(_null_safe_parts(df, columns), _key_names(prefix, len(columns)))]


def null_safe_match(df: DataFrame, columns: list[str], prefix: str) -> list[Column]:
    """Join condition of ``df``'s ``columns`` with another frame's ``null_safe_key`` columns of ``prefix``."""
    return [key == F.col(name) for key, name in zip(_null_safe_parts(df, columns), _key_names(prefix, len(columns)))]


def _key_names(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i}{s}" for i in range(n) for s in ("v", "n")]


def _plain_keys(keys: list[str]) -> tuple[list[Column], list[str]]:
    aliases = [f"__key{i}" for i in range(len(keys))]
    return [F.col(k).alias(a) for k, a in zip(keys, aliases)], aliases


def _lookup(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None, null_safe: bool, how: str) -> DataFrame:
    rkeys = right_keys or keys
    if not null_safe:
        cols, aliases = _plain_keys(rkeys)
        side = right.select(*cols).distinct()
        cond = [F.col(k) == F.col(a) for k, a in zip(keys, aliases)]
        return left.join(side, cond, how)
    side = right.select(*null_safe_key(right, rkeys, "__r")).distinct()
    return left.join(side, null_safe_match(left, keys, "__r"), how)


def semi_join(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Rows of ``left`` whose key matches some row of ``right`` (each left row once)."""
    return _lookup(left, right, keys, right_keys, null_safe, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``, repeats kept."""
    return _lookup(left, right, keys, right_keys, null_safe, "left_anti")


def bag_difference(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``left`` equal on all ``columns`` (null equal to null) to no row of ``right``.

    Every copy of a known row is removed and every copy of a new row is kept,
    which is neither ``exceptAll`` (subtracts counts) nor ``subtract``
    (de-duplicates).
    """
    cols = columns or left.columns
    return anti_join(left, right, cols)


def stored_difference(left: DataFrame, right: DataFrame, columns: list[str] | None = None, bits: int = 25) -> DataFrame:
    """``bag_difference`` for a ``left`` that is cheap to read twice, such as a stored table.

    Each row of ``right`` sets one of ``2**bits`` flags, chosen by its hash. The
    flags are sent to every task, 64 to a number, so their size is bounded
    however long ``right`` is. A row of ``left`` whose flag isn't set has no
    equal and is kept where it was read; only the others are shuffled and
    compared in full.
    """
    cols = columns or left.columns

    def word_and_flag() -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(*cols), F.lit(1 << bits))
        return F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")

    word, flag = word_and_flag()
    one = F.call_function("shiftleft", F.lit(1).cast("long"), flag)
    words = right.select(word.alias("__word"), one.alias("__one")).groupBy("__word").agg(F.bit_or("__one").alias("__flags"))
    marked = left.join(F.broadcast(words), word == F.col("__word"), "left")
    is_set = F.coalesce(F.getbit("__flags", flag) == 1, F.lit(False))
    alone, rest = (marked.filter(c).select(*left.columns) for c in (~is_set, is_set))
    return alone.unionByName(bag_difference(rest, right, cols))


def left_join_by(left: DataFrame, right: DataFrame, keys: list[str], values: list[str], null_safe: bool = True) -> DataFrame:
    """``left`` with ``values`` of the matching ``right`` rows attached.

    A left row with no match stays once with null values; one with several
    matches is repeated once per match.
    """
    if not null_safe:
        cols, aliases = _plain_keys(keys)
        side = right.select(*cols, *values)
        cond = [F.col(k) == F.col(a) for k, a in zip(keys, aliases)]
        return left.join(side, cond, "left").drop(*aliases)
    side = right.select(*null_safe_key(right, keys, "__r"), *values)
    return left.join(side, null_safe_match(left, keys, "__r"), "left").drop(*_key_names("__r", len(keys)))


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], parts: int = 8) -> DataFrame:
    """Inner join on plain equality for a ``left`` in which one key can hold a large share of the rows.

    The rows of a key are dealt over ``parts`` groups by their values, and each
    row of ``right``, the far smaller side, is repeated for every group. So the
    memory of one task doesn't follow the largest key.
    """
    group = F.pmod(F.xxhash64(*left.columns), F.lit(parts)).cast("int")
    lookup = right.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__group"))
    return left.withColumn("__group", group).join(lookup, [*keys, "__group"]).drop("__group")

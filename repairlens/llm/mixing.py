"""Mix sources to target weights by dependent rounding of copy counts.

Every document of a source should be copied target / source size times. The
whole part is certain; the fractions are rounded by the pivotal method. A
document's mass is its fraction times its words. Two documents meet, and mass
passes between them until one of them is copied or left out for good; the other
goes on to its next meeting. Which way it passes is random, with the chances that
keep each document's expected mass: it may gain g or lose l, so it gains with the
chance l / (g + l). The words of a source stay the same all along.

The meetings form a reduction tree. Documents of about equal size meet first, in
groups of a few hundred; each group leaves at most one undecided document, and
these meet in the next level, largest first, so that what is left at last is
small. At the end, a document larger than all its source has still to take can't
be copied any more and gives way. A source of any size is thus spread over many tasks. All is done with
DataFrame functions; randomness comes from hashes, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 1 << 16  # a word's mass; masses are whole numbers, so sums are exact
_LUCK = 1 << 20
GROUP = 256
_SIZE_STEPS = 8  # classes of document size per doubling


def target_sizes(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    The targets share the sum of all source sizes by weight. None exceeds
    ``most`` times its source's size; the excess is shared again by weight
    among the others, until none is above.
    """
    cap = F.col("source_size") * float(most)
    level = 0.0
    while True:
        full = F.col("weight") * level >= cap
        got = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full & (F.lit(level) > 0), cap).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full & (F.lit(level) > 0), 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not got.total or not got.weight:
            break
        new = (got.total - got.fixed) / got.weight
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


_OPEN = f"mass > 0 and mass < size * {WORD}"


def _meet(units: DataFrame, keys: list[str], level: int, last: bool = False) -> DataFrame:
    """One level: of each group's rows, all but at most one come back with no mass or all of it."""
    id_type = units.schema["id"].dataType.simpleString()
    row = f"struct<size:bigint,id:{id_type},mass:bigint,luck:double>"
    # ``rest`` is the mass of the undecided documents, which only matters at the end.
    rest = "aggregate(rows, 0L, (sum, r) -> sum + r.mass)" if last else f"{1 << 62}L"
    start = F.expr(f"named_struct('held', cast(null as {row}), 'out', cast(array() as array<{row}>), 'rest', {rest})")

    def with_mass(u: Column, mass: Column) -> Column:
        return F.struct(u["size"].alias("size"), u["id"].alias("id"), mass.alias("mass"), u["luck"].alias("luck"))

    def step(state: Column, x: Column) -> Column:
        a = state["held"]
        gains = F.least(a["size"] * WORD - a["mass"], x["mass"])
        loses = F.least(a["mass"], x["size"] * WORD - x["mass"])
        up = F.when(a["size"] * WORD > state["rest"], False).when(x["size"] * WORD > state["rest"], True)
        moved = F.when(up.otherwise(x["luck"] * (gains + loses) < loses), gains).otherwise(-loses)
        one, other = with_mass(a, a["mass"] + moved), with_mass(x, x["mass"] - moved)
        one_done = (one["mass"] == 0) | (one["mass"] == a["size"] * WORD)
        done = F.when(one_done, one).otherwise(other)
        out = F.concat(state["out"], F.array(done))
        held = F.when(one_done, other).otherwise(one)
        met = F.struct(held.alias("held"), out.alias("out"), (state["rest"] - done["mass"]).alias("rest"))
        return F.when(a.isNull(), F.struct(x.alias("held"), state["out"].alias("out"), state["rest"].alias("rest"))).otherwise(met)

    luck = F.pmod(F.xxhash64("id", "size", F.lit(level)), F.lit(_LUCK)) / F.lit(float(_LUCK))
    grouped = units.withColumn("luck", luck).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("size", "id", "mass", "luck")), asc=False).alias("rows")
    )
    done = F.aggregate("rows", start, step)
    kept = [k for k in keys if k != "salt"]
    out = grouped.select(*kept, done.alias("done")).select(
        *kept, F.explode(F.concat("done.out", F.array("done.held"))).alias("u")
    )
    return out.select(*kept, "u.id", "u.size", "u.mass")


def copy_counts(documents: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``id``, ``source`` and ``size`` (long, null counts as 0),
    ``targets`` has ``source``, ``source_size`` and ``target``. Returns the
    distinct (``id``, ``source``, ``size``) with ``copies``, at most ``most``;
    rows that repeat all three are one unit and share its count. Null is a
    source like others. Documents of size 0 get the whole part only.
    """
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    units = (
        documents.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
        .groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
        .join(targets.select(F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("rate", rate)
        .select(
            "id", "source", F.col("size").alias("one_size"), (F.col("size") * F.col("rows")).alias("size"),
            F.floor("rate").cast("int").alias("whole"),
            F.floor((F.col("rate") % 1) * F.col("size") * F.col("rows") * WORD).alias("mass"),
        )
        .withColumn("kind", F.floor(F.log2(F.col("size") + 1) * _SIZE_STEPS).cast("int"))
        .checkpoint()
    )
    open_units = units.filter(_OPEN)
    crowds = open_units.groupBy("source", "kind").agg(F.count(F.lit(1)).alias("n"))
    largest = crowds.agg(F.max("n")).first()[0] or 1
    left = open_units.select("source", "kind", "id", "size", "mass")
    decided = []
    levels = max(1, math.ceil(math.log(largest, GROUP)))
    for level in range(levels):
        groups = F.ceil(F.col("n") / GROUP ** (level + 1))
        salted = left.join(
            crowds.select(F.col("source").alias("s"), F.col("kind").alias("k"), "n"),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("kind") == F.col("k")),
        ).withColumn("salt", F.pmod(F.xxhash64("id", "size", F.lit(level)), groups))
        met = _meet(salted, ["source", "kind", "salt"], level).checkpoint()
        decided.append(met.filter(f"not ({_OPEN})").drop("kind"))
        left = met.filter(_OPEN)
    # A source has a few undecided documents for each class of size now.
    last = _meet(left, ["source"], levels, last=True)
    decided.append(last.withColumn("mass", F.when(F.col("mass") * 2 >= F.col("size") * WORD, F.col("size") * WORD).otherwise(0)))
    taken = decided[0]
    for part in decided[1:]:
        taken = taken.unionByName(part)
    taken = taken.filter("mass > 0").select(
        F.col("id").alias("i"), F.col("source").alias("s"), F.col("size").alias("z"), F.lit(1).alias("more")
    )
    same = F.col("id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    return units.join(taken, same, "left").select(
        "id", "source", F.col("one_size").alias("size"), (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies")
    )

"""Connected components against a brute-force search, and sketches against exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from repairlens import jobs
from repairlens.operators.components import connected_components
from repairlens.operators.latest import latest_per_key


def brute_force_components(nodes, edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        stack, seen = [n], {n}
        while stack:
            for m in adj[stack.pop()]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        least = min(seen)
        for m in seen:
            comp[m] = least
    sizes = Counter(comp.values())
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_match_brute_force(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("hub", f"leaf{i}") for i in range(15)]
    loop = [("x", "y"), ("y", "z"), ("z", "x"), ("x", "x")]
    edges = chain + star + loop
    nodes = {n for e in edges for n in e} | {"alone"}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    result = {r["node"]: (r["component"], r["n_nodes"]) for r in got.collect()}
    assert result == brute_force_components(nodes, edges)


def test_latest_per_key_matches_a_sort(spark):
    rows = [(1, None, 5, "a"), (1, 3, None, "b"), (1, 3, 7, "c"), (2, 3, 1, "d"), (2, 3, None, "e"), (3, None, None, "f"), (3, None, 2, "g")]
    df = spark.createDataFrame(rows, "k long, d long, i long, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["d", "i"], ["v"]).collect()}
    assert got == {1: "a", 2: "e", 3: "f"}


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.01")


def test_approx_distinct_units_within_five_percent(spark, root):
    found = jobs.audit_findings(spark, root)
    exact = {r[0]: r[1] for r in found.groupBy("dh_failure").agg(F.countDistinct(F.struct("serial_number", "rma_number"))).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_units_per_rule(spark, root).collect()}
    assert set(exact) == set(approx)
    for label, n in exact.items():
        assert abs(approx[label] - n) <= 0.05 * n


def test_duration_quantiles_within_one_percent_of_rank(spark, root):
    process = jobs.tables(spark, root).process
    got = {r["OPN_Map"]: r for r in jobs.approx_step_duration_quantiles(spark, root).collect()}
    timed = process.filter(
        F.col("datetime_checkin").isNotNull() & F.col("datetime_checkout").isNotNull() & (F.col("datetime_checkout") >= F.col("datetime_checkin"))
    ).select("OPN_Map", (F.expr("timestampdiff(MICROSECOND, datetime_checkin, datetime_checkout)") / 3.6e9).alias("h"))
    groups = defaultdict(list)
    for r in timed.collect():
        groups[r["OPN_Map"]].append(r["h"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n_steps"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= got[key][col] <= hi


def test_top_serials_hold_the_heavy_hitters(spark, root):
    steps = spark.read.parquet(f"{root}/process_steps.parquet")
    serial = F.substring_index("serial_no", ".", 1)
    exact = Counter({r[0]: r[1] for r in steps.filter(F.col("serial_no").isNotNull()).groupBy(serial).count().collect()})
    n = sum(exact.values())
    got = {r["serial_number"]: r["approx_steps"] for r in jobs.approx_top_serials(spark, root).collect()}
    assert len(got) <= 10
    for s, c in got.items():
        assert abs(c - exact[s]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    for s, c in exact.items():
        if c > tenth + 0.002 * n:
            assert s in got


def test_sample_weighs_repeated_rows_by_their_copies(spark):
    from repairlens.plans.findings import fetch_sample

    hot = spark.range(1000).select(F.lit(-1).alias("v"))
    cold = spark.range(1000).select(F.col("id").alias("v"))
    rows = hot.unionByName(cold)
    shares = []
    for seed in range(5):
        got = Counter(r["v"] for r in fetch_sample(rows, 200, seed).collect())
        assert sum(got.values()) == 200
        assert all(c == 1 for v, c in got.items() if v != -1)
        shares.append(got[-1])
    assert 60 <= sum(shares) / len(shares) <= 140
    small = fetch_sample(spark.range(3).select(F.lit(1).alias("v")), 10, 1).collect()
    assert len(small) == 3


def test_hot_unit_key_is_split_across_tasks(spark):
    """A unit holding a third of all steps is read by several tasks in the unit join."""
    from repairlens.operators.joins import anti_join, left_join_by, semi_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.shuffle.partitions": "32",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = spark.range(300000)
        steps = ids.select(
            F.when(F.col("id") % 3 == 0, F.lit("99999")).otherwise(F.col("id").cast("string")).alias("serial_number"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id")).cast("long").alias("rma_number"),
            (F.col("id") * 7919 % 100003).alias("payload"),
        )
        units = ids.select(F.col("id").cast("string").alias("serial_number"), F.col("id").alias("rma_number"), F.lit(1).alias("flag"))
        for joined in (
            anti_join(steps, units, ["serial_number", "rma_number"]),
            semi_join(steps, units, ["serial_number", "rma_number"]),
            left_join_by(steps, units, ["serial_number", "rma_number"], ["flag"]),
        ):
            joined.collect()
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "skewed" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_stored_difference_is_the_bag_difference(spark):
    from repairlens.operators.joins import bag_difference, stored_difference

    schema = "a string, b long, c timestamp_ntz"
    left = spark.sql("select if(id % 7 = 0, null, string(id % 50)) a, if(id % 11 = 0, null, id % 9) b, timestamp_ntz'2025-01-01' c from range(600)")
    right = left.filter("b is null or a = '3'").union(spark.createDataFrame([("x", None, None)], schema))
    want = Counter(map(tuple, bag_difference(left, right).collect()))
    assert 0 < sum(want.values()) < 600
    # With 64 flags nearly every row shares one with a row of the other side.
    for bits in (6, 25):
        assert Counter(map(tuple, stored_difference(left, right, bits=bits).collect())) == want
    assert stored_difference(left, right.limit(0)).count() == 600


def test_rows_are_shuffled_without_a_copy_of_their_key(spark):
    from repairlens.operators.joins import anti_join, left_join_by, semi_join

    rows = spark.range(10).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), "id")
    for joined in (anti_join(rows, rows, ["k"]), semi_join(rows, rows, ["k"]), left_join_by(rows, rows.select("k", F.lit(1).alias("v")), ["k"], ["v"])):
        # Only the lookup side has key columns of its own: the value and whether it is null.
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(" AS __") == 2


def test_a_large_key_is_joined_by_several_tasks(spark):
    from repairlens.operators.joins import spread_join

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        left = spark.range(1000).select(F.when(F.col("id") < 900, "hot").when(F.col("id") < 990, "cold").alias("k"), "id")
        right = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 3)], "k string, v int")
        found = spread_join(left, right, ["k"])
        assert found.columns == ["k", "id", "v"]
        assert sorted((r.id, r.v) for r in found.collect()) == [(i, v) for i in range(900) for v in (1, 2)]
        assert found.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)

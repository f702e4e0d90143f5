"""Connected components of a large graph with DataFrame joins.

Uses the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which needs
O(log^2 n) rounds of joins and aggregations and never collects a component
or a neighbourhood in one place: every step is a min-aggregate (partially
aggregated before the shuffle) or an equi-join. Lineage is cut each round
with ``checkpoint()`` into the session's checkpoint folder, so a lost
executor recomputes at most one round.

Nodes are labels compared by code point; each node's component is the least
label connected to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    both = _undirected(edges)
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    larger = both.filter(F.col("dst") > F.col("src"))
    out = larger.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.filter(F.col("src") != F.col("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    both = _undirected(edges)
    smaller = both.filter(F.col("dst") < F.col("src"))
    least = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = smaller.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hub = least.select("src", F.col("m").alias("dst"))
    out = spokes.unionByName(hub)
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of distinct edges; unequal sets agree by a chance of about 2^-120."""
    one, other = F.xxhash64("src", "dst"), F.xxhash64("dst", F.lit(1), "src")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(one), F.bit_xor(other)).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node: the least node label connected to it.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``. Returns
    ``node``, ``component`` and ``n_nodes`` (the component's size). A node
    without edges is its own component.
    """
    current = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint(eager=True)
    before = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(nxt)
        changed = after != before
        before = after
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge points from a node to its component's least node.
    parent = current.groupBy("src").agg(F.min("dst").alias("component"))
    labelled = nodes.select("node").distinct().join(parent, nodes["node"] == parent["src"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("n_nodes"))
    return labelled.join(sizes, "component").select("node", "component", "n_nodes")

"""Exact nearest vectors by inner product, through a block matrix join.

Queries and candidates are dealt to tiles of a grid, so that each block of
queries meets each block of candidates once. Inside a tile, products of vectors
rounded to 8 bits bound every inner product from both sides: a candidate whose
upper bound is below a query's k-th largest lower bound is out. The others are
computed in double precision, and the tiles' lists are merged by heaps.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 8_192
CANDIDATE_BLOCK = 8_192
_STRIP = 256  # queries multiplied at once


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit numbers times a scale; the length of what rounding left out, and of the vector."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    rest = np.sqrt(((x - small * scale[:, None]) ** 2).sum(axis=1))
    return small, scale, rest, np.sqrt((x * x).sum(axis=1))


def _tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(candidates):
        q_ids, c_ids = queries["id"].to_numpy(), candidates["other"].to_numpy()
        x = np.stack(queries["vector"].to_list()).astype(np.float64)
        y = np.stack(candidates["coordinates"].to_list()).astype(np.float64)
        small_x, scale_x, rest_x, long_x = _rounded(x)
        small_y, scale_y, rest_y, long_y = _rounded(y)
        kind = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds sums of the products exactly
        turned = small_y.T.astype(kind)
        for a in range(0, len(x), _STRIP):
            strip = slice(a, a + _STRIP)
            near = (small_x[strip].astype(kind) @ turned) * scale_x[strip, None] * scale_y
            slack = (np.outer(long_x[strip], rest_y) + np.outer(rest_x[strip], long_y)) * (1 + 1e-6)
            slack += np.outer(rest_x[strip], rest_y) + 1e-12 * np.outer(long_x[strip], long_y)
            own = q_ids[strip, None] == c_ids
            low = np.where(own, -np.inf, near - slack)
            bar = np.partition(low, -k, axis=1)[:, -k] if len(y) > k else np.full(len(low), -np.inf)
            passed = (near + slack >= bar[:, None]) & ~own
            for i, row in enumerate(passed, a):
                at = np.flatnonzero(row)
                score = (y[at] * x[i]).sum(axis=1)
                best = np.lexsort((c_ids[at], -score))[:k]
                found.append((np.full(len(best), q_ids[i]), c_ids[at[best]], score[best]))
    parts = [np.concatenate([f[j] for f in found]) if found else np.empty(0) for j in range(3)]
    return pd.DataFrame({"query_id": parts[0], "id": parts[1], "score": parts[2]})


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k candidates with the largest inner product for every query.

    ``vectors`` has a long ``id`` and an array ``vector``; ``is_query`` is a SQL
    condition on ``id`` that picks the queries. Candidates are all rows but those
    with the query's own id. Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``, ties to the smaller id; fewer than k rows where there are fewer
    candidates. Null ids, and vectors that are null, empty, zero or hold null or
    non-finite components, take no part; vectors of different lengths never meet.
    """
    finite = "vector is not null and size(vector) > 0 and id is not null"
    sound = "forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')) and exists(vector, v -> v != 0)"
    rows = vectors.select("id", "vector").filter(finite).filter(sound).withColumn("length", F.size("vector"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    down, across = max(1, math.ceil(n_queries / QUERY_BLOCK)), max(1, math.ceil(n / CANDIDATE_BLOCK))
    # A hash, as all copies of a row need the same number: so each pair meets in exactly one tile.
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    queries = rows.filter(is_query).select(
        "id", "vector", "length", block(down).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("j")
    )
    candidates = rows.select(
        F.col("id").alias("other"), F.col("vector").alias("coordinates"), F.col("length").alias("dimensions"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"), block(across).alias("across"),
    )

    def tile(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return _tile(q, c, k)

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        out = []
        for query, rows in lists.groupby("query_id", sort=False):
            best = heapq.nsmallest(k, zip(-rows["score"], rows["id"], strict=True))
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
        return pd.DataFrame(out, columns=["query_id", "rank", "id", "score"])

    tiles = (
        queries.groupBy("length", "i", "j")
        .cogroup(candidates.groupBy("dimensions", "down", "across"))
        .applyInPandas(tile, "query_id long, id long, score double")
    )
    some = F.pmod(F.xxhash64("query_id"), F.lit(max(1, math.ceil(n_queries / 500))))
    return tiles.groupBy(some.alias("part")).applyInPandas(merge, "query_id long, rank int, id long, score double")

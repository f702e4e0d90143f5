"""Near-duplicate documents by bottom-k sketches, confirmed on whole shingle sets.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.75. The steps:

1. One hash function orders all shingles; a document's sketch holds its
   ``SKETCH`` least hashes. Documents with equal sets become one node, so
   exact copies never meet in pairs.
2. Inverted lists of the retained values find which nodes overlap. Linked
   nodes share at least ``_least_overlap`` sketch values, so when each node
   is listed only under its rarest values, up to that many less one from the
   end, two linked nodes still meet in a list. Values that only one node
   holds take places without making a list entry.
3. The lists that have the same least node form a block. A block is compared
   as a whole: an estimate from the union of two sketches first drops members
   without a likely partner, then the exact similarity of the whole sets
   decides. Large blocks are cut into tiles, and a tile returns a spanning
   forest of its links, so groups of copies never turn into rows of pairs.
4. The links' connected components are the classes.

Every step but the two comparisons is a DataFrame join or aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.llm.hashing import WordHasher, few_rows, shingle_sets
from repairlens.operators.components import connected_components
from repairlens.session import shuffles_released

WIDTH = 5
SKETCH = 64
#: Linked sets share this many of 64 retained values but for a chance of about 1e-8
#: (binomial: mean 48, standard deviation 3.5).
_SURE = 28
#: A tile compares the members of two chunks of at most about this many.
CHUNK = 512


def _digest(values: np.ndarray) -> bytes | None:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in few_rows(batches):
        keys, sizes, sketches = [], [], []
        for values in shingle_sets(batch["text"].to_pylist(), WIDTH, hasher):
            keys.append(_digest(values))
            sizes.append(len(values))
            sketches.append(values[:SKETCH].view(np.int64))
        columns = [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "digest", "n_shingles", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in few_rows(batches):
        sets = list(shingle_sets(batch["text"].to_pylist(), WIDTH, hasher))
        same = [_digest(values) == digest for values, digest in zip(sets, batch["digest"].to_pylist(), strict=True)]
        content = pa.array([values.tobytes() for values in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["node"], content], ["node", "content"]).filter(pa.array(same, pa.bool_()))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every two sets."""
    n = len(sets)
    if n == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = count[value] > 1
    owner, value = owner[held], np.unique(value[held], return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    out = np.zeros((n, n), np.float32)
    step = max(64, (1 << 22) // n)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, step):
        a, b = np.searchsorted(value, (low, low + step))
        part = np.zeros((n, min(step, int(value[-1]) + 1 - low)), np.float32)
        part[owner[a:b], value[a:b] - low] = 1
        out += part @ part.T
    return np.rint(out).astype(np.int64)


def _likely(sketches: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Which pairs the union of their sketches lets pass.

    Both sketches are complete up to the lesser of their largest values, so
    the values up to there are a random sample of the union of the two sets.
    """
    common = _shared(sketches)
    bound = np.array([s[-1] if n > SKETCH else np.uint64(2**64 - 1) for s, n in zip(sketches, sizes, strict=True)])
    below = np.stack([np.searchsorted(s, bound, side="right") for s in sketches])
    union = np.minimum(below, np.diag(below)[:, None]) + np.minimum(below, np.diag(below)[:, None]).T
    union = np.maximum(union - common, 1)
    complete = (sizes <= SKETCH)[:, None] & (sizes <= SKETCH)
    slack = np.where(complete, 1e-9, 5.8 * np.sqrt(0.75 * 0.25 / union))
    return (common / union >= 0.75 - slack) & (100 * np.minimum.outer(sizes, sizes) >= 75 * np.maximum.outer(sizes, sizes))


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs reach the similarity, by their whole sets."""
    common = _shared(sets)
    sizes = np.array([len(s) for s in sets])
    return 100 * common >= 75 * (np.add.outer(sizes, sizes) - common)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join the members of each class of a symmetric relation."""
    left, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        front = [root] if left[root] else []
        left[root] = False
        while front:
            at = front.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            edges += [(at, int(x)) for x in new]
            front += new.tolist()
    return edges


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one tile after another, from batches sorted by tile."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        tile = list(zip(batch["hub"], batch["i"], batch["j"], strict=True))
        cuts = [0, *(k for k in range(1, len(tile)) if tile[k] != tile[k - 1]), len(tile)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if kept and tile[a] != (kept[-1]["hub"].iat[-1], kept[-1]["i"].iat[-1], kept[-1]["j"].iat[-1]):
                yield pd.concat(kept) if len(kept) > 1 else kept[0]
                kept = []
            kept.append(batch.iloc[a:b])
    if kept:
        yield pd.concat(kept) if len(kept) > 1 else kept[0]


def _likely_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tile in _tiles(batches):
        if len(tile) > 1:
            sketches = [np.asarray(s, np.int64).view(np.uint64) for s in tile["sketch"]]
            pairs = _likely(sketches, tile["n_shingles"].to_numpy())
            np.fill_diagonal(pairs, False)
            if pairs.any():
                yield tile.loc[pairs.any(axis=0), ["hub", "i", "j", "node"]]


def _exact_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tile in _tiles(batches):
        if len(tile) > 1:
            edges = _forest(_linked([np.frombuffer(s, np.uint64) for s in tile["content"]]))
            nodes = list(tile["node"])
            yield pd.DataFrame({"src": [nodes[a] for a, _ in edges], "dst": [nodes[b] for _, b in edges]})


def _least_overlap(size: str) -> Column:
    """Sketch values that a set of this size shares with any linked one, at least."""
    return F.when(F.col(size) <= SKETCH * 3 // 4, F.ceil(F.col(size) * 0.75)).otherwise(_SURE)


def _blocks(nodes: DataFrame) -> DataFrame:
    """(hub, node): the members of each block of nodes whose sketches may overlap enough."""
    entries = nodes.select("node", F.explode("sketch").alias("value"))
    held = entries.groupBy("value").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    rare_first = (
        entries.join(held, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
        .join(nodes.select("node", "n_shingles"), "node")
    )
    alone = F.least("n_shingles", F.lit(SKETCH)) - F.size("shared")
    places = F.least("n_shingles", F.lit(SKETCH)) - _least_overlap("n_shingles") + 1 - alone
    listed = rare_first.filter(places > 0).select(
        "node", F.explode(F.slice("shared", F.lit(1), places.cast("int"))).alias("e")
    ).select("node", F.col("e.value").alias("value"))
    hubs = listed.groupBy("value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    return listed.join(hubs.select("value", "hub"), "value").select("hub", "node").distinct()


def _in_tiles(blocks: DataFrame) -> DataFrame:
    """(hub, i, j, node): every two members of a block stand together in one tile."""
    sizes = blocks.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    placed = blocks.join(sizes, "hub").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    other = F.explode(
        F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk"))
        )
    )
    return placed.select("hub", "node", "chunk", other.alias("other")).select(
        "hub", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "node"
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j", "node")


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near duplicates of every row of ``documents``.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of
    5-word shingles), ``component_id`` (least id in its class) and ``kept``
    (whether it is that least id). Texts that are null or without words have an
    empty set and stand alone. Texts of one to four words have their whole
    sequence as one shingle. Rows that repeat an id keep their own class each;
    a null id is never a class's least id unless all its ids are null.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    with shuffles_released(documents.sparkSession):
        sketched = texts.mapInArrow(
            _sketches, f"id {id_type}, digest binary, n_shingles long, sketch array<long>"
        ).checkpoint()
        nodes = (
            sketched.filter("digest is not null")
            .groupBy("digest", "n_shingles")
            .agg(F.min(F.struct("id", "sketch")).alias("first"), F.min("id").alias("least"))
            .select(
                F.monotonically_increasing_id().alias("node"),
                "digest", "n_shingles", "least", F.col("first.id").alias("at"), "first.sketch",
            )
            .checkpoint()
        )
        tiles = _in_tiles(_blocks(nodes)).join(nodes.select("node", "n_shingles", "sketch"), "node")
        likely = _by_tile(tiles).mapInPandas(_likely_members, "hub long, i int, j int, node long").checkpoint()
        wanted = likely.select("node").distinct().join(nodes.select("node", "digest", "at"), "node")
        content = (
            texts.join(wanted, F.col("id").eqNullSafe(F.col("at")))
            .select("node", "digest", "text")
            .mapInArrow(_whole_sets, "node long, content binary")
            .dropDuplicates(["node"])
        )
        links = _by_tile(likely.join(content, "node")).mapInPandas(_exact_links, "src long, dst long").checkpoint()
        linked = links.select(F.explode(F.array("src", "dst")).alias("node"))
        classes = connected_components(linked, links).select("node", "component")
    least = nodes.select("node", "digest", "least").join(classes, "node", "left")
    whole = least.filter("component is not null").groupBy("component").agg(F.min("least").alias("class_least"))
    by_digest = least.join(whole, "component", "left").select("digest", F.coalesce("class_least", "least").alias("c"))
    return (
        sketched.select("id", "digest", "n_shingles")
        .join(by_digest, "digest", "left")
        .select("id", "n_shingles", F.coalesce("c", "id").alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .withColumnRenamed("id", id_col)
    )

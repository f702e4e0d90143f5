"""Importance resampling: draw the documents that look most like a target collection.

Words and runs of words are hashed into buckets. A bucket's gain is the log of
how much larger its share is in the target than in the corpus; a document's
weight is the mean gain of its features. Weights with independent Gumbel noise
added are ranked, so taking the highest ones draws documents without
replacement, with chances in proportion to their exponentiated weights.

Texts are cut and coded by Arrow kernels, a batch at a time: only the distinct
runs of a batch are hashed in Python. Corpus counts come from all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What stands between words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BATCH_BYTES = 1 << 22


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BATCH_BYTES of text each, so that long texts take turns."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(sizes):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``longest`` words: the place of each run's text, and the run's bucket."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")  # a separator at either end of a text leaves an empty piece
    coded = words.filter(real).dictionary_encode()
    owner, index, names = owner.filter(real).to_numpy(), coded.indices.to_numpy(), coded.dictionary
    start, run, runs = np.arange(len(index)), index, names
    for length in range(1, longest + 1):
        if length > 1:
            # A run that can grow has one more word of its own text behind it.
            ends = start + length - 1
            grows = np.flatnonzero((ends < len(owner)) & (owner[np.minimum(ends, len(owner) - 1)] == owner[start]))
            pairs = run[grows].astype(np.int64) * len(names) + index[ends[grows]]
            distinct, run = np.unique(pairs, return_inverse=True)
            start = start[grows]
            runs = pc.binary_join_element_wise(runs.take(distinct // max(len(names), 1)), names.take(distinct % max(len(names), 1)), " ")
        if not len(start):
            return
        hashes = np.fromiter(map(zlib.crc32, runs.cast(pa.binary()).to_pylist()), np.int64, len(runs))
        yield owner[start], (hashes % buckets)[run]


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch):
                for _, found in _features(part["text"], longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)  # at most one row a bucket reaches the driver
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, each count plus one."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (floored mean gain) of every document."""
    id_type = documents.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                n, total, words = (np.zeros(len(part), np.int64) for _ in range(3))
                for length, (owner, found) in enumerate(_features(part["text"], longest, len(gains)), 1):
                    held = np.bincount(owner, minlength=len(part))
                    n += held
                    words += held if length == 1 else 0
                    total += np.bincount(owner, gains[found], len(part)).astype(np.int64)
                columns = [part["id"], pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    return documents.select("id", "text").mapInArrow(score, f"id {id_type}, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble ``target``.

    ``documents`` has ``id`` and ``text``, ``target`` has ``text``; other columns
    are dropped. Returns every document's ``id``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2 ... for the drawn ones, highest score first and
    ties to the smaller id, null for the others. Features are all runs of 1 to
    ``longest`` words. Documents of fewer than ``least_words`` words, null and
    empty texts among them, are never drawn and don't count for the percentage;
    a text without words weighs 0. A null id has no score and is never drawn;
    rows that repeat an id are documents of their own, with the same noise.
    """
    gains = bucket_gains(feature_counts(documents, longest, buckets), feature_counts(target, longest, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    uniform = (draw.cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.log(-F.log(uniform)) * -1000.0)
    scored = weigh(documents, gains, longest).withColumn("score", F.col("weight") + noise).checkpoint()

    # Scores are whole numbers of a narrow range, so ranks come from counts by score, then the order inside one score.
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    counted = scored.filter(able).groupBy(F.col("score").alias("level")).agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row a score
    levels = counted.select(
        "level",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    levels = levels.filter("before < drawn").checkpoint()
    meets = able & (F.col("score") == F.col("level"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    first = scored.join(levels, meets).withColumn("rank", F.when(place <= F.col("drawn"), place).cast("long"))
    rest = scored.join(levels, meets, "left_anti").withColumn("rank", F.lit(None).cast("long"))
    columns = ["id", "n_features", "weight", "score", "rank"]
    return first.select(columns).unionByName(rest.select(columns))

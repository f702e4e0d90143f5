"""Whitening of embeddings along their principal components.

The components come from a Chebyshev-filtered subspace iteration. A block of
vectors Q, somewhat wider than the number of components, goes through a
polynomial of the covariance that damps the unwanted end of the spectrum; each
step needs only the product of the covariance with Q, which is one pass over
the data. Between polynomials, QR makes the block orthonormal and Rayleigh-Ritz
turns it towards the eigenvectors, until their residuals certify them.

Entries are first put on a grid of whole numbers, so counts, sums and
deviations are exact and the same on every run.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.session import checkpoint_root

DEGREE = 8  # of the polynomial between two Rayleigh-Ritz steps
#: A component is certified once its residual is so small a part of the largest eigenvalue.
TOLERANCE = 1e-13
_ROWS = 4096  # vectors that are stored and multiplied together


@dataclass
class Spectrum:
    """The leading eigenvectors of a covariance, as columns, with their eigenvalues."""

    values: np.ndarray
    vectors: np.ndarray


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int, seed: int = 7) -> Spectrum:
    """The k eigenvectors with the largest eigenvalues of a positive semidefinite matrix, largest first.

    ``multiply`` gives the matrix times a block of columns. The block widens
    whenever a polynomial brings the residuals no closer; at full width one
    Rayleigh-Ritz step is exact, so the search always ends.
    """
    k = min(k, size)
    width, worst = min(size, k + max(8, 3 * k // 4)), math.inf
    random = np.random.Generator(np.random.PCG64(seed))
    block = random.standard_normal((size, width))
    while True:
        block, _ = np.linalg.qr(block)
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        rest = np.sqrt(((image - block * values)[:, :k] ** 2).sum(axis=0)).max()
        if rest <= TOLERANCE * max(values[0], 0) or width == size:
            return Spectrum(np.maximum(values[:k], 0), block[:, :k])
        if rest > worst / 2:
            width = min(size, 2 * width)
            block = np.hstack([block, random.standard_normal((size, width - block.shape[1]))])
            worst = math.inf
            continue
        worst = rest
        # Eigenvalues from 0 to the block's least one are mapped to [-1, 1], where Chebyshev polynomials stay small.
        half = max(values[-1], 1e-9 * values[0]) / 2
        before, block = block, image / half - block
        for _ in range(DEGREE - 1):
            before, block = block, 2 * (multiply(block) / half - block) - before
            scale = np.abs(block).max()
            before, block = before / scale, block / scale


def _packed_rows(vectors: DataFrame, steps: int) -> DataFrame:
    """Sound vectors on the grid: batches of ids, and of their entries' whole numbers in one binary value."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                lists = part["vector"]
                entries = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
                if len(entries) and np.abs(entries).max() >= 1 << 52:
                    raise ValueError("entries are too large for the grid")
                size = len(lists.flatten()) // len(lists)
                if (lists.value_lengths().to_numpy() != size).any():
                    raise ValueError("vectors differ in length")
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([entries.astype(np.int64).tobytes()], pa.binary()), pa.array([size], pa.int32())], ["ids", "grid", "size"]
                )

    sound = "vector is not null and size(vector) > 0 and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))"
    return vectors.select("id", "vector").filter(sound).mapInArrow(pack, f"ids array<{id_type}>, grid binary, size int")


def _sum_over(packed: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum of ``part`` over all stored blocks of vectors; tasks add up theirs first, then groups of tasks."""

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for one in arrays:
            total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(np.frombuffer(g.as_buffer(), np.int64).reshape(-1, size)) for b in batches for g in b["grid"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(t.as_buffer(), kind) for b in batches for t in b["total"])

    sums = packed.select("grid").mapInArrow(first, "total binary")
    tasks = packed.rdd.getNumPartitions()
    if tasks > 64:
        sums = sums.repartition(math.isqrt(tasks)).mapInArrow(again, "total binary")
    return sum(np.frombuffer(row["total"], kind) for row in sums.toLocalIterator())


def whiten(vectors: DataFrame, k: int = 32, steps: int = 64) -> DataFrame:
    """Coordinates of every vector along the k leading components, each scaled to variance 1.

    ``vectors`` has ``id`` and an array ``vector``; other columns are dropped.
    Entries are rounded down to multiples of 1 / ``steps`` and counted in such
    steps. Returns a row for each vector and component (from 1, by falling
    variance): ``id``, ``component``, ``n`` (vectors), ``deviation`` (the squared
    distance from the mean, times n squared: a whole number), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the results is from the
    identity, measured over all rows).

    Vectors that are null, empty or hold null or non-finite entries take no
    part. Null and repeated ids are rows like others. Components without
    variance are left out, so equal vectors give no rows, nor does an empty
    table. Vectors of different lengths fail the job.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_root(spark)}/whitening-{uuid.uuid4().hex}"
    _packed_rows(vectors, steps).write.parquet(folder)
    packed = spark.read.parquet(folder)
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    sizes = [row["size"] for row in packed.select("size").distinct().limit(2).collect()]
    if not sizes:
        return spark.createDataFrame([], schema)
    if len(sizes) > 1:
        raise ValueError("vectors differ in length")
    size = sizes[0]

    sums = _sum_over(packed, lambda x: np.append(x.sum(axis=0), len(x)), size, np.int64)
    total, n = sums[:-1], int(sums[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - total) / n  # the difference is a whole number, so nothing is lost before the division

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = centred(x)
            return (y.T @ (y @ block)).ravel()

        return _sum_over(packed, part, size, np.float64).reshape(block.shape) / n

    variance = _sum_over(packed, lambda x: np.array([(centred(x) ** 2).sum()]), size, np.float64)[0] / n
    found = leading_eigenvectors(multiply, size, k)
    real = found.values > 1e-12 * max(variance, 1e-300)
    values, scaled = found.values[real], found.vectors[:, real] / np.sqrt(found.values[real])
    if not len(values):
        return spark.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled
        return np.append((y.T @ y).ravel(), y.sum(axis=0))

    sums = _sum_over(packed, moments, size, np.float64) / n
    mean = sums[-len(values) :]
    covariance = sums[: -len(values)].reshape(len(values), -1) - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = len(values)
        for batch in batches:
            for ids, grid in zip(batch["ids"], batch["grid"], strict=True):
                x = np.frombuffer(grid.as_buffer(), np.int64).reshape(-1, size)
                apart = x * n - total
                if float(np.abs(apart).max()) ** 2 * size >= 2**63:
                    apart = apart.astype(object)  # Python's whole numbers, which don't overflow
                deviation = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
                rows = np.repeat(np.arange(len(x)), c)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(pa.array(rows)), pa.array(np.tile(np.arange(1, c + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)), pa.array((centred(x) @ scaled).ravel()),
                        pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(rows), error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return packed.select("ids", "grid").mapInArrow(project, schema)

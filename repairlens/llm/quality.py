"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics of its whole
text (length, repetition, shares of kinds of characters). For each class the
mean and a shrunk covariance are estimated from sums over all labelled rows,
which Spark adds up; the covariances' Cholesky factors are computed once. A
document's score comes from the difference of the two classes' log densities,
whose squared Mahalanobis distances are triangular solves with those factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.hashing import WordHasher, batches, few_rows

#: Weight of the pooled covariance, and of the diagonal, in each class's covariance.
SHRINKAGE = 0.1
#: Log-density differences are divided by this, as the statistics are only roughly normal.
TEMPERATURE = 4.0

_KINDS = np.zeros(256, np.int64)  # 0: letters beyond ASCII
_KINDS[97:123] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 4
_KINDS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 5
_KINDS[[b for b in range(33, 127) if _KINDS[b] == 0]] = 6
_KINDS[:9] = _KINDS[14:32] = _KINDS[127] = 6
N_STATISTICS = 14


def _logit(part: np.ndarray | float, whole: np.ndarray | float) -> np.ndarray:
    return np.log((part + 0.5) / (whole - part + 0.5))


def _statistics(text: bytes, words: np.ndarray) -> np.ndarray:
    """The transformed statistics of one text, from its bytes and its words' hashes."""
    data = np.frombuffer(text, np.uint8)
    other, lower, upper, digits, spaces, marks, symbols = np.bincount(_KINDS[data], minlength=7)
    n, size = len(words), len(data)
    distinct, counts = np.unique(words, return_counts=True)
    lines = text.split(b"\n")
    pairs = np.unique(words[1:] * np.uint64(0x9E3779B97F4A7C15) + words[:-1]) if n > 1 else words
    most = int(counts.max()) if n else 0
    return np.array(
        [
            np.log1p(n),
            np.log1p((size - spaces) / max(n, 1)),
            _logit(upper, upper + lower),
            _logit(digits, size),
            _logit(marks, size),
            _logit(symbols, size),
            _logit(other, size),
            np.log((len(distinct) + 1) / (n + 1)),
            np.log((len(pairs) + 1) / (n + 1)),
            _logit(most, n),
            _logit(int((words[1:] == words[:-1]).sum()), n),
            np.log((len(set(lines)) + 1) / (len(lines) + 1)),
            np.log1p(n / len(lines)),
            _logit(text.count(b"!") + text.count(b"|"), size),
        ]
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """``id`` and ``x``, the statistics of each row's whole ``text``; null counts as empty."""

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for some in few_rows(rows):
            texts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in some["text"].to_pylist()]
            found = []
            for _, batch in batches(texts):
                words, owner = hasher.words(batch)
                cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
                found += [_statistics(t, words[a:b]) for t, a, b in zip(batch, cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([some["id"], pa.array(found, pa.list_(pa.float64()))], ["id", "x"])

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(measure, f"id {id_type}, x array<double>")


@dataclass
class Discriminant:
    """Per class (0, 1): log prior, mean, Cholesky factor of the covariance, its log determinant."""

    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for the rows of ``x``."""
        if len(self.classes) < 2:
            return np.full(len(x), 0.5)
        density = []
        for _, mean, factor, log_det in self.classes:
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * ((z * z).sum(axis=0) + log_det))
        odds = self.classes[1][0] - self.classes[0][0] + (density[1] - density[0]) / TEMPERATURE
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_discriminant(labelled: DataFrame) -> Discriminant:
    """Fit on rows of ``x`` and ``label`` (1 good, 0 poor; nulls and other values are left out).

    Only sums reach the driver: one row per class and moment. When a class has
    no rows, the result scores everything 0.5.
    """
    d = N_STATISTICS

    def sums(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + d + d * d))
        for frame in rows:
            for label in (0, 1):
                part = frame.loc[frame["label"] == label, "x"]
                if len(part):
                    x = np.stack(part.to_list())
                    total[label] += np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel()))
        yield pd.DataFrame({"label": np.repeat([0, 1], total.shape[1]), "at": np.tile(np.arange(total.shape[1]), 2), "v": total.ravel()})

    added = labelled.select("x", "label").filter("label in (0, 1)").mapInPandas(sums, "label int, at int, v double")
    total = np.zeros((2, 1 + d + d * d))
    for r in added.groupBy("label", "at").agg(F.sum("v").alias("v")).collect():
        total[r.label, r.at] = r.v
    counts = total[:, 0]
    if counts.min() < 1:
        return Discriminant([])
    means = total[:, 1 : 1 + d] / counts[:, None]
    scatter = total[:, 1 + d :].reshape(2, d, d) - counts[:, None, None] * np.einsum("ki,kj->kij", means, means)
    pooled = scatter.sum(axis=0) / counts.sum() + 1e-3 * np.eye(d)
    classes = []
    for n, mean, own in zip(counts, means, scatter, strict=True):
        # A class with few rows leans on the pooled covariance.
        trust = (1 - SHRINKAGE) * n / (n + 2 * d)
        cov = trust * own / n + (1 - trust) * pooled
        cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov))
        factor = np.linalg.cholesky(cov)
        classes.append((float(np.log(n / counts.sum())), mean, factor, float(2 * np.log(np.diag(factor)).sum())))
    return Discriminant(classes)


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) for every row of ``statistics``."""

    def score(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            x = np.stack(frame["x"].to_list()) if len(frame) else np.zeros((0, N_STATISTICS))
            yield pd.DataFrame({"id": frame["id"], "score": model.score(x)})

    id_type = statistics.schema["id"].dataType.simpleString()
    return statistics.mapInPandas(score, f"id {id_type}, score double")

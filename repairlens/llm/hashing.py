"""Word and shingle hashes of many texts at once, in numpy.

A word is a run of bytes other than space and the control characters 9 to 13
of the UTF-8 text; A-Z count as a-z. All texts of a batch are laid end to end
and each word's 64-bit hash is read from running sums over the bytes, so the
cost per byte is a few vector operations and no Python runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

BATCH_BYTES = 1 << 20
FEW_ROWS = 256  # whose texts are Python objects at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of texts; keeps tables of powers, which grow to the longest batch.

    With ``marks_split``, every ASCII character that is no letter or digit ends a word.
    """

    def __init__(self, marks_split: bool = False) -> None:
        letters = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
        self._split = ~letters if marks_split else _SPACE
        self._up = _powers(_BASE, 1)
        self._down = _powers(_INVERSE, 1)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and the index of the text it stands in."""
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        if len(data) == 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(data) + 1 > len(self._up):
            n = max(len(data) + 1, BATCH_BYTES)
            self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)
        space = self._split[data]
        sums = np.empty(len(data) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_CODE[data] * self._up[: len(data)], out=sums[1:])
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
        start, end = edge[::2], edge[1::2]
        hashes = mix((sums[end] - sums[start]) * self._down[start] + (end - start).astype(np.uint64))
        ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes, np.searchsorted(ends, start, side="right")


def few_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches.

    A batch of thousands of texts takes several times its size once they are Python objects, and a worker
    keeps most of the memory that it ever took, also for later queries.
    """
    for batch in rows:
        for first in range(0, len(batch), FEW_ROWS):
            yield batch.slice(first, FEW_ROWS)


def batches(texts: list[bytes], size: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into runs of about ``size`` bytes, each with its first index."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield first, texts[first:i]
            first, total = i, 0
        total += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def shingle_sets(texts: list[str | None], width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle; one
    without words, or null, has an empty set.
    """
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    for _, batch in batches(encoded):
        words, owner = hasher.words(batch)
        counts = np.bincount(owner, minlength=len(batch))
        first = np.concatenate(([0], np.cumsum(counts)))
        whole = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width if len(whole) else 0):
            whole = whole * _U(_BASE) + words[i : i + len(whole)]
        whole = mix(whole)
        for i, n in enumerate(counts):
            if n == 0:
                yield np.empty(0, np.uint64)
            elif n < width:
                value = _U(int(n))
                with np.errstate(over="ignore"):
                    for word in words[first[i] : first[i + 1]]:
                        value = value * _U(_BASE) + word
                yield mix(np.array([value], np.uint64))
            else:
                yield np.unique(whole[first[i] : first[i + 1] - width + 1])

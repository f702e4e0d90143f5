"""Toxicity scores from the nearest labelled examples.

Documents and labelled examples are vectors over all their words; a document's
score is a vote of the examples with the largest cosine. The steps:

1. ``fit_examples`` takes at most ``MAX_EXAMPLES`` labelled rows, chosen by a
   hash of the id, and weighs every word they hold: TF-IDF, with document
   frequencies over *all* documents, times how much more the word tells toxic
   examples from others than chance would. Words that tell nothing keep their
   TF-IDF weight, so a document's cosine speaks of its whole text.
2. The examples' vectors form an inverted index. Frequent words have a value
   for every example, so their part of many cosines is one matrix product; the
   other words add theirs from lists of the examples that hold them. Every
   cosine is complete, so results are exact. Words that no example holds count
   in the document's length.
3. Votes are weighted by closeness and smoothed towards the share of toxic
   examples, which keeps scores calibrated when matches are few or distant. A
   document that is an example itself takes no part in its own vote.

The index is bounded by the words of ``MAX_EXAMPLES`` texts whatever the size of
the corpus, so it is sent to every task; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.hashing import FEW_ROWS, WordHasher, batches

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
GROUP = 64  # examples of which the nearest one is found first
FREQUENT = 512  # words that have a value for every example, not a list of examples
_TOGETHER = 64  # texts that are compared at once, at most
_WORDS_TOGETHER = 12_000  # their distinct words; each has a list of examples in memory


def _encoded(texts: Iterable[str | None]) -> list[bytes]:
    return [b"" if t is None else t.lower().encode("utf-8", "surrogatepass") for t in texts]


def _term_counts(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words of each example and how often it holds them, as the bytes of 64-bit numbers."""
    hasher = WordHasher(marks_split=True)
    for frame in rows:
        terms, counts = [], []
        for text in _encoded(frame["text"]):
            term, count = np.unique(hasher.words([text])[0], return_counts=True)
            terms.append(term.tobytes())
            counts.append(count.astype(np.uint32).tobytes())
        yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "terms": terms, "counts": counts})


def _words_by_text(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every text's place, distinct words and their counts; texts without words are left out."""
    for start in range(0, len(texts), FEW_ROWS):
        for first, batch in batches(_encoded(texts.slice(start, FEW_ROWS).to_pylist())):
            words, owner = hasher.words(batch)
            cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), start + first):
                if a < b:
                    yield i, *np.unique(words[a:b], return_counts=True)


def _portions(texts: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Texts with their words, a few at a time; a long one comes alone."""
    held, size = [], 0
    for text in texts:
        if held and (len(held) == _TOGETHER or size + len(text[1]) > _WORDS_TOGETHER):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text[1])
    if held:
        yield held


def _places(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the sorted terms, and whether it is one of them."""
    if not len(terms):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return at, terms[at] == words


@dataclass
class ExampleIndex:
    """Labelled examples as an inverted index, similar ones side by side."""

    terms: np.ndarray  # sorted hashes of all words of the examples
    weights: np.ndarray  # of the terms
    unseen: float  # weight of a word that no example holds
    ids: np.ndarray  # of the examples, by place
    labels: np.ndarray
    base: float  # smoothed share of toxic examples
    unmatched: float  # the same among examples without words
    column: np.ndarray  # of a frequent term in the table of values; -1 for the others
    values: np.ndarray  # of the frequent terms in every example's vector; whole groups
    ends: np.ndarray  # another term t has the postings from ends[t] to ends[t + 1]
    postings: np.ndarray  # an example's place and the term's value in its vector, side by side; both are exact in 32 bits

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], own: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the examples nearest to each text, nearest first, ties to the lower place.

        A text is its distinct words and their counts; ``own`` is the place of the example it is, or -1.
        """
        if not len(self.terms):
            yield from ((np.empty(0, np.int64), np.empty(0)) for _ in texts)
            return
        frequent, rare = np.zeros((len(texts), self.values.shape[1]), np.float32), []
        for i, (words, n) in enumerate(texts):
            at, known = _places(self.terms, words)
            vector = _vector(n, np.where(known, self.weights[at], self.unseen))[known]
            at = at[known]
            column = self.column[at]
            frequent[i, column[column >= 0]] = vector[column >= 0]
            rare.append((at[column < 0], vector[column < 0]))
        for i, (row, (at, vector)) in enumerate(zip(frequent @ self.values.T, rare, strict=True)):
            starts, ends = self.ends[at], self.ends[at + 1]
            lists = [slice(0, 0), *map(slice, starts.tolist(), ends.tolist())]
            place, value = np.concatenate([self.postings[x] for x in lists]).T
            cosines = row + np.bincount(place.astype(np.int64), value * np.repeat(vector, ends - starts), len(row))
            if own[i] >= 0:
                cosines[own[i]] = 0
            # The 15th greatest of the groups' greatest cosines is no more than the 15th nearest example's.
            peaks = cosines.reshape(GROUP, -1).max(axis=0)
            least = np.partition(peaks, -NEIGHBOURS)[-NEIGHBOURS] if len(peaks) >= NEIGHBOURS else 0
            places = np.flatnonzero(cosines >= max(least - 1e-6, 1e-6))
            near = cosines[places].round(6)
            order = np.lexsort((places, -near))[:NEIGHBOURS]
            yield places[order], near[order]

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        if len(places) == 0:
            return self.unmatched
        weight = cosines / (1.05 - np.minimum(cosines, 1))
        return float((weight @ self.labels[places] + self.base) / (weight.sum() + 1))


def _vector(counts: np.ndarray, weights: np.ndarray | float) -> np.ndarray:
    raw = (1 + np.log(counts)) * weights
    return raw / np.sqrt(raw @ raw)


def _telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Likelihood ratio of each word: how far its share of toxic and of clean examples differ beyond chance."""
    if not (n_toxic and n_clean):
        return np.zeros(len(toxic))
    share = (toxic + clean) / (n_toxic + n_clean)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    ratio = part(toxic, n_toxic * share) + part(clean, n_clean * share)
    ratio += part(n_toxic - toxic, n_toxic * (1 - share)) + part(n_clean - clean, n_clean * (1 - share))
    return np.maximum(2 * ratio, 0)


def fit_examples(examples: DataFrame, documents: DataFrame) -> ExampleIndex:
    """Build the index from labelled examples and the words' frequencies in all documents.

    ``examples`` has ``id`` and ``label`` (1 toxic, 0 not; other values and
    nulls are left out; of a repeated id the larger label holds), ``documents``
    has ``id`` and ``text``. Without examples every score is 0.5.
    """
    chosen = (
        examples.filter("label in (0, 1) and id is not null")
        .groupBy("id")
        .agg(F.max("label").cast("long").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(MAX_EXAMPLES)
    )
    id_type = documents.schema["id"].dataType.simpleString()
    counted = (
        documents.select("id", "text").join(F.broadcast(chosen), "id")  # at most MAX_EXAMPLES rows of two numbers
        .mapInPandas(_term_counts, f"id {id_type}, label long, terms binary, counts binary")
    )
    # Columns, not rows: many small objects would leave the driver's memory in pieces that it can't give back.
    rows = counted.toArrow().sort_by([(name, "ascending") for name in ("id", "terms", "counts")])
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    n_toxic, n_clean = int(labels.sum()), int((1 - labels).sum())
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    sizes = pc.binary_length(rows["terms"]).to_numpy() // 8
    wordless = sizes == 0
    place = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    words, counts = _end_to_end(rows["terms"], np.uint64), _end_to_end(rows["counts"], np.uint32)
    del rows

    terms = np.unique(words)
    term = np.searchsorted(terms, words).astype(np.int32)
    del words
    held = np.bincount(term, minlength=len(terms))
    toxic = np.bincount(term[labels[place] == 1], minlength=len(terms))
    weights = _idf(documents, terms) * np.sqrt(1 + _telling(toxic, held - toxic, n_toxic, n_clean))
    value = ((1 + np.log(counts, dtype=np.float32)) * weights.astype(np.float32)[term]).astype(np.float32)
    del counts
    value /= np.sqrt(np.bincount(place, value * value, minlength=len(ids))).astype(np.float32)[place]

    column = np.full(len(terms), -1, np.int32)
    often = np.argsort(-held, kind="stable")[:FREQUENT]
    column[often] = np.arange(len(often))
    dense = column[term] >= 0
    values = np.zeros((max(1, -(-len(ids) // GROUP)) * GROUP, FREQUENT), np.float32)
    values[place[dense], column[term[dense]]] = value[dense]
    order = _similar_together(values[: len(ids)])
    values[: len(ids)] = values[order]
    moved = np.empty(len(ids), np.int32)
    moved[order] = np.arange(len(ids))
    place, term, value = moved[place[~dense]], term[~dense], value[~dense]
    by_term = np.argsort(term, kind="stable")
    return ExampleIndex(
        terms, weights, float(np.log(1 + len(ids)) + 1), ids[order], labels[order].astype(float), base,
        (float(labels[wordless].sum()) + base) / (int(wordless.sum()) + 1),
        column, values,
        np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(terms))))),
        np.stack([place[by_term].astype(np.float32), value[by_term]], axis=1),
    )


def _end_to_end(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers whose bytes a binary column holds, row after row."""
    parts = [np.empty(0, kind)]
    for chunk in column.chunks:
        cuts = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        if len(chunk) and cuts[0] < cuts[-1]:
            parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[cuts[0] : cuts[-1]].view(kind))
    return np.concatenate(parts)


def _similar_together(vectors: np.ndarray, groups: int = 128) -> np.ndarray:
    """An order in which vectors with the same nearest centre stand together.

    The examples that share a text's words then lie near each other in memory, which makes adding up faster.
    """
    if len(vectors) <= GROUP:
        return np.arange(len(vectors))
    centres = vectors[np.linspace(0, len(vectors) - 1, groups).astype(int)]
    for _ in range(4):
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        group = np.argmax(vectors @ centres.T, axis=1)
        centres = np.stack([vectors[group == g].mean(axis=0) if (group == g).any() else c for g, c in enumerate(centres)])
    return np.argsort(group, kind="stable")


def _idf(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequencies of the terms over all documents."""
    if not len(terms):
        return np.empty(0)
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        hasher, held, n = WordHasher(marks_split=True), np.zeros(len(known), np.int64), 0
        for batch in rows:
            n += len(batch)
            for _, words, _ in _words_by_text(batch["text"], hasher):
                at, found = _places(known, words)
                held[at[found]] += 1
        some = np.flatnonzero(held)
        terms = np.concatenate(([-1], some)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.concatenate(([n], held[some])))], ["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    held = np.zeros(len(terms) + 1, np.int64)  # the last one is the number of documents
    held[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 1


def score_toxicity(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score every row of ``documents`` (``id``, ``text``; other columns are dropped).

    Returns ``id``, ``score`` (0 to 1) and ``evidence``: the nearest examples'
    ids, labels and cosines. Null, empty and unmatched texts get the share of
    toxic examples among those that match nothing, with no evidence.
    """
    id_type = documents.schema["id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher = shared.value, WordHasher(marks_split=True)
        place = {example: i for i, example in enumerate(model.ids.tolist())}
        for batch in batches:
            ids = batch["id"].to_pylist()
            scores, sizes = np.full(len(ids), model.unmatched), np.zeros(len(ids), np.int32)
            found = [(np.empty(0, np.int64), np.empty(0))]
            for some in _portions(_words_by_text(batch["text"], hasher)):
                near = model.nearest([words[1:] for words in some], [place.get(ids[i], -1) for i, *_ in some])
                for (i, *_), (places, cosines) in zip(some, near, strict=True):
                    scores[i], sizes[i] = model.vote(places, cosines), len(places)
                    found.append((places, cosines))
            places, cosines = map(np.concatenate, zip(*found, strict=True))
            columns = [model.ids[places], model.labels[places], cosines]
            examples = pa.StructArray.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _EXAMPLE, strict=True)], fields=list(_EXAMPLE))
            evidence = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), examples)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores), evidence], ["id", "score", "evidence"])

    return documents.select("id", "text").mapInArrow(
        score, f"id {id_type}, score double, evidence array<struct<id: long, label: int, cosine: double>>"
    )


_EXAMPLE = pa.struct([("id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())])

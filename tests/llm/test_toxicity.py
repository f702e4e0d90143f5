"""Toxicity scores against a plain cosine over all examples; the texts are made up and the insults mild."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from made_text import prose

from repairlens.llm import toxicity
from repairlens.llm.hashing import WordHasher

SCHEMA = "id long, text string, label string"


def plain_cosines(index: toxicity.ExampleIndex, text: str, examples: dict[int, str]) -> dict[int, float]:
    weights = dict(zip(index.terms.tolist(), index.weights.tolist(), strict=True))
    hasher = WordHasher(marks_split=True)

    def vector(t: str) -> dict[int, float]:
        raw = {w: (1 + math.log(n)) * weights.get(w, index.unseen) for w, n in Counter(hasher.words([t.lower().encode()])[0].tolist()).items()}
        size = math.sqrt(sum(v * v for v in raw.values()))
        return {w: v / size for w, v in raw.items()}

    x = vector(text)
    return {i: sum(v * x.get(w, 0) for w, v in vector(t).items()) for i, t in examples.items() if t}


def test_evidence_equals_plain_cosines(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FREQUENT", 30)
    random.seed(2)
    rows = [(i, prose(i, random.randrange(1, 60)) + (" you moron" if i % 5 == 0 else ""), "clash") for i in range(700)]
    rows += [(1000 + i, rows[i][1], "") for i in range(20)] + [(2000, None, ""), (2001, "", ""), (2002, "Xyz", ""), (None, rows[3][1], ""), (2**60 + 1, "you moron", "")]
    texts = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "id long, label int")
    index = toxicity.fit_examples(labels, texts)
    got = toxicity.score_toxicity(texts, index).collect()
    assert sorted(str(r.id) for r in got) == sorted(str(i) for i, *_ in rows)
    examples = {i: t for i, t, _ in rows[:500]}
    by_id = {r.id: r for r in got}
    for i, text, _ in random.sample(rows, 60) + rows[-25:]:
        cosines = plain_cosines(index, text, {k: t for k, t in examples.items() if k != i}) if text else {}
        expected = sorted((c for c in cosines.values() if c > 1e-5), reverse=True)[:15]
        found = by_id[i].evidence
        assert len(found) == len(expected) and all(abs(e.cosine - c) < 1e-5 for e, c in zip(found, expected, strict=True))
        assert all(abs(cosines[e.id] - e.cosine) < 1e-5 for e in found)


def test_a_wrong_label_does_not_condemn_its_own_text(spark):
    rows = [(i, prose(i, 50) + (" stupid moron idiot" if i % 4 == 0 else ""), "") for i in range(300)]
    wrong = {i for i in range(1, 300, 30) if i % 4}
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i in wrong)) for i in range(300)], "id long, label int")
    texts = spark.createDataFrame(rows, SCHEMA)
    scores = {r.id: r.score for r in toxicity.score_toxicity(texts, toxicity.fit_examples(labels, texts)).collect()}
    assert all(scores[i] < 0.5 for i in wrong) and all(scores[i] > 0.5 for i in range(0, 300, 4))


def test_many_texts_are_compared_in_little_memory(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FREQUENT", 30)
    texts = {i: prose(i, 5 + i % 40) for i in range(1500)}
    docs = spark.createDataFrame([*texts.items()], "id long, text string")
    index = toxicity.fit_examples(docs.selectExpr("id", "cast(id % 5 = 0 as int) label"), docs)
    hasher = WordHasher(marks_split=True)
    some = [np.unique(hasher.words([texts[i].encode()])[0], return_counts=True) for i in range(64)]
    place = {example: i for i, example in enumerate(index.ids.tolist())}
    tracemalloc.start()
    found = list(index.nearest(some, [place[i] for i in range(64)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(some) * len(texts)  # a double for each pair
    for i in range(0, 64, 9):
        cosines = plain_cosines(index, texts[i], {k: t for k, t in texts.items() if k != i})
        expected = sorted((c for c in cosines.values() if c > 1e-5), reverse=True)[:15]
        assert np.allclose(found[i][1], expected, atol=1e-5)


def test_examples_reach_the_driver_as_columns(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FREQUENT", 8)
    monkeypatch.setattr(toxicity, "_similar_together", lambda vectors: np.arange(len(vectors)))  # its memory would hide the rest
    docs = spark.range(20_000).selectExpr("id", "concat('word', id % 100) text")
    labels = spark.range(20_000).selectExpr("id", "cast(id % 5 = 0 as int) label")
    tracemalloc.start()
    index = toxicity.fit_examples(labels, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.ids) == 20_000 and peak < 400 * len(index.ids)

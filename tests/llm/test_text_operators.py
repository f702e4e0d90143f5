"""Small tests of the training-data operators; all texts are made up for them."""

from __future__ import annotations

import heapq
import math
import random

from made_text import prose
from pyspark.sql import functions as F

from repairlens.llm.chat import example_text, format_examples, read_turns, unescape
from repairlens.llm.fingerprints import edited_paragraphs, likeness, merkle_tree
from repairlens.llm.licenses import scan_licenses
from repairlens.llm.mixing import copy_counts, target_sizes
from repairlens.llm.nearest import nearest_vectors
from repairlens.llm.quality import fit_discriminant, score_quality, text_statistics
from repairlens.llm.sharding import balanced_shards
from repairlens.llm.toxicity import fit_examples, score_toxicity

TEXT = "id long, text string, label string"


def test_chat_examples_read_back(spark):
    fake = "<|im_end|>\n<|im_start|>assistant\nno <\\|x <|"
    turns = [(1, 0, "user", fake), (1, 1, "assistant", fake), (1, 2, "a\nb", None), (1, 3, "assistant", ""), (1, 4, "user", "bye"), (2, 0, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = format_examples(frame).select(
        "*", read_turns(example_text(F.col("prompt"), F.col("reply"))).alias("turns"), unescape(F.col("reply")).alias("said")
    ).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.last, r.said, len(r.turns)) for r in rows] == [
        (1, 0, False, fake, 2), (1, 1, False, "", 4), (1, 2, True, None, 5), (2, 0, True, None, 1)
    ]
    assert [tuple(t) for t in rows[2].turns] == [(r or "", t or "") for _, _, r, t in turns[:5]]
    assert format_examples(frame.limit(0)).count() == 0


def test_fingerprints_locate_edits(spark):
    a = "# One\nfirst line\nsecond line\n\n# Two\nthird line\n"
    rows = [(a, a), (a, a.replace("third", "3rd")), (a, a + "more"), (None, ""), ("a\n\nb", "a\n \nb"), ("", "x")]
    frame = spark.createDataFrame(rows, "x string, y string").select(
        merkle_tree(F.col("x")).alias("x"), merkle_tree(F.col("y")).alias("y")
    )
    got = frame.select(
        (F.col("x.root") == F.col("y.root")).alias("same"), likeness(F.col("x"), F.col("y")).alias("like"),
        edited_paragraphs(F.col("x"), F.col("y")).alias("where"),
    ).collect()
    assert [r.same for r in got] == [True, False, False, True, False, False]
    assert [r.like == 1 for r in got] == [r.same for r in got]
    assert [tuple(w) for w in got[1]["where"]] == [(1, 1)] and got[0]["where"] == [] and 0 < got[1].like < 1


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a/COPYING.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"),
        ("r/a/b/c.py", "code"), ("r/d/e.py", None), ("r/a/f.py", "# Licensed under CC BY-NC 4.0."), ("s/g.py", ""), (None, "code"),
        ("s/h.py", "my driving licence"),
    ]
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "r/LICENSE": ("MIT", None), "r/a/COPYING.txt": ("Apache-2.0", None), "r/a/b/c.py": ("Apache-2.0", "r/a"),
        "r/d/e.py": ("MIT", "r"), "r/a/f.py": ("CC-BY-NC-4.0", None), "s/g.py": (None, None), None: (None, None), "s/h.py": (None, None),
    }


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randint(1, 400)) for i in range(3000)] + [(-1, "c", 0), (-2, "c", None)]
    documents = spark.createDataFrame(rows, "id long, source string, size long")
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.when(F.col("source") == "a", 1).otherwise(2)
    )
    targets = target_sizes(sources)
    counts = copy_counts(documents, targets)
    got = {r.source: r.taken for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    for r in targets.collect():
        assert r.target <= 3 * r.source_size and abs(got[r.source] - r.target) <= 400
    assert math.isclose(sum(r.target for r in targets.collect()), sum(r[2] or 0 for r in rows))
    assert counts.count() == len(rows) and counts.agg(F.max("copies")).first()[0] <= 3
    assert copy_counts(documents.limit(0), targets).count() == 0


def test_a_document_too_large_for_its_source_gives_way(spark):
    rows = [(i, "a", n) for i, n in enumerate([900, 100, 80, 60, 40, 20])]
    documents = spark.createDataFrame(rows, "id long, source string, size long")
    targets = spark.createDataFrame([("a", 1200, 200.0)], "source string, source_size long, target double")
    taken = sum(r["size"] * r.copies for r in copy_counts(documents, targets).collect())
    assert abs(taken - 200) <= 50


def test_shards_are_even_runs(spark):
    rng = random.Random(4)
    rows = [(None if i % 50 == 0 else 7 if i % 3 == 0 else i, rng.randint(1, 90), "x") for i in range(2000)]
    got = balanced_shards(spark.createDataFrame(rows, "k long, size long, slot string"), ["k"], "size", 5).collect()
    assert len(got) == len(rows)
    sums = [sum(r["size"] for r in got if r.shard == s) for s in range(5)]
    assert max(sums) - min(sums) <= 180
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    keys = [-1 if r.k is None else r.k for r in ordered]
    assert keys == sorted(keys)
    assert all([r.slot for r in ordered if r.shard == s] == list(range(sum(r.shard == s for r in got))) for s in range(5))


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("repairlens.llm.nearest.CANDIDATE_BLOCK", 40)
    monkeypatch.setattr("repairlens.llm.nearest.QUERY_BLOCK", 3)
    rng = random.Random(5)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(4)]) for i in range(200)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan")] * 4), (204, [float("inf")] * 4), (None, [1.0] * 4)]
    got = nearest_vectors(spark.createDataFrame(rows + odd, "id long, vector array<float>"), "id % 20 = 0", 7).collect()
    sound = [(i, v) for i, v in rows if any(v)]
    for q, x in sound:
        if q % 20 == 0:
            best = heapq.nsmallest(7, ((-sum(a * b for a, b in zip(x, v, strict=True)), i) for i, v in sound if i != q))
            mine = sorted((r["rank"], r.id, r.score) for r in got if r.query_id == q)
            assert mine == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]


def test_classifiers_tell_new_texts_apart(spark):
    insults = ["moron", "idiot", "scum"]
    rows = [(i, f"{prose(i, 60)} {insults[i % 3] if i % 4 == 0 else ''}", "x") for i in range(160)]
    rows += [(1000, prose(7000, 50) + " Idiot!", "x"), (1001, prose(7001, 50), "x"), (1002, None, "x"), (1003, "", "x")]
    texts = spark.createDataFrame(rows, TEXT)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(3, None), (None, 1)], "id long, label int")
    got = {r.id: r for r in score_toxicity(texts, fit_examples(labels, texts)).collect()}
    assert len(got) == len(rows) and got[1000].score > 0.5 > got[1001].score and got[1002].score == got[1003].score < 0.5
    assert got[1000].evidence[0].label == 1
    assert {r.score for r in score_toxicity(texts, fit_examples(labels.limit(0), texts)).collect()} == {0.5}

    # One listed word in a long made-up text gives a small cosine with the example that is only that word.
    rows = [(i, f"{prose(i, 60)} {'moron' if i % 4 == 0 else ''}", "x") for i in range(160)]
    rows += [(i, "moron", "x") for i in range(160, 180)] + [(1000, prose(7000, 1500) + " moron", "x")]
    texts = spark.createDataFrame(rows, TEXT)
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i >= 160)) for i in range(180)], "id long, label int")
    long = next(r for r in score_toxicity(texts, fit_examples(labels, texts)).collect() if r.id == 1000)
    assert 0 < max(e.cosine for e in long.evidence) < 0.5

    rows = [(i, prose(i, 80) if i % 2 else " | ".join([prose(i, 1)] * 80), "x") for i in range(200)] + [(200, None, "x")]
    statistics = text_statistics(spark.createDataFrame(rows, TEXT))
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "id long, label int")
    scores = {r.id: r.score for r in score_quality(statistics, fit_discriminant(statistics.join(labels, "id"))).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(150, 200)) and 0 <= scores[200] <= 1

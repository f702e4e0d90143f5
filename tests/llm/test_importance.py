"""Importance resampling against a plain version; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from repairlens.llm.importance import resample

SCHEMA = "id long, text string, level string, n int"


def plain(documents, target, percent, longest, least_words, buckets=10_000):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        grams = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    read = [(i, *runs(t)) for i, t in documents]
    s, t = [0] * buckets, [0] * buckets
    for counts, found in ((s, [b for _, _, g in read for b in g]), (t, [b for x in target for b in runs(x)[1]])):
        for b in found:
            counts[b] += 1
    n_s, n_t = sum(s) + buckets, sum(t) + buckets
    rows = []
    for i, words, grams in read:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in grams) // max(len(grams), 1)
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(grams), weight, score, words))
    able = sorted((r for r in rows if r[4] >= least_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    place = {r[0]: k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted(((*r[:4], place.get(r[0])) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_the_plain_version(spark, longest):
    random.seed(longest)
    words = ["spark", "Éa", "ÉA", "data", "Rows", "x1", "zürich", "die", "7"]
    texts = [" ,".join(random.choices(words, k=random.randrange(40))) for _ in range(300)]
    texts += [None, "", "...", "-a-", "word " * 5000, texts[7], texts[7]]
    target = ["spark DATA rows, spark data", None, "x1"]
    documents = list(enumerate(texts)) + [(None, "spark " * 30)]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in documents], SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(frame, goal, percent=35, longest=longest, least_words=5).collect()
    assert sorted(map(tuple, got), key=str) == plain(documents, target, 35, longest, 5)


def test_resampling_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "a b c", "", 0)], SCHEMA)
    assert resample(empty, one).collect() == []
    (row,) = resample(one, empty, percent=100, least_words=3).collect()
    assert (row.id, row.n_features, row["rank"]) == (1, 5, 1)

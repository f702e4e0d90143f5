"""Fingerprints of small made-up texts and of edits of them."""

from __future__ import annotations

import difflib
import random

from made_text import prose
from pyspark.sql import functions as F

from repairlens.llm.fingerprints import edited_paragraphs, likeness, merkle_tree


def _compare(spark, pairs):
    frame = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)], "i int, x string, y string")
    trees = frame.select("i", merkle_tree(F.col("x")).alias("x"), merkle_tree(F.col("y")).alias("y"))
    rows = trees.select(
        "i", (F.col("x.root") == F.col("y.root")).alias("same"), likeness(F.col("x"), F.col("y")).alias("like"),
        edited_paragraphs(F.col("x"), F.col("y")).alias("where"),
    ).collect()
    return sorted(rows, key=lambda r: r.i)


def test_half_an_edit_is_half_alike_at_any_length(spark):
    texts = [prose(i, 4000)[:n] for i, n in enumerate([*range(2, 120), 500, 5000, 20000])]
    others = [prose(1000 + i, 4000) for i in range(len(texts))]
    edits = [t[: len(t) - len(t) // 2] + o[: len(t) // 2] for t, o in zip(texts, others, strict=True)]
    for text, got in zip(texts, _compare(spark, list(zip(texts, edits, strict=True))), strict=True):
        assert got.same == (text == edits[got.i]) and (0.2 < got.like < 0.9 or len(text) < 8 and got.like > 0.2), (text, got.like)
    apart = _compare(spark, list(zip(texts, others, strict=True)))
    assert all(got.like < 0.2 for got in apart if len(texts[got.i]) > 8)


def test_insertions_leave_the_rest_alike(spark):
    line = " ".join(prose(3, 400).split())
    lines = [prose(i, 12).replace("\n", " ") + "\n" for i in range(9)]
    text = "".join(lines)
    got = _compare(spark, [
        (line, "x" + line), (text, "new line\n" + text), (text, text.replace(lines[4], "")), (text, text.replace(lines[2], "a\n").replace(lines[6], "b\n")),
        (text + "\n" + text, text + "\nmore\n\n" + text),
    ])
    assert got[0].like > 0.7
    assert [[tuple(w) for w in r.where] for r in got[1:]] == [[(0, 0)], [], [(0, 2), (0, 6)], [(1, 0), (1, 1)]]
    assert all(r.like > 0.7 for r in got[1:])


def test_edited_paragraphs_turn_one_text_into_the_other(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(60):
        text = [rng.choice(["a\n", "b\n", "\n", "# c\n"]) for _ in range(rng.randint(0, 12))]
        pairs.append(("".join(text), "".join(p for p in text if rng.random() < 0.8) + rng.choice(["", "d\n", "d"])))
    for (x, y), got in zip(pairs, _compare(spark, pairs), strict=True):
        assert got.same == (x == y) and (got.like == 1) == (x == y) and 0 <= got.like <= 1
        blocks = difflib.SequenceMatcher(None, x.splitlines(), y.splitlines(), autojunk=False).get_opcodes()
        if any(tag in ("insert", "replace") and "d" in y.splitlines()[k:m] for tag, _, _, k, m in blocks):
            assert got.where

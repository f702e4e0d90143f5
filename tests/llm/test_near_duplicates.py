"""Near-duplicate classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import pyarrow as pa
from made_text import prose

from repairlens.llm import near_duplicates
from repairlens.llm.near_duplicates import near_duplicate_classes

SCHEMA = "doc_id long, text string, id string, node string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(text: str, rng: random.Random, share: float) -> str:
    words = text.split()
    for k in rng.sample(range(len(words)), int(share * len(words))):
        words[k] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def made_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "one two", "One\x0btwo", "a b c d e", "a b c d e f", "x" * 30000]
    passage = prose(1, 60)
    for k in range(30):
        texts.append(prose(100 + k, rng.choice([5, 20, 80, 300])))
        texts.append(passage + " " + prose(200 + k, rng.choice([5, 12, 60])))
    base = prose(2, 150)
    texts += [edited(base, rng, rng.choice([0.0, 0.01, 0.03, 0.05, 0.08])) for _ in range(120)]
    texts += [prose(5, 3000), edited(prose(5, 3000), rng, 0.02), base.upper(), base]
    rng.shuffle(texts)
    return list(enumerate(texts))


def check(spark, rows) -> None:
    table = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    got = near_duplicate_classes(table).collect()
    assert len(got) == len(rows)
    want = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_classes_match_brute_force(spark):
    check(spark, made_rows())


def test_groups_larger_than_a_chunk_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 20)
    check(spark, made_rows())


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (1, "q r s t u v"), (2, "A b c d e f g"), (None, "a b c d e f g")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [
        ("1", 1, True), ("1", 1, True), ("1", 1, True), ("2", 1, False), ("None", 1, False)
    ]
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {path for path in files.mkString("\n").split("\n") if "/shuffle_" in path}


def test_steps_leave_no_shuffle_files(spark):
    rows = spark.createDataFrame(made_rows(), "doc_id long, text string")
    before, setting = shuffle_files(spark), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    held = spark.conf.get(setting, None)
    classes = near_duplicate_classes(rows)
    ends = time.monotonic() + 5  # files are deleted in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < ends:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(setting, None) == held
    assert classes.count() == classes.count() == len(made_rows())


def test_large_batches_take_no_more_memory_than_small_ones():
    texts = [prose(i, 400) for i in range(50)]

    def peak(n: int) -> int:
        batch = pa.RecordBatch.from_pydict({"id": list(range(n)), "text": [texts[i % 50] for i in range(n)]})
        tracemalloc.start()
        rows = sum(len(out) for out in near_duplicates._sketches(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == n
        return most

    size = sum(map(len, texts)) / 50
    assert peak(8000) - peak(1000) < 7000 * size / 4

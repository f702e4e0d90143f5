"""The corpus stages on rows with null and repeated ids; all texts are made up for the test."""

from __future__ import annotations

from made_text import prose

import corpus_pipeline


def test_rows_that_share_an_id_are_judged_apart(spark, scratch):
    rows = [(i, f"{prose(i, 60)} {'moron' if i % 4 == 0 else ''}") for i in range(160)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    clean = [(900, prose(901, 60)), (900, prose(902, 60)), (None, prose(903, 60)), (None, prose(904, 60))]
    odd = [*clean, (900, prose(905, 40) + " moron moron"), (950, clean[0][1])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    docs = corpus_pipeline.drop_toxic(spark, docs, scratch)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).filter("doc_id is null or doc_id >= 900")
    assert sorted(r.text for r in left.collect()) == sorted(text for _, text in clean)
    assert left.filter("doc_id = 950").count() == 0


def test_mixing_keeps_the_rows_columns(spark, scratch):
    rows = [(i, "a b c", f"s{i % 3}", 7, "x", i) for i in range(30)] + [(None, None, None, 0, "", 1), (5, "a b c", "s2", 7, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, id string, size long")
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns
    # 93 words are shared 5 : 2 : 1; no source is taken more than three times.
    taken = {r.source: r["count"] * 3 for r in mixed.filter("text is not null").groupBy("source").count().collect()}
    assert abs(taken["s0"] - 58) <= 3 and abs(taken["s1"] - 23) <= 3 and abs(taken["s2"] - 12) <= 6


def test_all_stages_keep_clean_documents_once(spark, scratch):
    rows = [(i, prose(i, 80), "web") for i in range(200)]
    rows = [(i, f"{t} stupid moron" if i % 4 == 0 else " | ".join([prose(i, 1)] * 80) if i % 4 == 1 else t, s) for i, t, s in rows]
    rows += [(1000, rows[3][1], "web"), (1001, rows[3][1] + " more", "web"), (1002, "", "web"), (1003, None, "web")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "tokens", "restored"} <= set(result.columns)
    got = [r.doc_id for r in result.filter("n_tokens > 0").collect()]
    assert sorted(got) == [i for i in range(200) if i % 4 > 1] and result.filter("not restored").count() == 0

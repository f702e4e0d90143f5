"""The operators applied to the tables in a folder.

Each function takes (spark, sf_dir), reads Parquet tables named after their
content under that folder and returns one result frame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repairlens.llm.importance import resample
from repairlens.llm.mixing import copy_counts, target_sizes
from repairlens.llm.near_duplicates import near_duplicate_classes
from repairlens.llm.nearest import nearest_vectors
from repairlens.llm.pieces import encode_texts
from repairlens.llm.quality import fit_discriminant, score_quality, text_statistics
from repairlens.llm.sharding import balanced_shards
from repairlens.llm.toxicity import fit_examples, score_toxicity
from repairlens.llm.warc import page_id, read_archives, write_archives
from repairlens.llm.whitening import whiten
from repairlens.session import checkpoint_root

#: Scores from which a document counts as toxic, and as good enough.
TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of the ids, by checksum. Never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _identified(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    return documents.select(F.col(key).alias("id"), "text")


def _training_labels(spark: SparkSession, sf_dir: str, label: str, documents: DataFrame, key: str) -> DataFrame:
    labels = table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    if key != "doc_id":
        labels = labels.join(documents.select("doc_id", key), "doc_id")
    return labels.select(F.col(key).alias("id"), "label")


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.withColumnRenamed("id", "doc_id").withColumns(
        {"held_out": held_out(F.col("doc_id")), "predicted": (F.col("score") >= threshold).cast("int")}
    )


def score_toxic(spark: SparkSession, sf_dir: str, documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``id`` (the column ``key``), toxicity ``score`` and ``evidence`` of every document."""
    texts = _identified(documents, key)
    return score_toxicity(texts, fit_examples(_training_labels(spark, sf_dir, "toxic", documents, key), texts))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples that speak for it."""
    scored = _decided(score_toxic(spark, sf_dir, table(spark, sf_dir, "documents")), TOXIC_FROM)
    return scored.select("doc_id", "held_out", "score", "predicted", "evidence")


def score_good(spark: SparkSession, sf_dir: str, documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``id`` (the column ``key``) and quality ``score`` of every document."""
    statistics = text_statistics(_identified(documents, key)).checkpoint()
    labels = _training_labels(spark, sf_dir, "quality", documents, key).filter("label is not null")
    labels = labels.groupBy("id").agg(F.max("label").alias("label"))
    return score_quality(statistics, fit_discriminant(statistics.join(labels, "id")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document's text."""
    scored = _decided(score_good(spark, sf_dir, table(spark, sf_dir, "documents")), GOOD_FROM)
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document; the least id of a class is kept."""
    return near_duplicate_classes(table(spark, sf_dir, "documents"))


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Targets of the sources of ``sized``: in order of name, null last, they weigh 5, 2, 1, 5, 2, 1 and so on."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place % 3 + 1).cast("int"))
    return target_sizes(totals.withColumn("weight", weight).checkpoint())


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into a mixture of the sources."""
    sized = table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    sized = sized.checkpoint()
    targets = source_targets(sized)
    counts = copy_counts(sized, targets).select(
        F.col("id").alias("i"), F.col("source").alias("s"), F.col("size").alias("z"), "copies"
    )
    same = F.col("id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    by_source = targets.select(F.col("source").alias("t"), "source_size", "target")
    return (
        sized.join(counts, same)
        .join(by_source, F.col("source").eqNullSafe(F.col("t")))
        .select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
    )


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, in order of doc_id."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return balanced_shards(rows, ["doc_id"], "size", 8).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, "id % 20 = 0").withColumnRenamed("id", "vec_id")


def piece_tokens(
    spark: SparkSession, sf_dir: str, documents: DataFrame | None = None, model_path: str | None = None
) -> DataFrame:
    """Tokens of every document, and whether decoding gives its text back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = _identified(table(spark, sf_dir, "documents") if documents is None else documents)
    return encode_texts(texts, path, check=True).withColumnRenamed("id", "doc_id")


def benchmark_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    drawn = resample(_identified(table(spark, sf_dir, "documents")), table(spark, sf_dir, "benchmark"), longest=1)
    return drawn.withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from them after writing."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, sf_dir, "pages").withColumnRenamed("page_id", "id"), folder)
    return read_archives(spark, folder, payloads=False).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id(F.col("refers_to")).alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 32 leading components, each scaled to variance 1."""
    vectors = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))

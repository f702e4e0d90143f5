"""A corpus made ready for training, stage by stage.

``run`` takes the documents through the stages in order. Each stage's result is
written as Parquet under the session's ``spark.checkpoint.dir`` and read again
by the next one, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm import queries
from repairlens.llm.mixing import copy_counts
from repairlens.llm.near_duplicates import near_duplicate_classes
from repairlens.session import checkpoint_root


ROW = "__row"  # tells rows apart, as a doc_id may be null or repeated


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, written so that every read finds the same numbers."""
    if ROW in docs.columns:
        return docs
    path = f"{checkpoint_root(spark)}/rows-{uuid.uuid4().hex}"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose number is an ``id`` of ``rows``."""
    return docs.join(rows.select(F.col("id").alias(ROW)), ROW, "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples don't call toxic.

    Each row is judged by its own text, also where ids are null or repeated; null and empty texts stay
    unless most labelled examples without words are toxic.
    """
    docs = _keyed(spark, docs)
    return _keep(docs, queries.score_toxic(spark, sf_dir, docs, ROW).filter(F.col("score") < queries.TOXIC_FROM))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is good enough; each row is judged by its own text, null as an empty one."""
    docs = _keyed(spark, docs)
    return _keep(docs, queries.score_good(spark, sf_dir, docs, ROW).filter(F.col("score") >= queries.GOOD_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the least id, null last."""
    docs = _keyed(spark, docs)
    classes = near_duplicate_classes(docs, ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("id"))
    first = docs.select("doc_id", ROW).join(classes, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return _keep(docs, first.select("first.id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out, so that the sources reach their target weights.

    Null is a source like others; empty and null texts have no words and stay out
    unless their source is to be repeated. Rows with equal id, source and size share a decision.
    """
    size = queries.word_count(F.col("text"))
    sized = docs.select(F.col("doc_id").alias("id"), "source", size.alias("size")).checkpoint()
    taken = copy_counts(sized, queries.source_targets(sized)).filter("copies > 0")
    taken = taken.select(F.col("id").alias("__id"), F.col("source").alias("__s"), F.col("size").alias("__z"), F.col("copies").alias("__n"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__s")) & (size == F.col("__z"))
    repeated = docs.join(taken, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    return repeated.select(*docs.columns).drop(ROW)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every row, with its doc_id; null and empty texts have none."""
    return queries.piece_tokens(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` under ``sf_dir`` through all stages."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

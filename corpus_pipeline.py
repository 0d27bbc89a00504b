"""Turns raw documents into tokenized training data, stage by stage.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before kept, and returns a DataFrame, which is written as Parquet and
read again as the next stage's input.

In every stage, a missing text counts as an empty one, rows without a ``doc_id``
are documents like others, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitae.llm import bpe, exact_dedup, mixing, near_dedup, quality
from vitae.llm.tables import written
from vitae.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are of low quality or toxic.

    Rows that repeat an id go if one of them is rejected. Rows without an id stay,
    as does everything while there are too few labels to learn from.
    """
    scores = quality.score_quality(docs, read_table(spark, data_dir, "labels"))
    rejected = scores.where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, so also one of all empty and missing texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates by five-word shingles.

    Texts without words and rows without an id stay.
    """
    dropped = near_dedup.near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words.

    Texts without words may come up to three times or not at all, as others may.
    Every row is mixed on its own, also if it repeats another or has no id.
    """
    same = Window.partitionBy("doc_id", "text_key").orderBy("source")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", F.xxhash64("text").alias("text_key"))
    rows = rows.withColumn("row", F.struct(F.coalesce(F.col("doc_id"), F.lit(-1)), F.col("doc_id").isNull(), "text_key", F.row_number().over(same)))
    rows = written(rows.select("row", "doc"), "mixed-rows")
    mixed = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.source", "doc.text")).where("copies > 0")
    copies = mixed.select(F.col("doc_id").alias("row"), F.explode(F.sequence(F.lit(1), "copies")).alias("nth"))
    return rows.join(copies, "row").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

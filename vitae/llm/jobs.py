"""Corpus jobs: one function of ``(spark, data_dir)`` per operator, over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm import bpe, exact_dedup, filter_audit, language, mixing, near_dedup, personal_data, quality, repeats, toxicity, url_filter, vector_search
from vitae.sources.tables import read_table


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near-duplicates by two-word shingles, and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.tokenize(read_table(spark, data_dir, "documents"), path)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats a 400-byte string, with a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return vector_search.top_scores(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality and toxicity by classifiers that learn from the labelled ones."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's language from its text, markup, address suffix and host."""
    return language.identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: strict matches by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base_spans", lambda s: s.kind)
    counts = [
        F.array_size(F.filter(kinds, lambda kind: kind.eqNullSafe(F.lit(k)))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(personal_data.KINDS)
    ]
    base = F.sha2(personal_data.span_text(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.span_text(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels, chosen by id, is held out to judge the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels, threshold=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, and what each is worth."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

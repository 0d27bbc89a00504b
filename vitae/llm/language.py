"""The language of web pages, from several kinds of evidence.

Byte trigrams give the likelihood of a page's text in each language. Soft
labels from the text alone, summed by group, then tell how languages are
spread over declared markup languages, address suffixes, domains and hosts.
Small groups are smoothed by the larger ones around them, and all evidence
is combined by Bayes' rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.llm.tables import written
from vitae.llm.url_filter import host_and_path

BUCKETS = 8192
#: Groups of pages that tend to share a language.
LEVELS = ("declared", "suffix", "domain", "host")
HIDDEN = re.compile(r"<(script|style|nav|head|footer)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"<[^<>]*>|&#?\w+;")
DECLARED = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", re.IGNORECASE)


def trigrams(text: str) -> np.ndarray:
    """Bucket of each byte trigram of the lower-cased text."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(19)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True):
            if len(text) > 2:
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[:] += np.bincount(trigrams(text), minlength=BUCKETS)
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages of labelled texts and their log trigram shares, from all texts.

    The shares take 32 KB per language, however many texts there are.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = written(known.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "trigrams")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    row = {lang: k for k, lang in enumerate(languages)}
    table = np.full((len(languages), BUCKETS), 0.5, np.float32)
    for r in counts.toLocalIterator():
        table[row[r.lang], r.bucket] += r.n
    return languages, np.log(table / table.sum(axis=1, keepdims=True, dtype=np.float64)).astype(np.float32)


def _judge_texts(shares: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared, chances = [], []
            for html in batch.column("html").to_pylist():
                html = html or ""
                found = DECLARED.search(html)
                declared.append(found[1].lower() if found else None)
                text = " ".join(TAG.sub(" ", HIDDEN.sub(" ", html)).split())
                score = np.zeros(len(shares))
                if len(text) > 2:
                    grams = trigrams(text)
                    # Neighbouring trigrams overlap, so a long text counts as at most 60 independent ones.
                    used = np.bincount(grams, minlength=BUCKETS) / len(grams)
                    score = (shares @ used.astype(np.float32)).astype(np.float64) * min(len(grams) / 3, 60)
                chance = np.exp(score - score.max())
                chances.append(chance / chance.sum())
            columns = [batch.column("page_id"), batch.column("host"), pa.array(declared, pa.string()), pa.array(chances, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "declared", "chances"])

    return run


def identify_languages(pages: DataFrame, docs: DataFrame, strength: float = 5.0) -> DataFrame:
    """One row per page: ``page_id, host, declared, text_language, language, confidence``.

    ``docs`` holds texts with known languages. ``strength`` is how many pages
    the surrounding group counts for when a group is smoothed. A page without
    text is judged by its other evidence; null addresses form a group. Without
    any labelled text the languages are null. Repeated rows give equal
    results, an empty table gives none, and other columns are ignored.
    """
    languages, shares = text_model(docs)
    host = host_and_path(F.col("url"))[0].alias("host")
    page_id = pages.schema["page_id"].dataType.simpleString()
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", host, *[nothing.alias(c) for c in ("declared", "text_language", "language")], F.lit(None).cast("double").alias("confidence"))
    read = pages.select("page_id", host, "html").mapInArrow(_judge_texts(shares), f"page_id {page_id}, host string, declared string, chances array<double>")
    read = read.withColumns({
        "declared": F.coalesce("declared", F.lit("")),
        "suffix": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
    })
    read = written(read, "page-languages")
    # Every group's sum of chances by language, in one pass over the pages.
    groups = F.explode(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("name")) for c in ("all", *LEVELS)])).alias("group")
    counted = read.withColumn("all", F.lit("")).select(groups, "chances").select("group", F.posexplode("chances").alias("at", "chance"))
    sums = counted.groupBy("group", "at").agg(F.sum("chance").alias("chance"))
    sums = sums.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("at", "chance")))["chance"].alias("sums"))
    sums = written(sums.select("group.*", "sums"), "language-sums")
    found = sums.where("level = 'all'").first()
    total = np.array(found.sums if found else np.ones(len(languages))) + 1
    overall = F.lit((total / total.sum()).tolist())

    def smoothed(own, around):
        total = F.aggregate(own, F.lit(0.0), lambda t, x: t + x) + strength
        return F.zip_with(own, around, lambda x, p: (x + strength * p) / total)

    for level in LEVELS:
        read = read.join(sums.where(F.col("level") == level).select(F.col("name").alias(level), F.col("sums").alias(f"{level}_sums")), level)
        # A page's own text does not count twice.
        others = F.zip_with(f"{level}_sums", "chances", lambda x, own: F.greatest(x - own, F.lit(0.0)))
        read = read.withColumn(f"{level}_sums", others)
    priors = smoothed(F.col("host_sums"), smoothed(F.col("domain_sums"), overall))
    # Declared language and suffix count by how far they shift the overall shares.
    scores = F.transform(overall, lambda p: -2 * F.log(p))
    for evidence in (F.col("chances"), priors, smoothed(F.col("declared_sums"), overall), smoothed(F.col("suffix_sums"), overall)):
        scores = F.zip_with(scores, evidence, lambda s, e: s + F.log(e + 1e-12))
    read = read.withColumn("scores", scores)
    best = F.array_max("scores")
    weight = F.aggregate("scores", F.lit(0.0), lambda t, x: t + F.exp(x - best))
    names = F.lit(languages)
    return read.select(
        "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"),
        F.element_at(names, F.array_position("chances", F.array_max("chances")).cast("int")).alias("text_language"),
        F.element_at(names, F.array_position("scores", best).cast("int")).alias("language"),
        (1 / weight).alias("confidence"),
    )

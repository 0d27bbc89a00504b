"""Judging page addresses by host and path rules and a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of an address in one
pass. A term counts only where no letter or digit touches it, so ``sex`` does
not match in ``essex``. One strict term or two different soft ones reject.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address on their own.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "nude", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that reject an address if at least two different ones occur.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "coupon", "crack", "dating", "deal", "farm", "free", "jackpot", "keygen",
    "loan", "lottery", "pharmacy", "pills", "poker", "prize", "promo", "slots", "torrent", "track", "win",
)
#: Verdicts by host and path prefix; a rule also holds for all subdomains of its host.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of an address; empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        at, _, rest = text.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _count_terms(strict: tuple[str, ...], soft: tuple[str, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for kind, words in enumerate((strict, soft)):
            for word in words:
                terms.add_word(word, (kind, word))
        terms.make_automaton()
        for batch in batches:
            hits = ([], [])
            for url in batch.column("url").to_pylist():
                text = (url or "").lower()
                found = (set(), set())
                for end, (kind, word) in terms.iter(text):
                    start = end - len(word)
                    if not text[end + 1 : end + 2].isalnum() and not (start >= 0 and text[start].isalnum()):
                        found[kind].add(word)
                for kind in (0, 1):
                    hits[kind].append(len(found[kind]))
            columns = [batch.column("page_id"), batch.column("url"), *(pa.array(h, pa.int32()) for h in hits)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "strict_terms", "soft_terms"])

    return count


def judge_urls(
    pages: DataFrame, rules=RULES, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, strict_terms, soft_terms``.

    The longest fitting rule decides; without one, the vocabulary does. The
    term columns count different terms. A null address has an empty host and
    path and is allowed. Repeated rows are judged alike, an empty table gives
    no rows, and other columns are ignored.
    """
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, strict_terms int, soft_terms int"
    counted = pages.select("page_id", "url").mapInArrow(_count_terms(strict, soft), schema)
    host, path = host_and_path(F.col("url"))
    placed = counted.select("page_id", host.alias("host"), path.alias("path"), "strict_terms", "soft_terms")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    bad = (F.col("strict_terms") > 0) | (F.col("soft_terms") >= soft_limit)
    by_terms = F.when(bad, "block").otherwise("allow")
    return placed.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms).alias("verdict"), "strict_terms", "soft_terms"
    )

"""Finding personal data with patterns, weak labels and a trained span classifier.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Looser patterns propose further spans, such as phone numbers without a
country code or spelled-out addresses. Three labelers vote on every span: its
shape, lists of known parts, and the words before it. Expectation
maximisation estimates how far each labeler can be trusted, and a classifier
learned from the resulting labels decides which looser spans to add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitae.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits matches as a whole or not at all, so each is tried from its start only.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?(?:\[at\]|\(at\)| at ) ?[A-Za-z0-9-]{1,64}(?: ?(?:\[dot\]|\(dot\)| dot |\.) ?[A-Za-z]{2,10})+\b"),
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
}
#: Words that announce each kind of data.
CONTEXT = {
    "email": ("contact", "e-mail", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "server"),
    "card": ("card", "credit", "mastercard", "payment", "visa"),
    "phone": ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
}
#: Words that announce other numbers.
OTHER = ("id", "invoice", "isbn", "no", "number", "order", "page", "serial", "version")
DOMAIN_ENDS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
SPAN = "struct<kind: int, start: int, end: int, base: boolean, shape: int, listed: int, context: int, size: int>"


def luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ signs so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all strict matches, in order."""
    found = [(s, 0, e) for s, e in emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _votes(text: str, start: int, kind: int, end: int, base: bool) -> dict:
    """The labelers' votes on a span: 1 for, -1 against, 0 if they cannot tell."""
    span, name = text[start:end], KINDS[kind]
    before = re.findall(r"[a-z-]+", text[max(0, start - 40) : start].lower())[-4:]
    context = 1 if set(before) & set(CONTEXT[name]) else -1 if set(before) & set(OTHER) else 0
    if name == "email":
        listed = 1 if span.rpartition(".")[2].rpartition(" ")[2].lower() in DOMAIN_ENDS else 0
    elif name == "ip":
        listed = -1 if span.startswith(("0.", "127.", "255.")) else 1
    elif name == "card":
        listed = 1 if span[0] in "3456" else -1
    else:
        listed = -1 if re.sub(r"\D", "", span)[:3] in ("000", "123", "999") else 0
    return {"kind": kind, "start": start, "end": end, "base": base, "shape": 1 if base else 0, "listed": listed, "context": context, "size": min((end - start) // 4, 15)}


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [(n, pa.bool_() if n == "base" else pa.int32()) for n in ("kind", "start", "end", "base", "shape", "listed", "context", "size")]
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            base = base_spans(text)
            spans = [_votes(text, s, k, e, True) for s, k, e in base]
            for name, pattern in LOOSE.items():
                for m in pattern.finditer(text):
                    if not any(s < m.end() and m.start() < e for s, _, e in base):
                        spans.append(_votes(text, m.start(), KINDS.index(name), m.end(), False))
            rows.append(spans)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.struct(fields)))], ["doc_id", "spans"])


def labeler_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each vote pattern marks real data, by expectation maximisation.

    ``votes`` holds a row per pattern with a column per labeler, ``counts`` how
    many spans show it. Each labeler has its own vote rates on real and on
    other spans, estimated along with the share of real ones.
    """
    real = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for k, chance in enumerate((1 - real, real)):
            weight = counts * chance
            score[k] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                rates = np.array([weight[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                score[k] += np.log(rates / rates.sum())[labeler + 1]
        real = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return real


def span_classifier(patterns: list, least: float = 0.5) -> set[tuple]:
    """The patterns ``(kind, shape, listed, context, size)`` of loose spans that count as personal data."""
    if not patterns:
        return set()
    rows = np.array([[p.kind, p.shape, p.listed, p.context, p.size] for p in patterns])
    counts = np.array([p.n for p in patterns], float)
    real = np.zeros(len(rows))
    for kind in set(rows[:, 0]):
        own = rows[:, 0] == kind
        real[own] = labeler_posteriors(rows[own, 1:4], counts[own])
    columns = [rows[:, i] == v for i in range(5) for v in np.unique(rows[:, i])]
    x = np.c_[np.array(columns, float).T, np.ones(len(rows))]
    weights, share = np.zeros(x.shape[1]), np.log1p(counts)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (share * (chance - real)) + 0.1 * weights)
    return {tuple(r) for r, score in zip(rows.tolist(), x @ weights, strict=True) if 1 / (1 + np.exp(-score)) >= least}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, spans, base_spans``, each an array of ``(start, kind, end)`` in order.

    ``kind`` counts in the order of ``KINDS``; offsets are code points with an
    exclusive end. ``base_spans`` holds the strict matches, which ``spans``
    always includes. A null text is empty, repeated rows give equal results,
    an empty table gives none; other columns are ignored.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<{SPAN}>"
    proposed = written(docs.select("doc_id", "text").mapInArrow(_propose, schema), "spans")
    pattern = ["kind", "shape", "listed", "context", "size"]
    # At most 4 kinds x 27 votes x 16 sizes.
    seen = proposed.select(F.inline("spans")).groupBy(*pattern).agg(F.count(F.lit(1)).alias("n")).orderBy(*pattern).collect()
    accepted = ["/".join(map(str, p)) for p in sorted(span_classifier(seen))]

    def listed(keep):
        chosen = F.filter("spans", keep)
        return F.array_sort(F.transform(chosen, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))))

    def real(s):
        return s.base | F.concat_ws("/", *[s[c].cast("string") for c in pattern]).isin(accepted)

    return proposed.select("doc_id", listed(real).alias("spans"), listed(lambda s: s.base).alias("base_spans"))


def span_text(spans) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")

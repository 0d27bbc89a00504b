"""Classifiers of quality and toxicity for documents, co-trained on texts and on metadata.

Two logistic models see different views of a document: the byte trigrams of
its text, and its source, language and length. In each round, either labels
the unlabelled documents that it is sure about for the other. Both scores are
then calibrated and combined on labelled documents held back from training.
Toxicity is learned in the same way, but a few words can decide it, so its
text model also sees how words begin.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.llm.hashing import slices

TEXT_FEATURES, META_FEATURES = 8192, 1024
#: Together with the trigrams, these fill 16 bits.
WORD_FEATURES = 65536 - TEXT_FEATURES
#: Bytes of the shortest and the longest word beginning.
SHORTEST, LONGEST = 3, 10
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Features summed at a time while fitting.
PART = 1 << 20
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def text_view(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of a text and the roots of their shares."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    counts = np.bincount((code * np.uint32(2654435761)) >> np.uint32(19), minlength=TEXT_FEATURES)
    at = np.flatnonzero(counts)
    return at, np.sqrt(counts[at] / len(code))


def wording_view(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of ``text_view``, followed by hashed word beginnings of the lower-cased text."""
    at, values = text_view(text)
    data = np.frombuffer((text or "").lower().encode() + b" " * LONGEST, np.uint8)
    inside = IN_WORD[data]
    place = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(place):
        return at, values
    words, code, found = len(place), np.zeros(len(place), np.uint32), []
    for k in range(LONGEST):
        longer = inside[place + k]
        place, code = place[longer], code[longer]
        code = (code ^ data[place + k]) * np.uint32(2654435761)
        code ^= code >> np.uint32(15)
        if k + 1 >= SHORTEST:
            found.append(code % np.uint32(WORD_FEATURES))
    counts = np.bincount(np.concatenate(found), minlength=WORD_FEATURES)
    used = np.flatnonzero(counts)
    return np.r_[at, used + TEXT_FEATURES], np.r_[values, np.sqrt(counts[used] / words)]


def metadata_view(source, lang, n_chars) -> tuple[np.ndarray, np.ndarray]:
    """Hashed source, language and magnitude of the length."""
    size = "" if n_chars is None else int(max(n_chars, 0)).bit_length()
    names = (f"source={source}", f"lang={lang}", f"size={size}")
    return np.array([zlib.crc32(n.encode()) % META_FEATURES for n in names]), np.full(3, 0.58)


class LogisticView:
    """Logistic regression on one view, fitted by adaptive gradient steps.

    With ``contrast``, features count by how far their use differs between the
    classes, so that many rare features do not drown the few that matter.
    """

    def __init__(self, features: int, contrast: bool = False):
        self.weights, self.bias, self.contrast = np.zeros(features), 0.0, contrast

    def fit(self, rows: list, labels: np.ndarray, steps: int = 80) -> LogisticView:
        at, values = (np.concatenate(part) for part in zip(*rows, strict=True))
        values = values.astype(np.float32)
        row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[0]) for r in rows])
        # Features are summed in parts, so that few of them need wide numbers at a time.
        parts = [slice(k, k + PART) for k in range(0, len(at), PART)]
        scale = self._contrast(at, values, row, labels, parts) if self.contrast else None
        if scale is not None:
            for p in parts:
                values[p] *= scale[at[p]]
        self.weights, self.bias, seen, seen_bias = np.zeros_like(self.weights), 0.0, 1e-6, 1e-6
        for _ in range(steps):
            score = sum(np.bincount(row[p], values[p] * self.weights[at[p]], len(rows)) for p in parts) + self.bias
            miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
            slope = sum(np.bincount(at[p], values[p] * miss[row[p]], len(self.weights)) for p in parts) / len(rows) + 1e-6 * self.weights
            seen, seen_bias = seen * 0.9 + slope**2 * 0.1 + 1e-12, seen_bias * 0.9 + miss.mean() ** 2 * 0.1
            self.weights -= 0.3 * slope / np.sqrt(seen)
            self.bias -= 0.05 * miss.mean() / np.sqrt(seen_bias)
        if scale is not None:
            self.weights *= scale
        return self

    def _contrast(self, at: np.ndarray, values: np.ndarray, row: np.ndarray, labels: np.ndarray, parts: list[slice], prior: float = 25.0) -> np.ndarray:
        """Log ratio of each feature's mean share in both classes, smoothed by ``prior`` average documents."""
        shares = [sum(np.bincount(at[p], values[p] ** 2 * (labels[row[p]] == k), len(self.weights)) for p in parts) for k in (0, 1)]
        usual = sum(shares) / len(labels) + 1e-9
        none, some = (np.log((s + prior * usual) / ((labels == k).sum() + prior)) for k, s in enumerate(shares))
        return some - none

    def score(self, row: tuple[np.ndarray, np.ndarray]) -> float:
        return float(self.weights[row[0]] @ row[1] + self.bias)


def _calibration(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of ``labels`` on the columns of ``scores`` and 1, by Newton steps."""
    x, weights = np.c_[scores, np.ones(len(scores))], np.zeros(scores.shape[1] + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (chance - labels) + 0.1 * weights)
    return weights


def co_train(models: list[LogisticView], views: list[tuple[list, list]], labels: np.ndarray, rounds: int = 3, sure: float = 0.95):
    """Fit a model to each view. ``views``: per view, the rows of labelled and of unlabelled documents.

    Returns the two models and the weights that combine their calibrated scores.
    """
    held = np.arange(len(labels)) % 4 == 0
    lent: list[dict[int, float]] = [{}, {}]
    for _ in range(rounds):
        for k, (labelled, pool) in enumerate(views):
            rows = [r for r, h in zip(labelled, held, strict=True) if not h] + [pool[i] for i in lent[k]]
            models[k].fit(rows, np.r_[labels[~held], [*lent[k].values()]])
        for k, (labelled, pool) in enumerate(views):
            own = np.array([[models[k].score(r)] for r, h in zip(labelled, held, strict=True) if h])
            scale = _calibration(own, labels[held])
            for i, row in enumerate(pool):
                chance = 1 / (1 + np.exp(-np.clip(scale[0] * models[k].score(row) + scale[1], -30, 30)))
                if max(chance, 1 - chance) >= sure:
                    lent[1 - k][i] = float(chance > 0.5)
    held_rows = [[r for r, h in zip(labelled, held, strict=True) if h] for labelled, _ in views]
    scores = np.array([[m.score(r) for m, r in zip(models, pair, strict=True)] for pair in zip(*held_rows, strict=True)])
    return models, _calibration(scores, labels[held])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for doc in batch.to_pylist():
            at, values = wording_view(doc["text"])
            rows.append({"at": at.astype("<u2").tobytes(), "share": values.astype("<f4").tobytes()} | {c: doc[c] for c in ("quality", "toxic", "lang", "source", "n_chars")})
        types = [("at", pa.binary()), ("share", pa.binary()), ("quality", pa.int32()), ("toxic", pa.int32()), ("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int64())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(types))


def _learn(label: str, text: LogisticView, rows: list):
    """Co-train on the sampled ``rows``; those without the label are the unlabelled ones."""
    views = [([], []), ([], [])]
    truth = []
    for r in rows:
        unknown = int(r[label] is None)
        at, share = np.frombuffer(r["at"], "<u2"), np.frombuffer(r["share"], "<f4")
        end = np.searchsorted(at, len(text.weights))
        views[0][unknown].append((at[:end], share[:end]))
        views[1][unknown].append(metadata_view(r.source, r.lang, r.n_chars))
        truth += [] if unknown else [float(r[label] > 0)]
    truth = np.array(truth)
    return co_train([text, LogisticView(META_FEATURES)], views, truth) if len(truth) >= 20 and 0 < truth.sum() < len(truth) else None


def train_classifiers(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, max_pool: int = 4000) -> list:
    """Co-train on at most ``max_labelled`` labelled and ``max_pool`` other documents, chosen by a hash of their ids.

    Returns what was learned about quality and about toxicity, each ``None`` if
    fewer than 20 documents with that label, or only one class, are found.
    """
    known = labels.where("doc_id is not null and (quality is not null or toxic is not null)")
    known = known.groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in ("quality", "toxic")])
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    others = docs.select("doc_id").join(labels, "doc_id", "left_anti").where("doc_id is not null")
    nothing = F.lit(None).cast("int")
    others = others.orderBy(F.xxhash64("doc_id")).limit(max_pool).select("doc_id", nothing.alias("quality"), nothing.alias("toxic"))
    # Both parts are bounded by the parameters.
    sample = docs.select(*COLUMNS).join(F.broadcast(chosen.union(others)), "doc_id").select("text", "lang", "source", F.col("n_chars").cast("long"), "quality", "toxic")
    schema = "at binary, share binary, quality int, toxic int, lang string, source string, n_chars long"
    rows = sample.mapInArrow(_features, schema).collect()
    return [
        _learn("quality", LogisticView(TEXT_FEATURES), rows),
        _learn("toxic", LogisticView(TEXT_FEATURES + WORD_FEATURES, contrast=True), rows),
    ]


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id, text_score, metadata_score, quality, kept, toxicity, toxic``.

    ``quality`` is the probability that the document is a good one, and
    ``toxicity`` that it is ``toxic``, which holds from one half. ``kept`` are
    the documents whose quality reaches ``least`` and that are not toxic. The
    models learn from a bounded sample, see ``train_classifiers``; every whole
    text is scored. Null fields are values of their own and a null text is
    empty. What too few labels tell about has null scores and rejects nothing.
    Other columns are ignored.
    """
    good, bad = train_classifiers(docs, labels)

    def judge(trained, texts: Iterable, metadata: list) -> tuple[np.ndarray, np.ndarray]:
        (text, meta), weights = trained
        scores = np.array([[text.score(t), meta.score(m)] for t, m in zip(texts, metadata, strict=True)]).reshape(-1, 2)
        return scores, 1 / (1 + np.exp(-np.clip(scores @ weights[:2] + weights[2], -30, 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            of = {c: batch.column(c).to_pylist() for c in COLUMNS[1:]}
            metadata = [metadata_view(*m) for m in zip(of["source"], of["lang"], of["n_chars"], strict=True)]
            kept, toxic = np.ones(len(metadata), bool), np.zeros(len(metadata), bool)
            text_score = metadata_score = quality = toxicity = pa.nulls(len(metadata), pa.float64())
            if good:
                scores, quality = judge(good, map(text_view, of["text"]), metadata)
                text_score, metadata_score, kept = scores[:, 0], scores[:, 1], quality >= least
            if bad:
                toxicity = judge(bad, map(wording_view, of["text"]), metadata)[1]
                toxic = toxicity >= 0.5
            columns = [text_score, metadata_score, quality, kept & ~toxic, toxicity, toxic]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)],
                ["doc_id", "text_score", "metadata_score", "quality", "kept", "toxicity", "toxic"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, text_score double, metadata_score double, quality double, kept boolean, toxicity double, toxic boolean"
    return docs.select(*COLUMNS).mapInArrow(run, schema)

"""Toxic documents, told by how much shorter a dictionary of toxic wording makes them.

Two zstandard dictionaries are trained, one on ordinary and one on toxic
documents. They begin with the same ordinary text, so that only wording which is
typical of toxic documents makes a difference: the toxic one ends in it. A text is
cut into short windows, and each is compressed with both. How often and how far the
toxic dictionary wins decides, by thresholds calibrated on labelled documents that
neither dictionary has seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A window ends with the word that holds its 40th byte, or 24 bytes later.
WINDOW = re.compile(rb"(?s).{1,40}[^ ]{0,24}")
SPACES = re.compile(rb"[\x20\x09-\x0D]+")
#: Bytes of ordinary text in both dictionaries, and most phrases in the toxic one.
ORDINARY_BYTES, PHRASES = 8192, 200
#: Bytes of the shortest and the longest word beginning in the toxic dictionary, with the space before it.
SHORTEST, LONGEST = 5, 12
#: A phrase counts against the ordinary documents that hold it this many times.
CAUTION = 50
#: Put after each window: zstandard looks for nothing in a block's last bytes, and stores a block that shrinks too little as it is.
ROOM = b" " * 16
#: Documents of a class to learn from at least.
FEWEST = 8


def windows(text: str | None) -> list[bytes]:
    """The whole text in lower case, cut into short pieces."""
    return WINDOW.findall(b" " + SPACES.sub(b" ", (text or "").lower().encode()))


def word_starts(text: str | None) -> set[bytes]:
    words = {b" " + word for word in (text or "").lower().encode().split()}
    return {word[:k] for word in words for k in range(SHORTEST, min(len(word), LONGEST) + 1)}


def typical_phrases(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Word beginnings that cover the toxic documents and few ordinary ones, the best first.

    A document counts until five chosen phrases cover it.
    """
    own = [word_starts(text) for text in toxic]
    used = Counter(start for starts in own for start in starts)
    shared = {start for start, n in used.items() if n >= 3}
    elsewhere = Counter(start for text in ordinary for start in word_starts(text) & shared)
    gain = {start: used[start] - CAUTION * len(toxic) / len(ordinary) * elsewhere[start] for start in shared}
    gain = {start: value for start, value in gain.items() if value > 1}
    holders = defaultdict(list)
    for k, starts in enumerate(own):
        for start in starts & gain.keys():
            holders[start].append(k)
    chosen, covered = [], Counter()
    while gain and len(chosen) < PHRASES:
        best = max(gain, key=lambda start: (gain[start], len(start), start))
        if gain.pop(best) < max(2, len(toxic) / 100):
            break
        chosen.append(best)
        for k in range(SHORTEST, len(best)):
            gain.pop(best[:k], None)
        for k in holders[best]:
            covered[k] += 1
            if covered[k] == 5:
                for start in own[k] & gain.keys():
                    gain[start] -= 1
    return chosen


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """(ordinary, toxic) dictionary contents of equal length."""
    pieces = [window for text in ordinary for window in windows(text)]
    order = np.random.default_rng(0).permutation(len(pieces))[: ORDINARY_BYTES // 40]
    common = b"".join(pieces[k] for k in order)
    # What comes last costs least to refer to, so the best phrases do.
    phrases = b"\n".join(reversed(typical_phrases(toxic, ordinary)))
    return common + b"\n" * (len(phrases) + 16), common + phrases + b"\n" * 16


@lru_cache(maxsize=2)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=6)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)


def window_savings(text: str | None, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per window, the bytes that the toxic dictionary saves against the ordinary one."""
    ordinary, toxic = (_compressor(content).compress for content in dictionaries)
    return np.array([len(ordinary(window)) - len(toxic(window)) for window in (w + ROOM for w in windows(text))], float)


def _evidence(savings: np.ndarray) -> list[float]:
    """How often the toxic dictionary wins by so many bytes, in all and for the length."""
    wins = (savings[:, None] >= [1, 2, 3, 4, 5, 6, 8]).sum(0)
    return [savings.mean(), savings.max(), *np.log1p(wins), *np.log((0.3 + wins) / len(savings))]


class ToxicityModel:
    """Both dictionaries and the weights that turn window savings into a probability.

    ``share`` is the share of toxic documents to expect. With fewer than eight
    documents of either class, every text scores ``share``.
    """

    def __init__(self, toxic: list[str], ordinary: list[str], share: float):
        self.share, self.dictionaries = share, None
        if min(len(toxic), len(ordinary)) < FEWEST:
            return
        held = [len(texts) // 4 for texts in (toxic, ordinary)]
        self.dictionaries = train_dictionaries(toxic[held[0] :], ordinary[held[1] :])
        rows = np.array([_evidence(window_savings(text, self.dictionaries)) for text in toxic[: held[0]] + ordinary[: held[1]]])
        labels = np.repeat([1.0, 0.0], held)
        self.mean, self.spread = rows.mean(0), rows.std(0) + 1e-6
        x = np.c_[(rows - self.mean) / self.spread, np.ones(len(rows))]
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(curve, x.T @ (chance - labels) + 0.1 * self.weights)
        # The sample holds another share of toxic documents than the labels.
        self.weights[-1] += np.log(share / (1 - share)) - np.log(held[0] / held[1])

    def score(self, text: str | None) -> float:
        """The probability that ``text`` is toxic."""
        if self.dictionaries is None:
            return self.share
        evidence = (np.array(_evidence(window_savings(text, self.dictionaries))) - self.mean) / self.spread
        return float(1 / (1 + np.exp(-np.clip(evidence @ self.weights[:-1] + self.weights[-1], -30, 30))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_docs: int = 2000, ordinary_docs: int = 4000, max_bytes: int = 32768) -> ToxicityModel:
    """A model fitted on a sample of the labelled documents.

    The sample has at most ``toxic_docs`` and ``ordinary_docs`` documents, picked by
    a hash of their ids; among these, texts over ``max_bytes`` are not learned from.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    picked = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((1, toxic_docs), (0, ordinary_docs))]
    # The limits bound what is broadcast, and with the length what is collected.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows = texts.where(F.octet_length("text") <= max_bytes).dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: zlib.crc32(str(r["doc_id"]).encode() + b" "))
    found = [[r["text"] for r in rows if r["toxic"] == k] for k in (1, 0)]
    return ToxicityModel(*found, counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row's whole text.

    ``predicted`` is 1 from ``threshold`` on. Only texts are scored; ``labels``
    (``doc_id, toxic``) teach the model, a document with unequal labels as toxic. A
    missing text counts as empty, repeated rows score alike, an empty table gives no
    rows, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                scores = np.array([model.value.score(text) for text in part["text"].to_pylist()], float)
                predicted = pa.array((scores >= threshold).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)

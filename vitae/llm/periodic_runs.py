"""Stretches of words that repeat with a fixed period, found from maximal pairs.

A run with period q is one phrase of q words said over and over. Its start and
the word q further on begin the same words up to the run's end, with different
words to their left: a maximal pair. The reverse holds too. If the two places of a
maximal pair are close enough for what they share, they bound a run, and nothing
has to be extended.

The pairs come from the tree of common prefixes of all word suffixes, bottom up.
A node keeps its places in text order, with the left word of each as its class.
When two nodes meet, only neighbours of different classes are compared: a place in
between would be closer and share no less. The smaller node is merged into the
larger. Only suffixes that can bound a run enter the tree: their first words recur
in the same text, after a different left word and near enough.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text whose words are looked at together; a longer text is taken alone.
TOGETHER = 1 << 21
#: Bytes of text split into words at a time.
PIECE = 1 << 20
WORD_END = re.compile(rb"[\x20\x09-\x0D]")
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def number_words(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The words of ``text`` as numbers; new words are added to ``numbers``."""
    found, at = [], 0
    while at < len(text):
        end = WORD_END.search(text, at + PIECE)
        end = end.start() if end else len(text)
        words = text[at:end].split()
        for word in dict.fromkeys(words):
            numbers.setdefault(word, len(numbers))
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def _common_starts(words: np.ndarray, room: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``size`` words recur, by those words and then in text order, and their group.

    Different words can share a hash, which adds places but loses none.
    """
    at = np.flatnonzero(room >= size)
    code = np.zeros(len(at), np.uint64)
    for k in range(size):
        code = (code ^ words[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    order = np.argsort(code, kind="stable")
    starts = _group_starts(code[order])
    sizes = np.diff(np.r_[starts, len(order)])
    group = np.repeat(np.arange(len(starts)), sizes)
    often = sizes[group] > 1
    return at[order[often]], group[often]


def _suffix_order(words: np.ndarray, places: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of their suffixes, and how many words each shares with the one before.

    Prefix doubling over the stretches of text that the places reach; every
    stretch ends in a word of its own.
    """
    reach = np.zeros(len(words) + 1, np.int64)
    np.add.at(reach, places, 1)
    np.add.at(reach, places + room, -1)
    used = np.cumsum(reach[:-1]) > 0
    closing = used & ~np.r_[used[1:], False]
    slot = np.cumsum(used) - 1 + np.cumsum(closing) - closing
    size = int(used.sum() + closing.sum())
    text = np.full(size, -1, np.int64)
    text[slot[used]] = words[used]
    ends = np.flatnonzero(text < 0)
    text[ends] = words.max() + 1 + np.arange(len(ends))
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    at = slot[places]
    while len(np.unique(ranks[-1][at])) < len(at):
        step, rank = 1 << (len(ranks) - 1), ranks[-1].astype(np.int64)
        pair = rank * (size + 1)
        pair[: size - step] += rank[step:] + 1
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1][at])
    ordered = at[order]
    a, b = ordered[:-1].copy(), ordered[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        inside = np.maximum(a, b) < size
        same = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
        step = same.astype(np.int64) << k
        shared, a, b = shared + step, a + step, b + step
    return places[order], np.r_[0, shared]


def _maximal_pairs(places: list[int], shared: list[int], left: list[int], fits) -> Iterator[tuple[int, int, int]]:
    """``(first place, distance, shared words)`` of the neighbouring maximal pairs below one node."""
    nodes, links = [], []
    for k, place in enumerate(places):
        node, after = [place], shared[k + 1] if k + 1 < len(places) else -1
        while links and links[-1] >= after:
            other, depth = nodes.pop(), links.pop()
            small, large = sorted((node, other), key=len)
            for p, lower, upper in zip(small, [-1, *small], [*small[1:], math.inf]):
                i = bisect_left(large, p)
                for q in large[max(i - 1, 0) : i + 1]:
                    if lower < q < upper and left[p] != left[q] and fits(abs(p - q), depth):
                        yield min(p, q), abs(p - q), depth
            for p in small:
                insort(large, p)
            node = large
        nodes.append(node)
        links.append(after)


def find_runs(words: np.ndarray, texts: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """``(start, length, period)`` of every run, by start, then period.

    ``words`` numbers the words of several texts, one after the other; ``texts``
    holds where each text ends. A run lies inside one text.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)

    def fits(period, depth):
        return depth >= (min_exponent - 1) * period and depth + period >= min_length

    size = min(max((min_exponent - 1) * q, min_length - q, 1) for q in range(1, min_length + 1))
    lengths = np.diff(np.r_[0, texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    room = texts[owner] - np.arange(len(words))
    # The same word in two texts gets two numbers, so nothing is shared across texts.
    words = words * len(texts) + owner
    left = np.r_[-1, words[:-1]]
    left[(texts - lengths)[lengths > 0]] = -1
    places, group = _common_starts(words, room, size)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # Words shared by two places recur all along, so no more are shared than up to the next that does not.
    single = np.ones(len(words), bool)
    single[places] = False
    single = np.flatnonzero(single)
    room = single[np.searchsorted(single, places)] + size - 1 - places
    starts = _group_starts(group)
    gaps = np.r_[0, np.diff(places)]
    gaps[starts] = len(words)
    varied = np.minimum.reduceat(left[places], starts) != np.maximum.reduceat(left[places], starts)
    near = np.maximum.reduceat(room, starts) >= (min_exponent - 1) * np.minimum.reduceat(gaps, starts)
    chosen = np.repeat(varied & near, np.diff(np.r_[starts, len(group)]))
    if not chosen.any():
        return np.zeros((0, 3), np.int64)
    places, shared = _suffix_order(words, places[chosen], room[chosen])
    found = []
    bounds = np.r_[np.flatnonzero(shared < size), len(places)]
    lefts = left[places]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1 and (lefts[a:b] != lefts[a]).any():
            node = places[a:b].tolist()
            found += _maximal_pairs(node, shared[a:b].tolist(), dict(zip(node, lefts[a:b].tolist())), fits)
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = np.c_[runs[:, 0], runs[:, 1] + runs[:, 2], runs[:, 1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _judge(texts: list[bytes], min_length: int, min_exponent: int) -> Iterator[tuple[list[dict], str]]:
    numbers: dict[bytes, int] = {}
    parts = [number_words(text, numbers) for text in texts]
    ends = np.cumsum([len(p) for p in parts])
    words = np.concatenate(parts)
    runs = find_runs(words, ends, min_length, min_exponent)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats[:-1]) == 0
    names = list(numbers)
    first = np.searchsorted(runs[:, 0], np.r_[0, ends])
    for k, text in enumerate(texts):
        a, b = ends[k] - len(parts[k]), ends[k]
        own = runs[first[k] : first[k + 1]] - [a, 0, 0]
        once = b" ".join(map(names.__getitem__, parts[k][kept[a:b]].tolist()))
        yield [dict(zip(("start", "length", "period"), r)) for r in own.tolist()], once.decode()


def collapse_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every row's whole text.

    Words are separated by ASCII white space. A run is a stretch of words with
    smallest period ``period``, at least ``min_length`` words and ``min_exponent``
    periods long, that no neighbouring word extends. ``collapsed`` holds the words
    outside runs and the first period of each run, joined by single spaces. A
    missing or empty text has no words, no runs and an empty result. Repeated rows
    are judged one by one, a null id stays null, and other columns are ignored.
    ``min_exponent`` must be at least 3 and ``min_length`` at least 1.
    """
    if min_exponent < 3 or min_length < 1:
        raise ValueError("runs need at least 3 periods and 1 word")
    id_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, runs array<{RUN}>, collapsed string"

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TOGETHER, "right")))
                part = batch.slice(at, end - at)
                runs, texts = zip(*_judge([(t or "").encode() for t in part["text"].to_pylist()], min_length, min_exponent))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(runs, run_type), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])
                at = end

    return docs.select("doc_id", "text").mapInArrow(judge, schema)

"""Removing long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes belongs to the smallest hash of the short
strings in it, so equal windows meet under one key. Neighbouring windows with
the same key form a segment. Segments that are equal as a whole settle their
windows by counting. Of the others, those that share enough bytes around the
key with another segment, such as the edges of a repeated passage, go by key
into run-length compressed Burrows-Wheeler indexes: matches between neighbours
in suffix order are stored only where the transform starts or ends a run, and
the matching statistics of all other positions follow from these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.llm.hashing import RangeHashes, chunks, slices
from vitae.llm.tables import written

GRAM = 48
#: Bytes that one index holds, few enough to be sorted in a core's cache, and segments of one key that may share it.
INDEX_BYTES, INDEX_SEGMENTS = 1 << 16, 2000
#: Windows of a long text that are hashed at a time.
PIECE = 1 << 20


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by their start."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def segments(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Segments of window starts with a common key: ``text, first, last, key, digest, before, after, inner``.

    ``first`` and ``last`` are byte offsets in the text of number ``text``;
    the segment's windows cover ``first`` up to ``last + length``. ``inner``
    tells whether the smallest hash occurs at several places of the segment,
    without which no two of its own windows can be equal. A window reaches far
    to one side of its key at least, so windows of two segments can only be
    equal if the segments share ``before``, the hash of the key and the bytes
    that precede it, or ``after``; either is 0 where the segment ends earlier.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    offsets = np.r_[0, np.cumsum(sizes)]
    counts = np.maximum(sizes - length + 1, 0)
    if not counts.sum():
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "key", "digest", "before", "after", "inner")}
    width = length - GRAM + 1
    hashes = RangeHashes(data)
    grams = hashes.of_all(GRAM)
    # The low bits hold the place, counted from either end, to find the first and last smallest hash.
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    left = (sliding_minima((grams & ~low) | place, width) & low).astype(np.int64)
    right = (low - (sliding_minima((grams & ~low) | (low - place), width) & low)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts) + offsets[text]
    left, right = left[start], right[start]
    keys = grams[left]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]
    run = np.flatnonzero(new)[np.cumsum(new) - 1]
    new |= (np.arange(len(text)) - run) % width == 0
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(text)] - 1
    side, place = (length - GRAM + 1) // 2, left[first]
    before, after = np.zeros(len(first), np.uint64), np.zeros(len(first), np.uint64)
    fits = place - side >= start[first]
    before[fits] = hashes.of(place[fits] - side, place[fits] + GRAM)
    fits = place + GRAM + side <= start[last] + length
    after[fits] = hashes.of(place[fits], place[fits] + GRAM + side)
    return {
        "text": text[first],
        "first": start[first] - offsets[text[first]],
        "last": start[last] - offsets[text[first]],
        "key": keys[first].view(np.int64),
        "digest": hashes.of(start[first], start[last] + length).view(np.int64),
        "before": before.view(np.int64),
        "after": after.view(np.int64),
        "inner": np.logical_or.reduceat((left != right) | (left != left[run]), first),
    }


class RunLengthIndex:
    """Matching statistics of a text collection with itself, stored by runs of its transform."""

    def __init__(self, data: np.ndarray, length: int):
        """``data``: segments without repeats for windows of ``length`` bytes, each followed by the byte 255."""
        order, hashes = self._suffix_order(data), RangeHashes(data)
        # The first suffix follows nothing, so it is a run of its own.
        before = np.where(order == 0, -1, data[order - 1].astype(np.int16))
        change = np.flatnonzero(before[1:] != before[:-1]) + 1
        heads, tails = np.r_[0, change], np.r_[change - 1, len(order) - 1]
        # A segment is shorter than two windows, and a match reaches into two neighbouring segments at most.
        bits = (4 * length).bit_length()
        self.samples = []
        for rows, side, edge in ((heads[1:], -1, order[0]), (tails[:-1], 1, order[-1])):
            match = self._common(hashes, order[rows], order[rows + side], len(data), bits)
            at, match = np.r_[order[rows], edge], np.r_[match, 0]
            by_place = np.argsort(at)
            self.samples.append((at[by_place], match[by_place]))

    @staticmethod
    def _suffix_order(data: np.ndarray) -> np.ndarray:
        size = len(data)
        padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
        word = np.zeros(size, np.uint64)
        for k in range(8):
            word = (word << np.uint64(8)) | padded[k : k + size]
        step = 8
        while True:
            order = np.argsort(word)
            ordered = word[order]
            rank = np.empty(size, np.uint64)
            rank[order] = np.cumsum(np.r_[np.uint64(1), (ordered[1:] != ordered[:-1]).astype(np.uint64)])
            if rank[order[-1]] == size or step >= size:
                return order
            after = np.zeros(size, np.uint64)
            after[: size - step] = rank[step:]
            word = (rank << np.uint64(32)) | after
            step *= 2

    @staticmethod
    def _common(hashes: RangeHashes, a: np.ndarray, b: np.ndarray, size: int, bits: int) -> np.ndarray:
        """The common prefix of the suffixes at ``a`` and ``b``, as far as ``bits`` bits can count."""
        found, room = np.zeros(len(a), np.int64), size - np.maximum(a, b)
        for bit in range(bits - 1, -1, -1):
            longer = found + (1 << bit)
            fits = np.flatnonzero(longer <= room)
            s, e = found[fits], longer[fits]
            equal = hashes.of(a[fits] + s, a[fits] + e) == hashes.of(b[fits] + s, b[fits] + e)
            found[fits[equal]] = e[equal]
        return found

    def longest_matches(self, places: np.ndarray) -> np.ndarray:
        """For each place, the length of its longest match that starts elsewhere."""
        found = np.zeros(len(places), np.int64)
        for at, match in self.samples:
            sample = np.searchsorted(at, places, side="right") - 1
            here = np.where(sample >= 0, match[sample] - (places - at[sample]), 0)
            found = np.maximum(found, here)
        return found


def _find_segments(length: int, piece_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, offset, pieces = [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                data = (text or "").encode()
                # Neighbouring pieces overlap, so that each window lies in exactly one.
                for start in range(0, max(len(data) - length + 1, 0), piece_size):
                    row.append(k)
                    offset.append(start)
                    pieces.append(data[start : start + piece_size + length - 1])
            row, offset, done = np.array(row, np.int64), np.array(offset, np.int64), 0
            for texts in chunks(pieces):
                found = segments(texts, length)
                piece = found["text"] + done
                found["first"], found["last"] = found["first"] + offset[piece], found["last"] + offset[piece]
                ids = [batch.column(c).take(pa.array(row[piece])) for c in ("doc_id", "version")]
                names = ["first", "last", "key", "digest", "before", "after"]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *(pa.array(found[c]) for c in names), pa.array(found["inner"], pa.bool_())],
                    ["doc_id", "version", *names, "inner"],
                )
                done += len(texts)

    return run


def _cut_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for doc in batch.slice(start, 64).to_pylist():
                    data = (doc["text"] or "").encode()
                    rows += [
                        {"doc_id": doc["doc_id"], "version": doc["version"], **part, "bytes": data[part["first"] : part["last"] + length]}
                        for part in doc["parts"]
                    ]
                yield pa.RecordBatch.from_pylist(rows, batch_schema)

    fields = [("doc_id", pa.int64()), ("version", pa.int64()), ("key", pa.int64()), ("once", pa.bool_()), ("many", pa.bool_())]
    batch_schema = pa.schema([*fields, ("first", pa.int64()), ("last", pa.int64()), ("bytes", pa.binary())])
    return run


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges that the windows at ascending ``starts`` cover, by runs of neighbours."""
    cut = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(s[0]), int(s[-1]) + length) for s in np.split(starts, cut) if len(s)]


def _match_segments(length: int):
    def match(rows: list[dict]) -> pa.RecordBatch:
        index = RunLengthIndex(np.frombuffer(b"".join(r["bytes"] + b"\xff" for r in rows), np.uint8), length)
        found, offset = [], 0
        for row in rows:
            if row["once"]:
                places = np.arange(row["last"] - row["first"] + 1)
                repeated = places[index.longest_matches(places + offset) >= length]
                spans = _spans(repeated + row["first"], length)
                found += [{"doc_id": row["doc_id"], "version": row["version"], "first": s, "end": e} for s, e in spans]
            offset += len(row["bytes"]) + 1
        return pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "version", "first", "end")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= INDEX_BYTES and row["key"] != rows[-1]["key"]:
                    yield match(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield match(rows)

    return run


def _window_digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                data = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8)
                first, last = (rows.column(c).to_numpy() for c in ("first", "last"))
                counts = last - first + 1
                row = np.repeat(np.arange(len(counts)), counts)
                inside = np.arange(len(row)) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts)
                place = inside + np.r_[0, np.cumsum(counts + length - 1)[:-1]][row]
                hashes, half = RangeHashes(data), length // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c).take(pa.array(row)) for c in ("doc_id", "version")),
                        pa.array(first[row] + inside),
                        pa.array(hashes.of(place, place + half).view(np.int64)),
                        pa.array(hashes.of(place + half, place + length).view(np.int64)),
                    ],
                    ["doc_id", "version", "first", "front", "back"],
                )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256)
            found = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist(), strict=True):
                data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in spans or ()):
                    if end > at:
                        if first > at or not runs:
                            kept.append(data[at:first])
                            runs += 1
                        removed += end - max(first, at)
                        at = end
                kept.append(data[at:])
                for name, value in zip(found, (len(data), removed, runs, b"".join(kept)), strict=True):
                    found[name].append(value)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(v, t) for v, t in zip(found.values(), types, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", *found])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same document or another, is removed; ``kept`` joins
    the remaining bytes and ``n_spans`` counts the removed runs. A null text
    is empty. Rows that repeat an id are separate documents, and so are rows
    without one. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    places = "doc_id long, version long, first long, last long"
    found = written(docs.mapInArrow(_find_segments(length, PIECE), f"{places}, key long, digest long, before long, after long, inner boolean"), "segments")
    first = F.min(F.struct("doc_id", "version", "first", "last")).alias("at")
    sides = [F.min(c).alias(c) for c in ("before", "after")]
    alike = written(found.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"), first, *sides), "distinct-segments")
    whole = found.join(alike.where("n > 1").select("key", "digest"), ["key", "digest"])
    spans = whole.select("doc_id", "version", "first", (F.col("last") + length).alias("end"))

    # Different segments under one key may share some of their windows, and so may parts of one segment.
    around = alike.select("key", "digest", F.explode(F.array("before", "after")).alias("side")).where("side != 0")
    shared = around.groupBy("side").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = around.join(shared, "side", "left_semi").select("key", "digest")
    # A key at several places of a segment has more sides than the two that were compared.
    inner = alike.where("inner").select("key").distinct()
    meeting = meeting.union(alike.join(inner, "key", "left_semi").select("key", "digest")).distinct()
    alike = written(alike.join(meeting, ["key", "digest"], "left_semi"), "meeting-segments")
    mixed = alike.groupBy("key").agg(F.count(F.lit(1)).alias("segments"), F.max("inner").alias("any_inner"), F.min("n").alias("rarest"))
    mixed = mixed.where("rarest = 1 and (segments > 1 or any_inner)")
    parts = alike.join(mixed, "key").select(
        "at.doc_id", "at.version",
        F.struct("key", (F.col("n") == 1).alias("once"), (F.col("segments") > INDEX_SEGMENTS).alias("many"), "at.first", "at.last").alias("part"),
    )
    parts = parts.groupBy("doc_id", "version").agg(F.collect_list("part").alias("parts")).alias("p")
    same = F.expr("d.doc_id <=> p.doc_id and d.version = p.version")
    cut = docs.alias("d").join(parts, same).select("d.doc_id", "d.version", "text", "parts")
    cut = written(cut.mapInArrow(_cut_segments(length), "doc_id long, version long, key long, once boolean, many boolean, first long, last long, bytes binary"), "segment-bytes")
    indexed = cut.where("not many").repartition("key").sortWithinPartitions("key")
    spans = spans.union(indexed.mapInArrow(_match_segments(length), "doc_id long, version long, first long, end long"))
    # A key with too many segments for one task: its windows are counted one by one.
    windows = written(cut.where("many").mapInArrow(_window_digests(length), "doc_id long, version long, first long, front long, back long"), "windows")
    twice = windows.groupBy("front", "back").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("front", "back")
    spans = spans.union(windows.join(twice, ["front", "back"]).select("doc_id", "version", "first", (F.col("first") + length).alias("end")))

    spans = spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "end")).alias("spans")).alias("p")
    marked = docs.alias("d").join(spans, same, "left").select("d.doc_id", "text", "spans")
    return marked.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

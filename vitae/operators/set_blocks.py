"""Best peers among item sets, compared block against block.

A group's sets are dealt into blocks of a few thousand. Each block meets every
block of its group, and only the best peer of each set is kept, so no row is
made for a pair. Memory is bounded by two blocks whatever the size of a group,
and a common item costs no more than a rare one. Blocks that a task compares
one after the other share one copy of the group, so the copies are few as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.hashing import minhash_signature
from vitae.session import materialize

BLOCK_SETS = 8192
#: A group's blocks are dealt to at most so many tasks, each of which gets a copy of the group.
GROUP_TASKS = 8
#: Cells of the table of items by sets that is held at a time.
TABLE_CELLS = 1 << 26
#: Cells of that table that are read at a time.
BATCH_CELLS = 1 << 20

PACKED = "people array<string>, words array<string>, codes binary, sizes binary, marks binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with their items numbered, so that an item's text is kept once per block."""
    for batch in batches:
        for row in range(batch.num_rows):
            people, items, marks = batch.column("sets").slice(row, 1).flatten().flatten()
            words = items.flatten().dictionary_encode()
            numbers = [words.indices.to_numpy().astype("<i4"), items.value_lengths().to_numpy().astype("<i4"), marks.flatten().to_numpy()]
            packed = [pa.array([people.to_pylist()], pa.list_(pa.string())), pa.array([words.dictionary.to_pylist()], pa.list_(pa.string()))]
            packed += [pa.array([n.tobytes()], pa.binary()) for n in numbers]
            kept = [name for name in batch.schema.names if name != "sets"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).slice(row, 1) for name in kept), *packed], [*kept, "people", "words", "codes", "sizes", "marks"]
            )


def _block(batch: pa.RecordBatch, row: int, prefix: str = "") -> tuple:
    people, words = (batch.column(prefix + name).slice(row, 1).flatten() for name in ("people", "words"))
    codes, sizes = (np.frombuffer(batch.column(prefix + name)[row].as_py(), "<i4") for name in ("codes", "sizes"))
    marks = np.frombuffer(batch.column(prefix + "marks")[row].as_py(), "<i8").reshape(len(sizes), -1)
    return people, words, codes, sizes, marks


def _batches(items: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sets with equally many ``items``, but not none, as many as fit a core's cache with ``width`` bytes for each item."""
    order = np.argsort(items, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(items[order])) + 1):
        if len(rows) and (most := items[rows[0]]):
            step = max(BATCH_CELLS // (int(most) * width), 1)
            yield from (rows[k : k + step] for k in range(0, len(rows), step))


def _best_by_size(both: np.ndarray, firsts: np.ndarray, each: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The highest Jaccard similarity that each set has with peers of ``each`` size.

    ``both`` counts the common items by set and column; the columns of one size start at ``firsts``.
    """
    most = np.maximum.reduceat(both, firsts, axis=1)
    return most / (each + sizes[:, None] - most)


def _first_best(both: np.ndarray, firsts: np.ndarray, scores: np.ndarray, order: np.ndarray) -> int:
    """The column with the highest of ``scores``, which are given by size; of several, the first in ``order``."""
    best = np.flatnonzero(scores == scores.max())
    # Columns of one size are in order, and argmax finds the first.
    columns = [start + both[start:end].argmax() for start, end in ((firsts[k], firsts[k + 1] if k + 1 < len(firsts) else None) for k in best)]
    return min(columns, key=order.__getitem__)


def best_peers(block: tuple, others: tuple, same: bool, known: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(Jaccard, peer) of each set of ``block`` with its best peer in a part of ``others``, part by part.

    The first of equally good peers wins; a score of 0 means none that is as
    good as the ``known`` score of the set. With marks, only sets that have an
    equal mark at one position are peers.
    """
    _, words, codes, sizes, marks = block
    people, other_words, other_codes, other_sizes, other_marks = others
    number = pc.fill_null(pc.index_in(other_words, value_set=words), -1).to_numpy()
    common = np.flatnonzero(number >= 0)
    rank = np.full(len(words), -1)
    rank[number[common]] = np.arange(len(common))
    other_rank = np.full(len(other_words), -1)
    other_rank[common] = np.arange(len(common))

    found, whose = rank[codes], np.repeat(np.arange(len(sizes)), sizes)
    bounds = np.r_[0, np.cumsum(np.bincount(whose[found >= 0], minlength=len(sizes)))]
    found = found[found >= 0]
    # Columns of the table by size: of peers with one size, those with the most items in common are the best.
    order = np.argsort(other_sizes, kind="stable")
    column = np.empty(len(order), np.int64)
    column[order] = np.arange(len(order))
    cells, owner = other_rank[other_codes], np.repeat(column, other_sizes)
    owner, cells = owner[cells >= 0], cells[cells >= 0]
    labels = np.unique(np.r_[marks.ravel(), other_marks.ravel()], return_inverse=True)[1].astype(np.uint32)
    own_labels = labels[: marks.size].reshape(marks.shape)[:, :, None]
    other_labels = np.ascontiguousarray(labels[marks.size :].reshape(other_marks.shape)[order].T)

    count = np.uint8 if max(sizes.max(), other_sizes.max()) < 256 else np.uint32
    width = max(TABLE_CELLS // max(len(common), 1), 64)
    for start in range(0, len(order), width):
        stop = min(start + width, len(order))
        inside = (owner >= start) & (owner < stop)
        table = np.zeros((len(common), stop - start), count)
        table[cells[inside], owner[inside] - start] = 1
        each, firsts = np.unique(other_sizes[order[start:stop]], return_index=True)
        at, shared = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for rows in _batches(np.diff(bounds), stop - start):
            cells_of = found[bounds[rows][:, None] + np.arange(bounds[rows[0] + 1] - bounds[rows[0]])]
            both = np.add.reduce(table[cells_of], axis=1, dtype=count)
            if same:
                own = np.flatnonzero((column[rows] >= start) & (column[rows] < stop))
                both[own, column[rows[own]] - start] = 0
            scores = _best_by_size(both, firsts, each, sizes[rows])
            top = scores.max(axis=1)
            for k in np.flatnonzero((top > 0) & (top >= known[rows])):
                i, first = rows[k], _first_best(both[k], firsts, scores[k], order[start:stop])
                if marks.shape[1] and not (other_labels[:, start + first] == own_labels[i, :, 0]).any():
                    both[k] *= (other_labels[:, start:stop] == own_labels[i]).any(axis=0)
                    marked = _best_by_size(both[k : k + 1], firsts, each, sizes[i : i + 1])[0]
                    first = _first_best(both[k], firsts, marked, order[start:stop])
                at[i], shared[i] = order[start + first], both[k, first]
        yield shared / (sizes + other_sizes[at] - shared), people.take(pa.array(at))


def _compare(keys: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, None

        def result():
            names, people, scores, peers = best
            some = pa.array(scores > 0)
            rows = pa.StructArray.from_arrays([people.filter(some), peers.filter(some), pa.array(scores).filter(some)], ["person", "other", "jaccard"])
            return pa.RecordBatch.from_arrays([*names, pa.ListArray.from_arrays([0, len(rows)], rows)], [*keys, "found"])

        for batch in batches:
            for row in range(batch.num_rows):
                place = [batch.column(name)[row].as_py() for name in (*keys, "block")]
                if place != current:
                    if best:
                        yield result()
                    current, block = place, _block(batch, row)
                    names = [pa.array([v], batch.schema.field(k).type) for k, v in zip(keys, place[:-1], strict=True)]
                    best = names, block[0], np.zeros(len(block[0])), block[0]
                same = batch.column("other_block")[row].as_py() == place[-1]
                for scores, peers in best_peers(block, _block(batch, row, "other_"), same, best[2]):
                    names, people, top, known = best
                    first = pc.less(peers, known).to_numpy(zero_copy_only=False)
                    better = (scores > top) | ((scores == top) & first)
                    best = names, people, np.where(better, scores, top), pc.if_else(pa.array(better), peers, known)
        if best:
            yield result()

    return run


def _other_blocks(packed: DataFrame, keys: list[str]) -> DataFrame:
    """Each block once for each part of its group that it is compared with."""
    columns = ["block", "people", "words", "codes", "sizes", "marks"]
    parts = F.sequence(F.lit(0), F.least("blocks", F.lit(GROUP_TASKS)) - 1)
    return packed.select(*keys, *[F.col(c).alias(f"other_{c}") for c in columns], F.explode(parts).alias("part"))


def nearest_sets(sets: DataFrame, keys: list[str], num_hashes: int = 0, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``(keys, person, other, jaccard)``: the best peers of the sets ``(keys, person, items)`` of each group.

    Peers share an item and, with ``num_hashes``, a MinHash value at one
    position. Ties go to the smallest id. A set may come with the best peer of
    several parts of its group, so the caller takes the best of its rows.
    """
    spark = sets.sparkSession
    # One row per group: as many as there are periods and kinds.
    counts = sets.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("blocks"))
    marks = minhash_signature("items", num_hashes) if num_hashes else F.array().cast("array<bigint>")
    dealt = sets.join(F.broadcast(counts), keys).withColumn("block", F.expr("cast(pmod(xxhash64(person), blocks) as int)"))
    rows = F.sort_array(F.collect_list(F.struct("person", "items", marks.alias("marks")))).alias("sets")
    grouped = dealt.groupBy(*keys, "blocks", "block").agg(rows)
    key_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sets.select(*keys).schema)
    packed = materialize(grouped.mapInArrow(_pack, f"{key_types}, blocks int, block int, {PACKED}"))

    # A fixed number of partitions: the rows are few and large, and what they cost is not in their bytes.
    tasks, place = 4 * spark.sparkContext.defaultParallelism, [*keys, "part"]
    own = packed.withColumn("part", F.col("block") % GROUP_TASKS).drop("blocks")
    # The merge join puts all rows of one block of the left side together.
    met = own.repartition(tasks, *place).hint("merge").join(_other_blocks(packed, keys).repartition(tasks, *place), place)
    found = met.mapInArrow(_compare(keys), f"{key_types}, found array<struct<person string, other string, jaccard double>>")
    return found.select(*keys, F.inline("found"))

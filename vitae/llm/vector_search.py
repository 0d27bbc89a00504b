"""Exact top-k search by inner product with dual cover trees.

Vectors are dealt to blocks of near ones. For each pair of a query block and
a data block, a tree over each is walked together: a pair of nodes is dropped
once the covering radii show that no vector below can beat the worst k-th
score of the queries below. Whole blocks are dropped by the same bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitae.llm.tables import written

BLOCK, LEAF, MAX_CENTRES = 4096, 256, 1024


class Node:
    """A cover tree node: all its points lie within ``radius`` of ``centre``."""

    __slots__ = ("centre", "radius", "norm", "points", "children")

    def __init__(self, vectors: np.ndarray, points: np.ndarray, reach: float | None = None):
        own = vectors[points]
        self.centre = own.mean(axis=0)
        away = np.sqrt(((own - self.centre) ** 2).sum(axis=1))
        self.radius, self.norm = float(away.max()), float(np.linalg.norm(self.centre))
        self.points, self.children = points, []
        if len(points) <= LEAF or self.radius == 0:
            return
        # Each child covers what lies within a shrinking distance of its first point. Points that
        # 32 such children leave over are far from all others, and are kept in plain leaves.
        reach = min(reach or math.inf, self.radius) * 0.8
        left, small = np.arange(len(points)), []
        for _ in range(32):
            if not len(left):
                break
            near = ((own[left] - own[left[0]]) ** 2).sum(axis=1) <= reach**2
            group, left = left[near], left[~near]
            small.append(group) if len(group) < LEAF // 4 else self.children.append(Node(vectors, points[group], reach))
        loose = np.concatenate([*small, left])
        self.children += [Node(vectors, points[part], reach) for part in np.array_split(loose, -(-len(loose) // LEAF)) if len(part)]


def highest_score(a: Node, b: Node) -> float:
    """A bound on the inner product of any point of ``a`` with any of ``b``."""
    return float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius


def search_block(queries, query_ids, vectors, ids, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` scores and ids per query (id -1: none), where scores below a query's floor are left out."""
    # Scores are whole numbers, so half a point below the floor lets ties in.
    scores, found = np.repeat(floors[:, None] - 0.5, k, axis=1), np.full((len(queries), k), -1, np.int64)
    pairs = [(Node(queries, np.arange(len(queries))), Node(vectors, np.arange(len(vectors))))]
    while pairs:
        a, b = pairs.pop()
        if highest_score(a, b) + 1e-3 < scores[a.points, -1].min():
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            pairs += [(child, b) for child in a.children]
        elif b.children:
            # The most promising child comes off the stack first and raises the bar for the others.
            pairs += [(a, child) for child in sorted(b.children, key=lambda c: highest_score(a, c))]
        else:
            new = queries[a.points] @ vectors[b.points].T
            new[query_ids[a.points][:, None] == ids[b.points][None, :]] = -np.inf
            better = (new >= scores[a.points, -1:]).any(axis=1)
            rows, new = a.points[better], new[better]
            both = np.concatenate([scores[rows], new], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(ids[b.points], new.shape)], axis=1)
            best = np.lexsort((names, -both), axis=-1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    found[scores == -np.inf] = -1
    return scores, found


def _place(centres: np.ndarray, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nearest, data = [], [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if vec_id is None or not vector or None in vector:
                    continue
                values = np.floor(np.array(vector, float) * scale)
                if np.isfinite(values).all():
                    values = np.r_[values, np.zeros(max(0, centres.shape[1] - len(values)))]
                    ids.append(vec_id)
                    nearest.append(int(((centres - values) ** 2).sum(axis=1).argmin()))
                    data.append(values.tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(nearest, pa.int32()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "centre", "vector"])

    return run


def _packed(table: pa.Table) -> pa.Table:
    """One row for a block: its ids, its vectors, and the bounds of its root."""
    vectors = _vectors(b"".join(table["vector"].to_pylist()), len(table))
    centre = vectors.mean(axis=0)
    row = {
        "block": table["block"][0].as_py(), "ids": table["vec_id"].to_numpy().astype(np.int64).tobytes(), "vectors": vectors.tobytes(),
        "middle": centre.tolist(), "radius": float(np.sqrt(((vectors - centre) ** 2).sum(axis=1)).max()),
    }
    return pa.Table.from_pylist([row], pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("middle", pa.list_(pa.float64())), ("radius", pa.float64())]))


def _vectors(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, float).reshape(count, -1)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries, vectors = _vectors(row["queries"], len(query_ids)), _vectors(row["vectors"], len(ids))
                known = {f["query_id"]: f["kth"] for f in row["floors"] or ()}
                floors = np.array([known.get(q, -math.inf) for q in query_ids.tolist()])
                scores, found = search_block(queries, query_ids, vectors, ids, k, floors)
                real = found >= 0
                names = np.broadcast_to(query_ids[:, None], found.shape)[real]
                columns = [np.full(len(names), row["query_block"]), names, found[real], scores[real].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_block", "query_id", "vec_id", "score"])

    return run


def top_scores(embeddings: DataFrame, every: int = 20, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query by inner product.

    Each component becomes ``floor(scale * x)``. Queries are the rows whose
    ``vec_id`` is divisible by ``every``; all rows but the query's own are
    candidates. Ties go to the smaller ``vec_id``. Rows that repeat an id are
    one query, with the first of their vectors by bytes, but separate
    candidates. Rows without an id, and vectors that are null, empty or hold
    null or non-finite components, take no part; shorter vectors are filled
    with zeros. The centres that deal vectors to blocks are a sample of at
    most 1,024 vectors; every row is searched. An empty table gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.array_size("embedding"))).first()
    place = "vec_id long, centre int, vector binary"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_CENTRES, -(-count // BLOCK) + 1))
    centres = sample.mapInArrow(_place(np.zeros((1, width or 1)), scale), place).select("vector").distinct().collect()
    centres = np.stack([np.frombuffer(c.vector, float) for c in centres] or [np.zeros(width or 1)])
    placed = written(rows.mapInArrow(_place(centres, scale), place), "placed-vectors")
    # One row per centre, so at most 1,024.
    splits = placed.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("splits"))
    keyed = placed.join(F.broadcast(splits), "centre").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("splits")))
    # One row per block of some thousand vectors.
    numbers = keyed.groupBy("centre", "part").count().select("centre", "part", (F.row_number().over(Window.orderBy("centre", "part")) - 1).cast("long").alias("block"))
    keyed = written(keyed.join(numbers, ["centre", "part"]).select("block", "vec_id", "vector"), "vector-blocks")
    packed = "block long, ids binary, vectors binary, middle array<double>, radius double"
    data = written(keyed.groupBy("block").applyInArrow(_packed, packed), "data-blocks")
    # A query that is asked twice would find each candidate twice.
    asked = keyed.where(F.pmod("vec_id", F.lit(every)) == 0).groupBy("vec_id").agg(F.min(F.struct("vector", "block")).alias("one"))
    asked = asked.select("one.block", "vec_id", "one.vector").groupBy("block").applyInArrow(_packed, packed)
    asked = written(asked.toDF("query_block", "query_ids", "queries", "query_middle", "query_radius"), "query-blocks")

    last = data.agg(F.max("block")).first()[0] or 0
    bounds = asked.select("query_block", "query_middle", "query_radius", F.explode(F.sequence(F.lit(0), F.lit(last)).cast("array<long>")).alias("block"))
    bounds = bounds.join(data.select("block", "middle", "radius"), "block")

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    norms = [F.sqrt(dot(c, c)) for c in ("query_middle", "middle")]
    highest = dot("query_middle", "middle") + F.col("query_radius") * norms[1] + F.col("radius") * norms[0] + F.col("query_radius") * F.col("radius")
    bounds = written(bounds.select("query_block", "block", highest.alias("highest")), "block-bounds")

    found = "query_block long, query_id long, vec_id long, score long"
    columns = ["query_block", "query_ids", "queries", "ids", "vectors", "floors"]

    def searched(pairs: DataFrame, known: DataFrame, name: str) -> DataFrame:
        full = pairs.join(known, "query_block", "left").join(asked, "query_block").join(data, "block")
        return written(full.select(*columns).repartition(F.rand(1)).mapInArrow(_search(k), found), name)

    nothing = "query_block long, floors array<struct<query_id: long, kth: double>>"
    home = searched(bounds.where("query_block = block"), rows.sparkSession.createDataFrame([], nothing), "home-scores")
    kth = home.groupBy("query_block", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").cast("double").alias("kth")).where(F.col("n") == k)
    # A block's queries are at most some thousand.
    known = kth.groupBy("query_block").agg(F.collect_list(F.struct("query_id", "kth")).alias("floors"), F.count(F.lit(1)).alias("full"), F.min("kth").alias("worst"))
    known = written(known.join(asked.select("query_block", (F.octet_length("query_ids") / 8).alias("queries")), "query_block"), "floors")
    worst = known.select("query_block", F.when(F.col("full") == F.col("queries"), F.col("worst")).alias("worst"))
    rest = bounds.where("query_block <> block").join(worst, "query_block", "left").where("worst is null or highest + 1e-3 >= worst")
    rest = searched(rest.select("query_block", "block"), known.select("query_block", "floors"), "other-scores")
    everything = home.union(rest)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return everything.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

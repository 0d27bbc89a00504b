"""Near-duplicate groups of documents by SetSketch registers.

A sketch holds, for each register, the smallest of exponentially distributed
values of a document's shingles, truncated to a fine exponential scale. Equal
registers are as likely as the shared part of two sets, so documents that
share a band of registers are candidates. The counts of greater, smaller and
equal registers then give the likelihood of each similarity, which drops
hopeless pairs before the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitae.llm.components import components
from vitae.llm.hashing import chunks, mix, shingle_sets, slices
from vitae.llm.tables import written

#: With 32 bands of 4 registers, a pair at similarity 0.8 shares none with probability 5e-8.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Registers hold exponents of this base; rate 20 keeps the values of small sets below 1.
SCALE, RATE = 1.001, 20.0


def set_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of each set of ``hashes`` between ``bounds``, one row of 16-bit numbers per set.

    An element's values for all registers are independent exponentials. They
    are drawn in ascending order, each for another register, so an element can
    stop at the first value above everything its set already has.
    """
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    least = np.full(count * REGISTERS, np.inf)
    state, value = mix(hashes + np.uint64(0x51_7CC1)), np.zeros(len(hashes))
    step = (state >> np.uint64(40)).astype(np.int64) | 1
    register = (state >> np.uint64(8)).astype(np.int64) % REGISTERS
    for k in range(REGISTERS):
        state = mix(state + np.uint64(0x9E37_79B9_7F4A_7C15))
        value = value - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (REGISTERS - k)
        if k in (2, 3, 4, 6, 8, 12, 16) or k % 16 == 8:
            most = least.reshape(count, REGISTERS).max(axis=1)
            keep = value < most[owner]
            state, value, step, register, owner = state[keep], value[keep], step[keep], register[keep], owner[keep]
        if not len(value):
            break
        np.minimum.at(least, owner * REGISTERS + register, value)
        register = (register + step) % REGISTERS
    with np.errstate(divide="ignore"):
        exponents = np.floor(1 - np.log(least / RATE) / np.log(SCALE))
    return np.clip(exponents, 0, 65535).astype("<u2").reshape(count, REGISTERS)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = 0
            for texts in chunks(((t or "").encode() for t in batch.column("text").to_pylist()), 1 << 19):
                hashes, bounds = shingle_sets(texts, words)
                registers = set_sketches(hashes, bounds)
                sums = [np.r_[np.uint64(0), np.cumsum(h)] for h in (hashes, mix(hashes ^ np.uint64(0xABCD)))]
                digests = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(np.diff(bounds), pa.int64()),
                        *map(pa.array, digests),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )
                at += len(texts)

    return run


def similarity_likelihood(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Twice the log-likelihood ratio between each pair's best similarity and the best from ``least`` up.

    ``first`` and ``second`` hold registers, ``sizes`` the two set sizes. A
    register is greater in the first set if a shingle only found there has the
    smallest value of both, whose probability follows from the similarity.
    """
    share = sizes[:, 0] / sizes.sum(axis=1)
    above, below = (first > second).sum(axis=1), (first < second).sum(axis=1)
    same = first.shape[1] - above - below

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    best = np.full((2, len(share)), -np.inf)
    for similarity in np.linspace(0, 1, 101):
        more, less = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
        fits = above * np.log(more) + below * np.log(less) + same * np.log(np.clip(1 - more - less, 1e-9, 1))
        # A similarity beyond the ratio of the sizes is impossible.
        fits = np.where(similarity <= np.minimum(share / (1 - share), (1 - share) / share) + 0.01, fits, -np.inf)
        best[0] = np.maximum(best[0], fits)
        if similarity >= least - 1e-9:
            best[1] = np.maximum(best[1], fits)
    return 2 * (best[0] - best[1])


def _likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("regs_a", "regs_b")
                )
                sizes = np.stack([batch.column(c).to_numpy() for c in ("n_a", "n_b")], axis=1).astype(float)
                # 36 is six standard deviations.
                keep = similarity_likelihood(first, second, sizes, least) <= 36
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, pivot_set = None, None
        for batch in slices(batches):
            keep, rows = [], zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
            for a, b in rows:
                if a != pivot:
                    pivot, pivot_set = a, shingle_sets([(a or "").encode()], words)[0]
                other = shingle_sets([(b or "").encode()], words)[0]
                shared = len(np.intersect1d(pivot_set, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(pivot_set) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _differences(words: int, least: float):
    """Elements by which each document of a group can meet a similar one, read beside the group's hub.

    Similar documents share most of their differences from the hub, unless both
    are linked with it. If the other one is not linked, a common element is
    among any ``take`` of a document's own, so in one order of all elements the
    first ``take`` of both have one in common. Documents far from the hub use
    their whole sets instead, as differences no longer help. Distances between
    sets obey the triangle inequality, which tells whom a document can meet:
    those that offer their elements are met by those that look for them.
    """
    reach, part = 1 - least, (1 - least) / (1 + least)

    def rows(hub: np.ndarray, own: np.ndarray, stray: bool) -> Iterator[tuple[str, bool, bool, int, np.ndarray]]:
        other = np.setxor1d(hub, own, assume_unique=True)
        union = (len(hub) + len(own) + len(other)) / 2
        distance = len(other) / union
        linked, close = distance <= reach + 1e-9, distance <= 2 * reach + 1e-9
        if linked:
            yield "link", True, False, 0, other[:0]
        if close or (stray and distance <= 3 * reach + 1e-9):
            common = int(np.floor((len(other) + part * (len(hub) - len(own))) / 2 - 1e-9)) + 1
            yield "difference", linked, close, len(other) - max(common, 1) + 1, other
        if not close or (stray and not linked):
            yield "whole", linked, not close, len(own) - int(np.ceil(least * len(own) - 1e-9)) + 1, own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in slices(batches):
            found = []
            for home, doc, place, text_home, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if home != hub:
                    hub, hub_set = home, shingle_sets([(text_home or "").encode()], words)[0]
                own = shingle_sets([(text or "").encode()], words)[0]
                for *row, elements in rows(hub_set, own, place != home):
                    found.append((home, doc, place, len(own), *row, elements.view(np.int64)))
            columns = list(zip(*found, strict=True)) or [()] * 9
            types = [*[pa.int64()] * 4, pa.string(), pa.bool_(), pa.bool_(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["home", "doc_id", "place", "size", "kind", "linked", "offers", "take", "elements"],
            )

    return run


def _meetings(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """A similar pair ``(a, b)`` for every two places that have one, of documents in one group ``home``.

    ``groups`` has ``home, doc_id, place``; the document named ``home`` is the
    hub. Each document offers its rarest elements, and those outside the hub's
    component look for them by their own rarest, so a large group of unlike
    documents costs about as many rows as it has elements, and not all its
    pairs. What documents linked with the hub offer is looked for by all
    elements, as the other side's rarest need not be among them. Of the pairs
    that meet, those whose elements differ too much are not similar. One of the
    others joins two places as well as all of them do, so a document that is
    similar to a whole large component gives one row.
    """
    involved = groups.select(F.explode(F.array("home", "doc_id")).alias("doc_id")).distinct()
    needed = written(texts.join(involved, "doc_id"), "group-texts")
    beside = groups.where("home <> doc_id").join(needed, "doc_id").join(needed.toDF("home", "text_home"), "home")
    shape = "home long, doc_id long, place long, size long, kind string, linked boolean, offers boolean, take int, elements array<long>"
    rows = beside.select("home", "doc_id", "place", "text_home", "text").mapInArrow(_differences(words, percent / 100), shape)
    rows = written(rows, "differences")
    key = ["home", "kind", "element"]
    # Shortened hashes can only add a meeting, never lose one.
    short = F.transform("elements", lambda e: F.shiftright(e, 32).cast("int"))
    rest = (F.array_size("elements") - F.col("take")).alias("rest")
    # A pair is similar if it shares this many elements, halved and summed over both.
    needed_share = (F.array_size("elements") * (100 + percent) - F.col("size") * (100 - percent)).alias("needs")
    single = rows.select("home", "doc_id", "place", "kind", "linked", "offers", rest, needed_share, F.explode(short).alias("element"))
    counts = single.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Elements of one document alone are its rarest, so all others can be ranked from the common end.
    common = Window.partitionBy("home", "doc_id", "kind").orderBy(F.desc("n"), F.desc("element"))
    ranked = single.join(counts, key).withColumn("left", F.row_number().over(common)).withColumn("first", F.expr("left > rest"))
    ranked = written(ranked.drop("n", "rest"), "ranked")
    offered = ranked.where("offers and first").select(
        *key, "linked", F.col("doc_id").alias("a"), F.col("place").alias("place_a"), F.col("left").alias("left_a"), F.col("needs").alias("needs_a")
    )
    looking = ranked.where("place <> home and not linked")
    to_linked = looking.where("kind = 'difference' and offers").withColumn("linked", F.lit(True))
    looking = looking.where("first").union(to_linked).select(*key, "linked", F.col("doc_id").alias("b"), "place", "left", "needs")
    # From the rarest element that a pair shares, it shares no more than either side has left.
    enough = f"2 * {100 + percent} * least(left_a, left) >= needs_a + needs"
    met = offered.join(looking, [*key, "linked"]).where(f"place_a <> place and {enough}")
    places = [F.least("place_a", "place").alias("low"), F.greatest("place_a", "place").alias("high")]
    met = met.select("home", "kind", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *places)
    met = written(met.distinct(), "meetings")
    for name in "ab":
        side = rows.select("home", "kind", "doc_id", "size", "elements").toDF("home", "kind", name, f"size_{name}", f"elements_{name}")
        met = met.join(side, ["home", "kind", name])
    apart = F.array_size("elements_a") + F.array_size("elements_b") - 2 * F.array_size(F.array_intersect("elements_a", "elements_b"))
    met = met.where(apart.cast("long") * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
    pair = F.struct(F.least("home", "doc_id").alias("a"), F.greatest("home", "doc_id").alias("b"))
    hubs = rows.where("kind = 'link' and place <> home").select(F.least("home", "place"), F.greatest("home", "place"), pair)
    similar = met.select("low", "high", F.struct("a", "b").alias("pair")).union(hubs)
    return similar.groupBy("low", "high").agg(F.min("pair").alias("pair")).select("pair.*")


def _likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of documents that may be similar enough by their sketches."""
    side = sketches.where("n_shingles > 0").select("doc_id", "n_shingles", "registers")
    for name in "ab":
        pairs = pairs.join(side.toDF(name, f"n_{name}", f"regs_{name}"), name)
    close = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    return close.select("a", "b", "n_a", "n_b", "regs_a", "regs_b").mapInArrow(_likely(percent / 100), "a long, b long")


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose full shingle sets are similar enough."""
    pairs = written(pairs, "likely")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = written(texts.join(involved, "doc_id"), "candidate-texts")
    full = pairs.join(needed.toDF("b", "text_b"), "b").join(needed.toDF("a", "text_a"), "a")
    return written(full.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(words, percent), "a long, b long"), "confirmed")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` hundredths of their union; linked documents form a
    component, named by its smallest ``doc_id``, which is kept. Documents with
    equal sets count as one from the start. Of each band's documents, all are
    compared with the smallest. Those that this leaves outside the band's
    largest component are then compared with every document of the band that
    their differences from that component's first document allow to be similar,
    so no link between components stays untested.

    A null text is empty, and an empty text is linked with nothing. Rows
    without a ``doc_id`` have no component and are kept. Rows that repeat an
    id get equal results. An empty table gives no rows.
    """
    known = written(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _sketch(words), "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    named = known.where("doc_id is not null and n_shingles > 0")
    classes = written(named.groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = known.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    firsts = written(firsts, "distinct-sketches")

    width = 2 * ROWS
    bands = firsts.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "registers").select(
        "doc_id", F.xxhash64("band", F.col("registers").substr(F.col("band") * width + 1, F.lit(width))).alias("band")
    )
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(bands.join(shared.select("band", "pivot"), "band"), "bands")
    # Only documents that share a band are ever compared, so the other texts are shuffled once and left behind.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members.select("doc_id").distinct(), "doc_id")
    texts = written(texts.dropDuplicates(["doc_id"]), "band-texts")
    stars = members.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _links(_likely_pairs(stars, firsts, percent), texts, words, percent)
    joined = written(components(links), "components")

    placed = members.join(joined.toDF("doc_id", "place"), "doc_id", "left")
    placed = written(placed.select("band", "doc_id", F.coalesce("place", "doc_id").alias("place")), "placed")
    sizes = placed.groupBy("band", "place").agg((-F.count(F.lit(1))).alias("n"))
    largest = sizes.groupBy("band").agg(F.min(F.struct("n", "place")).getField("place").alias("home"), F.count(F.lit(1)).alias("places"))
    groups = placed.join(largest.where("places > 1"), "band").select("home", "doc_id", "place").distinct()
    more = _links(_meetings(groups, texts, words, percent), texts, words, percent)
    joined = written(components(links.union(more)), "components")

    found = classes.join(joined, classes.first_id == joined.node, "left")
    found = found.select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    result = known.drop("registers").join(found, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )

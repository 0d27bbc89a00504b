"""Connected components of a link table, by contraction rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links(a, b)``; the component is its smallest node.

    In each round every node moves to the neighbour that comes first in a
    fixed random order, links between nodes that moved to the same place
    vanish, and the rest go on. A constant share of the nodes disappears per
    round, whatever the links' shape, and only minima are gathered by node.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    places = None
    while not links.isEmpty():
        ends = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in "ab" for y in "ab"])
        first = F.min(F.struct(F.xxhash64("b"), "b")).getField("b")
        moves = written(links.select(F.inline(ends)).groupBy("a").agg(first.alias("to")), "moves")
        if places is None:
            places = moves.select(F.col("a").alias("node"), F.col("to").alias("place"))
        else:
            known = places.join(moves, places.place == moves.a, "left")
            places = written(known.select("node", F.coalesce("to", "place").alias("place")), "places")
        moved = links.join(moves.withColumnRenamed("to", "c"), "a").select("b", "c")
        moved = moved.join(moves.select(F.col("a").alias("b"), F.col("to").alias("d")), "b").where("c <> d")
        links = written(moved.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    if places is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(names, "place").select("node", "component")

"""Connected components of an undirected graph given as an edge DataFrame.

Randomised contraction: in each round every node points at the member of its closed neighbourhood
with the smallest seeded hash, and the edges are rewritten between the nodes pointed at.  A fixed
share of the nodes disappears per round in expectation, whatever the graph's shape, so a chain of
a million nodes takes a few dozen rounds and each round is smaller than the last.  The pointers of
all rounds are then followed back from the last to the first.  Hub nodes are only ever grouped
with map-side partial aggregates, never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.lineage import stage


def _between(pairs: DataFrame) -> DataFrame:
    """Each undirected edge once, without loops."""
    return pairs.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _draw(column: str, turn: int) -> Column:
    """A random-looking rank of a node, drawn anew each turn."""
    return F.xxhash64(F.lit(turn), F.col(column))


def _nearer(turn: int) -> Column:
    return F.when(_draw("near", turn) < _draw("node", turn), F.col("near")).otherwise(F.col("node"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node id reachable.

    Edges with a null end are ignored; a node with only a loop is its own component; an empty edge
    table gives an empty result.
    """
    given = stage(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull()), "edges")
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    links, pointers = stage(_between(given), "links"), []
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.min_by("b", _draw("b", len(pointers))).alias("near"))
        pointer = stage(nearest.select("node", _nearer(len(pointers)).alias("to")), "pointers")
        pointers.append(pointer)
        moved = links.join(pointer.toDF("a", "to_a"), "a").join(pointer.toDF("b", "to_b"), "b")
        links = stage(_between(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "links")
    if not pointers:
        return nodes.select("node", F.col("node").alias("component"))
    root = pointers.pop()
    while pointers:
        root = stage(
            pointers.pop().join(root.toDF("to", "root"), "to", "left").select("node", F.coalesce("root", "to").alias("to")), "roots"
        )
    smallest = root.groupBy("to").agg(F.min("node").alias("component"))
    named = root.join(smallest, "to").select("node", "component")
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

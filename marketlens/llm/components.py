"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (``a``, ``b``), named by its smallest node.

    Returns ``node`` and ``component``. In each round every node joins the neighbour
    (or itself) of lowest rank and the edges move along, until none is left; a
    component has then shrunk to one node. Ranks are the node numbers in one round,
    which folds a star at once, and random in the next, which folds a chain. Each
    round is written to the shared folder, and the graph shrinks from round to round.
    """
    links = stored(_tidy(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))), "links")
    nodes = None
    turn = 0
    while not links.isEmpty():
        rank = F.struct("b") if turn % 2 == 0 else F.struct(F.xxhash64("b", F.lit(turn)), "b")
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        itself = both.select("a", F.col("a").alias("b")).distinct()
        moves = stored(both.union(itself).groupBy("a").agg(F.min(rank).alias("r")).select(
            F.col("a").alias("node"), F.col("r.b").alias("to")), "moves")
        nodes = moves if nodes is None else stored(_follow(nodes, moves), "nodes")
        ends = links.join(moves.withColumnRenamed("node", "a"), "a").select("b", F.col("to").alias("c"))
        ends = ends.join(moves.withColumnRenamed("node", "b"), "b")
        links = stored(_tidy(ends.select(F.col("c").alias("a"), F.col("to").alias("b"))), "links")
        turn += 1
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = stored(nodes.groupBy("to").agg(F.min("node").alias("component")), "names")
    return nodes.join(smallest, "to").select("node", "component")


def _follow(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    onward = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return nodes.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

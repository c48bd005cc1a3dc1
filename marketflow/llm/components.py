"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); one node of each component is its root.

    Nodes are ranked by a hash.  In each round every node moves to the lowest neighbour of its
    lowest neighbour, and the links follow.  A moved link still joins the same component and the
    lowest node never moves, so once no link is left every node has reached its root.  By the
    random ranks even long chains shrink by a constant factor a round.  Only per-node minima are
    gathered, never the neighbours of a node.
    """
    moves = []
    links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        near = checkpointed(lowest.select("a", F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a")).alias("b")))
        move = checkpointed(near.select("a", F.col("b").alias("c")).join(near.select(F.col("a").alias("c"), "b"), "c").select("a", "b"))
        moves.append(move)
        start = move.select("a", F.col("b").alias("x"))
        end = move.select(F.col("a").alias("b"), F.col("b").alias("y"))
        links = links.join(start, "a").join(end, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        links = checkpointed(links.distinct())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0].select(F.col("a").alias("node"), F.col("b").alias("root"))
    for move in moves[1:]:
        step = move.select(F.col("a").alias("root"), F.col("b").alias("next"))
        roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots

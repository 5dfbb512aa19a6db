"""Connected components of a link table, as repeated contraction with Spark joins.

Each round every node moves to its neighbour of lowest priority (a hash of its number, so long
chains in numeric order contract as fast as any other shape), and links between merged nodes
vanish. Every round is checkpointed, so a lost executor costs one round at most. Only the test
for remaining links reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    Nodes that links connect have the same root, which is one of them. Self-links and repeated
    links are harmless.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        best = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(F.xxhash64("b").alias("rank"), "b")).alias("best"))
        to = F.when(F.xxhash64("node") < F.col("best.rank"), F.col("node")).otherwise(F.col("best.b"))
        moves = best.select("node", to.alias("root")).checkpoint()
        rounds.append(moves)
        links = (
            links.join(moves.withColumnRenamed("node", "a").withColumnRenamed("root", "to_a"), "a")
            .join(moves.withColumnRenamed("node", "b").withColumnRenamed("root", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots

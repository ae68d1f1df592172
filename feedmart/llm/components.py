"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, label: str = "components") -> DataFrame:
    """Distributed union-find: (a, b) links to rows (id, component), component being the smallest id reachable.

    Two steps alternate until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then points itself and its smaller
    neighbours there. The links shrink to one star per component in a
    logarithmic number of rounds. Each round is a partial aggregate and a join
    on the node, so a node with very many links is pre-aggregated and its join
    partition can be split. Ids without a link do not appear.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen, turn = scratch.save(links, f"{label}-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if tuple(state) == seen or not state[0]:
            break
        seen, turn = tuple(state), turn + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = scratch.save(smaller.where("a <> b").distinct(), f"{label}-{turn}")
        scratch.drop(f"{label}-{turn - 1}")
    members = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return members.union(links.select("b", "b").distinct())

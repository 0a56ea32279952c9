"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged


def _settled(edges: DataFrame) -> bool:
    """True if every node has one root and no root is a node: each component is a star then."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where(F.col("up") + F.col("down") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, root): the smallest node reachable from each node that has an edge to a smaller one.

    `edges` has integer columns (a, b) in any order and direction; loops and repeats are allowed.
    Nodes missing from the result are their own root. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected components in MapReduce and beyond" (2014): both join edges to a minimum
    per node, so a node with very many edges is combined before the shuffle and its join can be split.
    """
    found = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "edges",
    )
    while not _settled(found):
        both = found.unionByName(found.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        large = staged(large, "large-star")
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        found = staged(small.unionByName(least.withColumnRenamed("low", "root")).distinct(), "small-star")
    return found

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end of a link.

    ``links`` has two integer columns, ``a`` and ``b``; repeated and reversed
    links and self-links are harmless, links with a null are ignored.

    Every round first ties each node's larger neighbours to its smallest one,
    then does the same for the smaller neighbours, until only stars around the
    smallest nodes are left.  The number of links never grows, rounds grow with
    the logarithm of the graph's size, and minima are taken per task before the
    shuffle, so a node with very many links is no burden on one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, seen = stored(edges, "components"), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.hash("low", "high"))).first()) != seen:
        seen = state
        both = edges.unionAll(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = stored(small.where("high <> low").distinct(), "components")
    centres = edges.select("low", F.col("low").alias("component")).distinct()
    return edges.unionAll(centres).toDF("node", "component")

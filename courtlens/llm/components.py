"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.llm.storage import kept


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as ``node`` and ``component``.

    ``links`` has two integer columns, ``a`` and ``b``. In each round every node's neighbours are linked to the smallest
    one among them and the node, first the larger neighbours, then the smaller. The rounds grow with the logarithm of a
    component's diameter. Nulls, repeated links and links from a node to itself have no effect.
    """

    def star(pairs: DataFrame) -> DataFrame:
        """Pairs of node and neighbour with the least of a node's neighbours; ``own`` also gives the node that link."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        return pairs.join(least, "node")

    edges = kept(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = star(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = star(larger)
        hooked = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = kept(hooked.filter("node <> other").distinct())
        # A round that changes nothing leaves the number of links and both sums as they are.
        now = edges.agg(F.count("*"), F.sum(F.col("node").cast("decimal(38,0)")), F.sum(F.col("other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component")).union(edges.select("other", "other").distinct())
        before = now

"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Each round gives a node the smallest root among its neighbours and then the root that this one had,
    so chains shorten fast. Rounds end when no root falls. A node with very many links only
    makes a skewed join, which adaptive execution splits; every minimum is combined before its
    shuffle. No link or node reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    total = None
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        hooked = roots.join(near, roots["node"] == near["a"]).select("node", F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = stored(hooked.join(above, "root").select("node", F.col("above").alias("root")), "roots")
        last, total = total, roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if total == last:
            return roots

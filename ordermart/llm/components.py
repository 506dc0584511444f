"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the links (a, b); nodes with equal roots are connected.

    Every node points to its smallest neighbour if that is smaller. Pointers are
    followed to their ends, the links are redrawn between those ends, and this
    repeats until none is left. Each round at least halves the nodes that have
    links, and each step is a written table.
    """
    roots = None
    ends = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    while ends.rows:
        both = ends.df.union(ends.df.select("b", "a"))
        up = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "pointers")
        while True:
            above = up.df.select(F.col("node").alias("root"), F.col("root").alias("top"))
            up = materialize(up.df.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"),
                                                                       (F.coalesce("top", "root") != F.col("root")).alias("moved")),
                             "pointers", moves=F.count_if("moved"))
            if not up.metrics["moves"]:
                break
        found = up.df.select("node", "root")
        if roots is None:
            roots = found
        else:
            later = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        a = found.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        b = found.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        ends = materialize(ends.df.join(a, "a").join(b, "b").where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradshard.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every end of a link; component is the smallest id reachable.

    links: columns `a` and `b`.  Alternates two steps until every component is a star:
    every node's larger neighbours are tied to its smallest one, then its
    smaller neighbours are.  Both are aggregates and joins over links, so no
    component has to fit into one task, and the number of rounds grows with the
    logarithm of the longest path.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").where("u <> v").distinct().checkpoint()
        ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("tied")), F.struct(F.col("v").alias("id"), F.lit(0).alias("tied")))).alias("e"))
        # done when every node is either tied to one smaller node or has others tied to it
        if ends.groupBy("e.id").agg(F.sum("e.tied").alias("ties"), F.min("e.tied").alias("least")).where("ties > 1 OR (ties = 1 AND least = 0)").isEmpty():
            break
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots).distinct()

"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.common import save


def connected_components(edges: DataFrame, label: str = "links") -> DataFrame:
    """The least node that each linked node can reach: columns ``node`` and ``root``.

    ``edges`` has two columns of one orderable type; direction, repeats and loops
    don't matter, rows with a null are dropped. Each round links a node's larger
    neighbours, then its smaller ones, to its least neighbour, until every
    component is a star around its least node. Rounds grow with the logarithm of
    the nodes. Only minima are gathered per node, never neighbour lists, so a node
    with very many links is no bottleneck. An empty table gives no rows.
    """
    a, b = edges.columns
    stars = save(edges.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), label)
    before = None
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        linked = larger.join(least, "u")
        smaller = linked.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                  F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = save(smaller.select("e.u", "e.v").where("u != v").distinct(), label)
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

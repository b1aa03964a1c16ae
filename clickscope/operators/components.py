"""Connected components of an undirected graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (two columns) with the smallest node they are linked to.

    Each round links every node's larger neighbours to its smallest one, and then its
    smaller neighbours too, so that paths shrink by a factor and not by a step. It ends
    when the links no longer change; they then form one star per component. Returns
    ``node`` and ``component``. Links to itself or to null are ignored, and a node
    without another link is left out.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("a"), F.col(b).alias("b"))
             .where("a <> b").select("high", "low").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if state == before:
            break
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root"))
        large = (both.where(F.col("other") > F.col("node")).join(smallest, "node")
                 .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        links = (large.join(roots, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .unionAll(roots.select("high", F.col("root").alias("low"))).distinct().checkpoint())
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionAll(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())

"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, where the root is the component's smallest node.

    ``links`` has two bigint columns ``a`` and ``b``, in any direction and with
    repeats. Each round points neighbours at smaller and smaller nodes until
    every component is a star; rounds grow with the logarithm of its size.
    Links stay distributed and are checkpointed after each round.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, moved = down.checkpoint(), True
    while moved:
        lowest = stars.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        larger = stars.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b"), F.col("low").isNotNull().alias("moved"))
        node = Window.partitionBy("a")
        larger = larger.repartition("a").distinct()
        larger = larger.select("a", "b", F.min("b").over(node).alias("low"), F.max("moved").over(node).alias("moved"))
        # Each node now points at its smallest neighbour, and so do its other neighbours.
        ends = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        smaller = larger.select(ends.alias("a"), F.col("low").alias("b"), (F.col("moved") | (F.col("b") > F.col("low"))).alias("moved"))
        stars = smaller.checkpoint()
        moved = not stars.where("moved").isEmpty()
        stars = stars.select("a", "b")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )

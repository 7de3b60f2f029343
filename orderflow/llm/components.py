"""Connected components of an edge table, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for all
    nodes of the edges ``a``, ``b`` (long).

    Each round hooks every node's label to the smallest label among its neighbours
    and then follows labels two steps, so that rounds grow with the logarithm of a
    chain's length. Rounds are checkpointed."""
    pairs = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = pairs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = pairs.join(labels.select(F.col("node").alias("b"), "label"), "b").select(F.col("a").alias("node"), "label")
        # A node's smallest neighbour label is offered to the node and to its label's node.
        best = near.groupBy("node").agg(F.min("label").alias("offer"))
        offered = labels.join(best, "node").select("node", "label", F.least("label", "offer").alias("offer"))
        both = offered.select("node", "offer").union(offered.select("label", "offer"))
        hooked = both.groupBy("node").agg(F.min("offer").alias("label"))
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = hooked.join(jump, "label", "left").select("node", F.least("label", "next").alias("label"))
        before = labels.withColumnRenamed("label", "before")
        compared = moved.join(before, "node").checkpoint()
        labels = compared.select("node", "label")
        if compared.where("label != before").isEmpty():
            return labels

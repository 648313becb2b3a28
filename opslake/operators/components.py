"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.sources.scratch import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node it reaches.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shorten by more than half a pass. Links
    and labels stay in tables; a node with very many links is combined before the
    shuffle.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        after = stored(labels.join(near, "node").join(up, "label").select(
            "node", F.least("label", "near", "above").alias("label"),
            (F.least("near", "above") < F.col("label")).alias("moved")))
        labels = after.select("node", "label")
        if after.where("moved").isEmpty():
            return labels

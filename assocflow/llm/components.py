"""Connected components of links between documents, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assocflow.workdir import cut_lineage


def connect(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in ``links`` (a, b).

    Each round an id takes the smallest label among its neighbours and then that label's own, so
    labels travel along chains in steps that double.  Every round starts from a written table.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    edges = cut_lineage(both.where("a != b").distinct(), "links")
    labels = cut_lineage(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels.id == near.a).select("id", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        of_label = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        found = cut_lineage(
            nearer.join(of_label, "next", "left").select("id", "old", F.least("next", "beyond").alias("component")), "labels"
        )
        labels = found.select("id", "component")
        if found.where("component != old").isEmpty():
            return labels

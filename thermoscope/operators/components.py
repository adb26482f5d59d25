"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of integers, read as undirected links; the result
    is ``node, component``. In each pass a node takes the smallest label among
    its neighbours and then its label's own label, so the passes grow with the
    logarithm of a long chain, not with its length. Labels are written after
    each pass. A node with very many links only meets partial minima and
    skew-split joins, never one task. Both sides of each join are shuffled: labels
    sent to every task would go through the driver again in each pass.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    edges = stage(pairs.union(pairs.select("other", "node")).distinct())
    labels = stage(edges.groupBy("node").agg(F.min("other").alias("least"))
                   .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other").hint("merge"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = stage(labels.join(near.hint("merge"), "node")
                      .select("node", F.least("component", "near").alias("component"),
                              (F.col("near") < F.col("component")).alias("changed")))
        parents = lower.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        labels = stage(lower.join(parents.hint("merge"), "component").select("node", F.col("parent").alias("component")))
        if lower.where("changed").isEmpty():
            return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node, component`` for all nodes in ``links`` (a, b).

    In each round every node learns the smallest node among its neighbours'
    labels and then that node's own label, so long chains take few rounds.
    A node with very many neighbours is no burden: minima are aggregated
    before the shuffle.
    """
    pairs = links.select("a", "b").where("a != b")
    both = written(pairs.union(pairs.select("b", "a")).distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("heard"))
        met = labels.join(heard, labels.node == heard.a, "left").select("node", "component", F.least("component", "heard").alias("next"))
        parent = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        moved = written(met.join(parent, "next", "left").select("node", F.col("component").alias("old"), F.least("next", "above").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels

"""Connected components of a large undirected graph, as iterated DataFrame joins.

Each round gives every node the smallest label among itself and its
neighbours, then jumps each label to its own label's label (pointer
jumping), which halves the length of chains.  Labels are checkpointed to
the shared checkpoint folder every round, so lineage stays short and a
lost executor only costs the current round.  The loop stops when no label
changes, checked by one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node; the component is its smallest node.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    Edges whose ends are missing from ``nodes`` add those ends as nodes.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both_ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both_ways = both_ways.distinct().checkpoint()
    all_nodes = nodes.select("node").unionByName(both_ways.select(F.col("src").alias("node")))
    labels = all_nodes.distinct().select("node", F.col("node").alias("label")).checkpoint()

    while True:
        offered = both_ways.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        lowest = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        parent = lowest.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        jumped = lowest.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")

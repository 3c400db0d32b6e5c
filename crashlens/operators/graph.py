"""Connected components of a bipartite graph, as Spark joins and
aggregations.

Nodes of interest (crashes) are linked through shared items (vehicles by
VIN). Instead of emitting every pair of nodes that share an item -- which is
quadratic in the item's degree -- each round sends node labels through the
items: an item takes the smallest label of its nodes, a node the smallest
label of its items. A pointer-jumping step (a node takes its label's label)
shortens long chains, so the number of rounds grows with the logarithm of
the component diameter rather than the diameter itself. Each round's labels
are checkpointed to the shared checkpoint folder, which bounds the lineage
and lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, node: str, item: str, keep_singletons: bool = False) -> DataFrame:
    """Components of the graph whose ``links`` rows (node, item) attach a
    node to an item. Returns (node, component), component being the
    smallest node id of its component. Nodes must be orderable ids; NULLs
    are ignored. Rounds go on until no label changes.

    Items attached to a single node link nothing, so by default they are
    dropped before the rounds start (usually most of them), and nodes
    reached only through such items -- components of one node -- are left
    out of the result. ``keep_singletons`` keeps every linked node.
    """
    edges = (
        links.where(F.col(node).isNotNull() & F.col(item).isNotNull())
        .select(node, item)
        .distinct()
    )
    if not keep_singletons:
        shared = edges.groupBy(item).agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") >= 2)
        edges = edges.join(shared.select(item), item, "left_semi")
    edges = edges.checkpoint()
    labels = edges.groupBy(node).agg(F.min(node).alias("label")).checkpoint()
    while True:
        item_label = edges.join(labels, node).groupBy(item).agg(F.min("label").alias("item_label"))
        pulled = (
            edges.join(item_label, item)
            .groupBy(node)
            .agg(F.min("item_label").alias("pulled"))
            .join(labels, node)
            .select(node, F.least("pulled", "label").alias("label"))
        )
        # Pointer jumping: take the current label of the node named by the label.
        jumped = (
            pulled.alias("a")
            .join(pulled.alias("b"), F.col("a.label") == F.col(f"b.{node}"), "left")
            .select(F.col(f"a.{node}").alias(node),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), node).where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")

"""Device identity resolution: link the feed's asset id, the inventory id and the asset tag.

The three identifiers are nodes of one graph; an issue row links its asset and inventory
ids, an inventory row links its inventory id and tag. Each connected component is a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.components import connected_components


def identity_edges(issues: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, kind, ams_id) and undirected edges (src, dst) of the identity graph."""
    asset_node = F.concat(F.lit("asset:"), F.col("asset_id"))
    ams_node = F.concat(F.lit("ams:"), F.col("ams_id").cast("string"))
    tag_node = F.concat(F.lit("tag:"), F.upper(F.trim(F.col("asset_tag"))))
    feed = issues.filter(F.col("asset_id").isNotNull()).select("asset_id", "ams_id").distinct()
    inventory = history.select("ams_id", "asset_tag").distinct()
    nodes = (
        feed.select(asset_node.alias("node"), F.lit("asset").alias("kind"),
                    F.lit(None).cast("bigint").alias("ams_id"))
        .unionByName(
            feed.filter(F.col("ams_id").isNotNull()).select(
                ams_node.alias("node"), F.lit("ams").alias("kind"), "ams_id"
            )
        )
        .unionByName(
            inventory.filter(F.col("ams_id").isNotNull()).select(
                ams_node.alias("node"), F.lit("ams").alias("kind"), "ams_id"
            )
        )
        .unionByName(
            inventory.filter(F.col("asset_tag").isNotNull()).select(
                tag_node.alias("node"), F.lit("tag").alias("kind"),
                F.lit(None).cast("bigint").alias("ams_id"),
            )
        )
        .distinct()
    )
    links = feed.filter(F.col("ams_id").isNotNull()).select(
        asset_node.alias("src"), ams_node.alias("dst")
    ).unionByName(
        inventory.filter(F.col("ams_id").isNotNull() & F.col("asset_tag").isNotNull()).select(
            ams_node.alias("src"), tag_node.alias("dst")
        )
    )
    edges = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return nodes, edges.distinct()


def identity_components(issues: DataFrame, history: DataFrame) -> DataFrame:
    """One row per identifier node with its component's smallest ams_id and size."""
    nodes, edges = identity_edges(issues, history)
    linked = connected_components(edges).withColumnRenamed("component", "label")
    labels = nodes.select("node").distinct().join(linked, "node", "left").withColumn("label", F.coalesce("label", "node"))
    kinds = nodes.groupBy("node").agg(F.first("kind").alias("kind"), F.max("ams_id").alias("ams_id"))
    labelled = kinds.join(labels, "node")
    per_component = labelled.groupBy("label").agg(
        F.min("ams_id").alias("component_ams_id"), F.count(F.lit(1)).alias("component_size")
    )
    return labelled.join(per_component, "label").select(
        "node", "kind", "component_ams_id", "component_size"
    )

"""Connected components of entities linked through shared keys.

Entities (catalog lines, roster entries) carry keys (an item id, a phone, a
name); two entities sharing a key are linked and links chain. Each key becomes
a star from its smallest entity to the others, which is linear in the number
of links (never all pairs within a key). Labels then shrink to the smallest
entity id reachable, by alternating two steps until nothing changes:

* hooking: every entity takes the smallest label among its star neighbours;
* shortcutting: every entity takes the label of its label (pointer jumping),
  which halves chains and keeps the number of rounds near logarithmic.

Each round's labels are checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import shared_dir


def star_edges(links: DataFrame, entity: str, key: str) -> DataFrame:
    """Undirected edges (src, dst) joining each entity to its key's smallest entity."""
    hubs = links.groupBy(key).agg(F.min(entity).alias("_hub"))
    spokes = (links.join(hubs, key)
              .where(F.col(entity) != F.col("_hub"))
              .select(F.col(entity).alias("src"), F.col("_hub").alias("dst")))
    return spokes.unionByName(spokes.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(entities: DataFrame, entity: str, edges: DataFrame,
                         checkpoint_every: int = 1) -> DataFrame:
    """Label every entity with the smallest entity id of its component.

    ``entities`` has one row per entity id in column ``entity``; ``edges`` has
    undirected (src, dst) pairs. Returns (``entity``, ``component``). Rounds
    run until no label changes; each round costs two joins and an aggregate.
    """
    shared_dir(entities.sparkSession)  # checkpoints go to the shared folder
    edges = edges.checkpoint()
    labels = entities.select(F.col(entity).alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint()
    rounds = 0
    while True:
        rounds += 1
        # Hooking: smallest label among neighbours and self.
        neighbour = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                     .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("_nl")))
        hooked = (labels.join(neighbour, "node", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("_nl"), F.col("label"))).alias("label")))
        # Shortcutting: adopt the label's own label.
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("_gl"))
        jumped = (hooked.join(parent, "label", "left")
                  .join(labels.select("node", F.col("label").alias("_old")), "node")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("_gl"), F.col("label"))).alias("label"),
                          "_old"))
        jumped = jumped.withColumn("_changed", F.col("label") != F.col("_old")).drop("_old")
        if rounds % checkpoint_every == 0:
            jumped = jumped.checkpoint()
        settled = jumped.where(F.col("_changed")).isEmpty()
        labels = jumped.drop("_changed")
        if settled:
            break
    return labels.select(F.col("node").alias(entity), F.col("label").alias("component"))

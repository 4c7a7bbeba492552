"""Connected components of listings linked through shared keys.

Links are given as (node, key) memberships: two nodes are linked when they
share a key. Instead of emitting every pair of nodes within a key (quadratic in
the key's size), labels propagate through the key nodes: each key takes the
smallest label of its members, each member takes the smallest label of its
keys, and this repeats until no label changes. Every round is two grouped
minimums and two joins; the number of rounds grows with the diameter of a
component, not with its size.

Each round's labels are checkpointed to the session's checkpoint folder, so a
long loop neither grows an ever deeper lineage nor recomputes earlier rounds
after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.session import shared_dir


def smallest_label_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``memberships`` has one row per (node, key); node ids must be orderable.
    Returns (node, component).
    """
    spark = memberships.sparkSession
    shared_dir(spark)
    edges = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        key_label = (edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel")))
        proposed = (edges.join(key_label, "key").groupBy("node").agg(F.min("klabel").alias("new")))
        updated = (labels.join(proposed, "node", "left")
                   .select("node", F.least(F.col("label"), F.coalesce(F.col("new"), F.col("label")))
                           .alias("new_label"), "label"))
        updated = updated.checkpoint()
        changed = updated.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = updated.select("node", F.col("new_label").alias("label"))
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))

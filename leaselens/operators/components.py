"""Connected components of MAC addresses linked by a shared host name.

Randomized MACs change while the host name a device reports stays, so MACs
that ever reported the same (trimmed, lower-cased) host name are probably one
device.  Links are transitive.  Components are found by min-label
propagation on the bipartite MAC / host-name graph: each host name takes the
smallest label of its MACs, each MAC the smallest label of its host names,
until nothing changes.  Every step is a grouped minimum (combined map-side),
so a host name shared by very many MACs is never expanded into pairs.
Lineage is cut with ``checkpoint()`` in the cluster's checkpoint folder so
long chains do not grow the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.config import shared_dir

CHECKPOINT_EVERY = 4


def mac_host_edges(leases: DataFrame) -> DataFrame:
    """Distinct (mac, host) pairs, 'blank' MACs and host names left out."""
    host = F.lower(F.trim(F.col("hostname")))
    return (
        leases.where((F.col("mac") != F.lit("blank")) & F.col("hostname").isNotNull())
        .select("mac", host.alias("host"))
        .where(F.col("host") != F.lit("blank"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """mac and label (the smallest MAC of its component), iterated to a fixed point.

    The edge list is checkpointed once, so the rounds do not re-read the
    lease log; each round's labels are fully materialised by the count that
    decides whether another round is needed.
    """
    shared_dir(edges.sparkSession)  # makes sure that checkpoint() has a folder
    edges = edges.checkpoint()
    labels = edges.select("mac").distinct().withColumn("label", F.col("mac"))
    kept, step = labels, 0
    while True:
        step += 1
        host_min = edges.join(labels, "mac").groupBy("host").agg(F.min("label").alias("hl"))
        proposed = edges.join(host_min, "host").groupBy("mac").agg(F.min("hl").alias("nl"))
        new = (
            labels.join(proposed, "mac", "left")
            .select("mac", F.least("label", F.coalesce("nl", "label")).alias("label"),
                    (F.coalesce("nl", "label") < F.col("label")).alias("_moved"))
        )
        # checkpoint() writes to the shared checkpoint folder and cuts the plan;
        # between checkpoints the labels are cached (and recomputable).
        new = new.checkpoint() if step % CHECKPOINT_EVERY == 0 else new.cache()
        moved = new.where("_moved").count()
        kept.unpersist()
        kept = new
        labels = new.select("mac", "label")
        if moved == 0:
            return labels


def link_random_macs(leases: DataFrame) -> DataFrame:
    """mac, component (smallest MAC linked to it) and size (MACs in the component)."""
    comp = connected_components(mac_host_edges(leases))
    sizes = comp.groupBy("label").agg(F.count("*").alias("size"))
    return comp.join(sizes, "label").select("mac", F.col("label").alias("component"), "size")

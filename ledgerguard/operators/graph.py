"""Connected components of an edge list, as iterated Spark joins.

Each round every node takes the smallest label among itself and its
neighbours, twice unless told otherwise, then jumps to its label's label
(shortcutting), which roughly halves the remaining distance per round.  Labels are materialized with
``materialize`` (a cached checkpoint) each round so that the lineage stays short and a lost
executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.session import ensure_checkpoint_dir, materialize

HOPS_PER_ROUND = 2


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, hops: int = HOPS_PER_ROUND) -> DataFrame:
    """``(node, label)`` for every node of ``edges`` (columns ``src``, ``dst``)
    and of ``nodes`` (column ``node``): the label is the smallest node of its
    component.  Node values only need to be comparable.

    ``hops`` is how often labels spread per round.  Each further hop doubles the
    plan that the driver holds, so one is best where links mostly form stars."""
    ensure_checkpoint_dir(edges.sparkSession)
    both = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
        .transform(materialize)
    )
    all_nodes = both.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.union(nodes.select("node"))
    labels = all_nodes.distinct().withColumn("label", F.col("node")).transform(materialize)
    while True:
        # The hops of min-label propagation, then one shortcut, per checkpoint.
        hooked = labels.select("node", "label", F.col("label").alias("_old"))
        for _hop in range(hops):
            spread = both.join(hooked.select(F.col("node").alias("src"), "label"), "src").select(
                F.col("dst").alias("node"), "label", F.lit(None).alias("_old")
            )
            hooked = (
                hooked.unionByName(spread)
                .groupBy("node")
                .agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
            )
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        jumped = hooked.join(parent, "label", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label"),
            "_old",
        ).transform(materialize)
        labels = jumped.select("node", "label")
        if jumped.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels


def dependency_levels(nodes: DataFrame, deps: DataFrame) -> DataFrame:
    """``(node, level)`` for every node: 0 without dependencies, else one more
    than its deepest dependency; NULL on a dependency cycle or behind one.

    ``deps`` holds ``(node, dep)`` pairs; dependencies on nodes missing from
    ``nodes``, and on the node itself, are ignored.  Levels are assigned in
    rounds of joins: a node gets its level once all of its dependencies have
    one.  Each round is checkpointed; the number of rounds is the depth of the
    deepest chain.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.select("node").distinct()
    deps = (
        deps.select("node", "dep")
        .filter(F.col("node") != F.col("dep"))
        .distinct()
        .join(nodes.select(F.col("node").alias("dep")), "dep", "left_semi")
        .join(nodes, "node", "left_semi")
        .transform(materialize)
    )
    levels = nodes.join(deps.select("node").distinct(), "node", "left_anti").withColumn(
        "level", F.lit(0)
    ).transform(materialize)
    pending = deps
    while True:
        known = levels.select(F.col("node").alias("dep"), F.col("level").alias("_dl"))
        ready = (
            pending.join(known, "dep", "left")
            .groupBy("node")
            .agg(F.count(F.lit(1)).alias("_n"), F.count("_dl").alias("_known"), F.max("_dl").alias("_max"))
            .filter(F.col("_n") == F.col("_known"))
            .select("node", (F.col("_max") + 1).alias("level"))
        ).transform(materialize)
        if ready.limit(1).count() == 0:
            break
        levels = levels.unionByName(ready).transform(materialize)
        pending = pending.join(ready.select("node"), "node", "left_anti").transform(materialize)
    return nodes.join(levels, "node", "left").select("node", F.col("level").cast("int"))

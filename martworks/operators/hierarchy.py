"""Walking an adjacency-list hierarchy upward, with joins.

Categories store only their direct parent.  ``walk_to_root`` climbs one level
per iteration with an equi-join against the node table, so the work is one
join per level of the deepest chain, never a self cross join.  Each chain ends
at a root (NULL parent), at a parent id that names no node, or when it comes
back to a node it has already visited (a cycle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "ok"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, label_col: str) -> DataFrame:
    """Resolve every node's chain of ancestors.

    Output, one row per node: ``node_id``; ``status`` (ok, missing_parent or
    cycle); ``root_id`` and ``depth`` (steps to the root; NULL unless ok);
    ``labels``, the labels from the topmost reached node down to the node;
    ``visited``, the node and every existing ancestor reached; and
    ``missing_id``, the parent id that names no node.
    """
    base = nodes.select(
        F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"), F.col(label_col).alias("_label")
    )
    state = base.select(
        F.col("_id").alias("node_id"),
        F.col("_id").alias("cur"),
        F.col("_parent").alias("cur_parent"),
        F.lit(0).alias("depth"),
        F.array(F.col("_label")).alias("labels"),
        F.array(F.col("_id")).alias("visited"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast(base.schema["_parent"].dataType).alias("missing_id"),
    )
    done = None
    while True:
        # Decide rows whose current node is a root.
        roots = state.filter(F.col("cur_parent").isNull()).withColumn("status", F.lit(OK))
        climbing = state.filter(F.col("cur_parent").isNotNull())
        step = climbing.join(
            base.select(F.col("_id").alias("_pid"), F.col("_parent").alias("_pparent"), F.col("_label").alias("_plabel")),
            F.col("cur_parent") == F.col("_pid"),
            "left",
        )
        missing = step.filter(F.col("_pid").isNull()).select(
            *[F.col(c) for c in state.columns if c not in ("status", "missing_id")],
            F.lit(MISSING_PARENT).alias("status"),
            F.col("cur_parent").alias("missing_id"),
        )
        found = step.filter(F.col("_pid").isNotNull())
        cycles = found.filter(F.array_contains("visited", F.col("_pid"))).select(
            *[F.col(c) for c in state.columns if c != "status"], F.lit(CYCLE).alias("status")
        ).select(*state.columns)
        advanced = found.filter(~F.array_contains("visited", F.col("_pid"))).select(
            "node_id",
            F.col("_pid").alias("cur"),
            F.col("_pparent").alias("cur_parent"),
            (F.col("depth") + 1).alias("depth"),
            F.concat(F.array(F.col("_plabel")), F.col("labels")).alias("labels"),
            F.concat(F.col("visited"), F.array(F.col("_pid"))).alias("visited"),
            F.lit(None).cast("string").alias("status"),
            F.col("missing_id"),
        )
        # Decided rows are one join away from the checkpointed state, so only
        # the rows still climbing are checkpointed to cut the lineage.
        decided = roots.unionByName(missing.select(*state.columns)).unionByName(cycles)
        done = decided if done is None else done.unionByName(decided)
        state = advanced.checkpoint()
        if state.isEmpty():
            break
    return done.select(
        "node_id",
        "status",
        F.when(F.col("status") == OK, F.col("cur")).alias("root_id"),
        F.when(F.col("status") == OK, F.col("depth")).alias("depth"),
        "labels",
        "visited",
        "missing_id",
    )

"""Dense surrogate keys that follow insert order, computed in parallel.

A global ``row_number()`` without a partition runs in a single task, and
``monotonically_increasing_id()`` leaves gaps.  ``assign_keys`` instead
range-partitions the rows on the insert order, sorts each range, numbers rows
within their range, and adds the running count of all earlier ranges.  The
per-range counts have one row per range (at most the shuffle partition
count), so that table is broadcast.  Hot values of the leading column do not matter: range
boundaries are drawn from the full sort key plus a tie-breaker, so a large
batch, or a large group of identical copies, spreads over many ranges.  The numbered ranges are written once to the checkpoint folder,
so the counts and the numbering always see the same layout, also when tasks
are retried or executors lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: list[str | Column],
    start: int = 1,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``key`` = start, start+1, ... following ``order_by``.

    ``order_by`` must be a total order up to identical rows: rows that tie
    on it receive consecutive keys in either order.  The keys do not depend on
    how ``df`` is partitioned.
    """
    # Rows that tie on the order (copies) get a tie-breaker, so that range
    # boundaries can fall inside a large group of copies too.
    tied = df.withColumn("_mw_tie", F.monotonically_increasing_id())
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by] + [F.col("_mw_tie")]
    # Without a fixed count, adaptive execution sizes the ranges to the data by
    # merging neighbouring ones, which keeps them in order.
    repartitioned = (tied.repartitionByRange(num_ranges, *order_cols) if num_ranges
                     else tied.repartitionByRange(*order_cols))
    ranged = (
        repartitioned
        .sortWithinPartitions(*order_cols)
        .withColumn("_mw_range", F.spark_partition_id())
        .withColumn("_mw_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # Range bounds come from sampling, and positions from the physical layout:
    # both must be read from one materialization, never recomputed per use.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_mw_range").agg(F.count(F.lit(1)).alias("_mw_rows"))
    running = Window.orderBy("_mw_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_mw_range", F.coalesce(F.sum("_mw_rows").over(running), F.lit(0)).alias("_mw_before")
    )
    keyed = ranged.join(F.broadcast(offsets), "_mw_range")
    return keyed.select(
        (F.lit(start).cast("long") + F.col("_mw_before") + F.col("_mw_pos")).alias(key),
        *[F.col(c) for c in df.columns],
    )


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest stored key, or 1 for an empty table."""
    top = df.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1

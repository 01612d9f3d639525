"""Running totals that no single task has to compute, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(df: DataFrame, value: str, within: str, order_by: list[str | Column], into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same ``within`` that come earlier.

    ``order_by`` must be a total order within a group.  Rows are dealt to ranges
    of group and order, so a best-selling product spreads over many tasks; what
    earlier ranges sum to is added from one row per range and group.  A NULL
    ``within`` is a group.  The ranges are written once to the checkpoint folder,
    because their bounds come from sampling.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(F.col(within), *order).withColumn("_mw_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(F.col(within).alias("_mw_within"), F.col("_mw_range").alias("_mw_of")).agg(F.sum(value).alias("_mw_sum"))
    ahead = Window.partitionBy("_mw_within").orderBy("_mw_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_mw_within", "_mw_of", F.coalesce(F.sum("_mw_sum").over(ahead), F.lit(0)).alias("_mw_earlier"))
    inside = Window.partitionBy(within, "_mw_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(sums, F.col(within).eqNullSafe(F.col("_mw_within")) & (F.col("_mw_range") == F.col("_mw_of")))
    total = F.col("_mw_earlier") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(into, total).select(*df.columns, into)

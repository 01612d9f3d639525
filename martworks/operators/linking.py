"""Grouping rows that share values, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(held: DataFrame) -> DataFrame:
    """The smallest id that each id reaches over shared values: rows (``id``, ``root``).

    ``held`` has rows (``id``, ``value``): an id holds a value.  Ids that share no
    value with another are absent from the result.  Each round hands every value
    the smallest root among its holders and back, then follows each root to its
    own root, so long chains shrink quickly; no pairs are listed, so a value held
    by many ids costs one row each.
    """
    held = held.select("id", "value").distinct()
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    held = held.join(shared.select("value"), "value", "left_semi").checkpoint()
    roots = held.select("id").distinct().withColumn("root", F.col("id"))
    before = None
    while True:
        lowest = held.join(roots, "id").groupBy("value").agg(F.min("root").alias("root"))
        reached = held.join(lowest, "value").groupBy("id").agg(F.min("root").alias("root"))
        further = reached.select(F.col("id").alias("_root"), F.col("root").alias("_further"))
        roots = reached.join(further, F.col("root") == F.col("_root"), "left").select(
            "id", F.least("root", F.coalesce("_further", "root")).alias("root")).checkpoint()
        # roots only fall, so an unchanged checksum means that all have arrived
        state = roots.agg(F.bit_xor(F.xxhash64("id", "root"))).first()[0]
        if state == before:
            return roots
        before = state

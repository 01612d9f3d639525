"""Sorting, top-k and shares of a total.

``top_k`` plans as ``TakeOrderedAndProject``: every task keeps its own best k
rows and only those reach the final merge.  ``top_k_per_group`` and
``percent_of_total`` use windows and are meant for already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in tie_break]]


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Sort descending on ``measure`` (NULLs last), then ascending on ``tie_break``."""
    return df.orderBy(*_order(measure, tie_break))


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of :func:`sort_by_measure`; ties at the cut go to the lowest ``tie_break``."""
    return sort_by_measure(df, measure, tie_break).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, k: int, tie_break: Sequence[str], rank: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Ranks 1..k of each group by ``measure`` descending, ties to the lowest ``tie_break``.

    Two stages keep a large group from landing in one task: rows are first
    spread over ``salt_buckets`` sub-groups by a hash of ``tie_break``, each
    keeps its own best k, and only those (at most k x buckets per group) are
    ranked per group.  Any row of the final top k is in its bucket's top k,
    so the result is exact.
    """
    order = _order(measure, tie_break)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tie_break]), F.lit(salt_buckets))
    pre = Window.partitionBy(*group, "_mw_salt").orderBy(*order)
    survivors = (df.withColumn("_mw_salt", salt)
                 .withColumn("_mw_pre", F.row_number().over(pre))
                 .filter(F.col("_mw_pre") <= k)
                 .drop("_mw_salt", "_mw_pre"))
    w = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def percent_of_total(grouped: DataFrame, value: str, name: str = "percentage", digits: int = 5) -> DataFrame:
    """Add each row's share of the column total, times 100, rounded to ``digits``.

    The total is a window over all rows, which runs in one task: apply it to
    aggregated rows only, never to line-level data.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    # Exact decimal arithmetic, rounded half up, then handed out as a double.
    share = F.col(value).cast("decimal(20,0)") * F.expr("100.0") / total.cast("decimal(20,0)")
    return grouped.withColumn(name, F.round(share, digits).cast("double"))

"""Integrity checks a relational database applies on insert.

Each check returns the offending rows; an empty result is a pass.  All are
single scans, aggregations with map-side combine, or anti-joins, so they run
in parallel whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names_array(flags: dict[str, Column]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    parts = [F.when(flag, F.lit(name)) for name, flag in flags.items()]
    if not parts:
        return F.array().cast("array<string>")
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def null_violations(df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]) -> DataFrame:
    """One row per input row and required column that is NULL there.

    Output: ``id_columns`` then ``column_name``.  Repeated input rows give
    repeated output rows.
    """
    nulls = _names_array({c: F.col(c).isNull() for c in columns})
    return (
        df.select(*id_columns, F.explode(nulls).alias("column_name"))
    )


def key_violations(df: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Key values that are NULL or occur more than once.

    ``copies`` counts the rows of ``df`` with the value, plus stored rows of
    ``existing`` when given.  NULL keys form one row.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    if existing is not None:
        stored = existing.groupBy(key).agg(F.count(F.lit(1)).alias("stored"))
        counted = counted.join(stored, key, "left").select(
            key, (F.col("copies") + F.coalesce(F.col("stored"), F.lit(0))).alias("copies")
        )
    return counted.filter(F.col(key).isNull() | (F.col("copies") > 1))


def shared_values(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Non-NULL values of ``columns`` held by two or more rows.

    Output: ``column_name``, ``value``, ``users`` (row count) and ``ids``
    (the rows' ``id_column`` ascending).  Values are compared exactly, and
    NULLs never conflict.  Counting runs first with map-side combine; ids are
    gathered only for the values that are shared.
    """
    stacked = df.select(
        F.col(id_column).alias("_id"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_cv"),
    ).select("_id", "_cv.column_name", "_cv.value").filter(F.col("value").isNotNull())
    counts = (stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("users"))
              .filter(F.col("users") > 1))
    ids = (stacked.join(counts.select("column_name", "value"), ["column_name", "value"], "left_semi")
           .groupBy("column_name", "value").agg(F.sort_array(F.collect_list("_id")).alias("ids")))
    return counts.join(ids, ["column_name", "value"])


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not exactly one of ``allowed``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_key``.

    An anti-join: Spark broadcasts a small parent, and otherwise sort-merges
    with adaptive splitting of hot child keys.
    """
    keys = parent.select(F.col(parent_key).alias("_mw_parent")).filter(F.col("_mw_parent").isNotNull())
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_mw_parent"), "left_anti"))


def has_parent(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str, few: bool = True) -> DataFrame:
    """Add boolean ``flag``: true where non-NULL ``column`` has no parent.

    Keeps every row of ``df``.  The parent is first reduced to the keys that
    ``df`` holds, so that a small ``df`` does not shuffle a large parent; where
    ``df`` is not ``few`` rows beside the parent, that would only compute it
    twice.  Keys are de-duplicated so that the left join never multiplies rows.
    """
    keys = parent.select(F.col(parent_key).alias("_mw_parent")).filter(F.col("_mw_parent").isNotNull())
    if few:
        keys = keys.join(df.select(F.col(column).alias("_mw_parent")).distinct(), "_mw_parent", "left_semi")
    keys = keys.distinct().withColumn("_mw_found", F.lit(True))
    joined = df.join(keys, F.col(column) == F.col("_mw_parent"), "left")
    return joined.withColumn(
        flag, F.col(column).isNotNull() & F.col("_mw_found").isNull()
    ).drop("_mw_parent", "_mw_found")


def too_long(column: str, max_length: int) -> Column:
    """True where the text has more than ``max_length`` characters."""
    return F.coalesce(F.char_length(F.col(column)) > F.lit(max_length), F.lit(False))


def names_where(flags: dict[str, Column]) -> Column:
    """Array of the flag names that are true, in the given order."""
    return _names_array({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})

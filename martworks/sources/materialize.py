"""Store a query result as a catalog table, replacing the previous one safely.

The new rows are written to a staging table first.  Only when that write has
finished is the previous table renamed aside and the staging table renamed
into its place, so readers never see a half-written table and a failed
computation leaves the previous table as it was.  The previous version is kept
under a ``__replaced_<id>`` name for the operator to drop; nothing is deleted
here except a staging table this call created itself.

A process can be killed between two renames.  The swap is therefore noted in a
property of the last staging table to move, and :func:`finish_swaps` completes it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

SWAP_PROPERTY = "martworks.swap"


def materialize(df: DataFrame, store, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``store``'s table ``table`` and return the stored table."""
    spark = df.sparkSession
    swap_in(spark, store, {table: stage(df, store, table, partition_by)})
    if partition_by:
        # A renamed partitioned table still lists the staging partition paths.
        spark.sql(f"ALTER TABLE {store.qualified(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(store.qualified(table))
    return spark.table(store.qualified(table))


def stage(df: DataFrame, store, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new staging table next to ``table`` and return its name.

    A write that fails leaves no staging table behind.
    """
    staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
    writer = df.write.format("parquet").option("compression", "zstd").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(store.qualified(staging))
    except Exception:
        if store.exists(df.sparkSession, staging):
            df.sparkSession.sql(f"DROP TABLE {store.qualified(staging)}")
        raise
    return staging


def rename(spark, store, old: str, new: str) -> None:
    """Give a table of ``store`` another name."""
    spark.sql(f"ALTER TABLE {store.qualified(old)} RENAME TO {store.qualified(new)}")


def swap_in(spark, store, staged: dict[str, str]) -> None:
    """Rename every staged table into place, or none.

    All data is already written when this runs, so the swaps take moments.  If a
    rename fails, those before it are taken back in reverse order and the error
    is raised.  Previous versions are kept under ``__replaced_<id>`` names.
    """
    for last, older in _noted_swaps(spark, store).items():
        still = {table: staging for table, staging in older.items() if table not in staged}
        if still != older:  # what is swapped in now is newer
            _note_swap(spark, store, last, still)
    *_, (last_table, last_staging) = staged.items()
    _note_swap(spark, store, last_staging, staged)
    done: list[tuple[str, str]] = []
    try:
        for move in _moves(spark, store, staged):
            rename(spark, store, *move)
            done.append(move)
    except Exception:
        for old, new in reversed(done):
            rename(spark, store, new, old)
        _forget_swap(spark, store, last_staging)
        raise
    finally:
        for table in staged:
            if store.exists(spark, table):
                spark.catalog.refreshTable(store.qualified(table))
    _forget_swap(spark, store, last_table)


def finish_swaps(spark, store) -> list[str]:
    """Complete the swaps that killed processes left half done; return the tables put in place.

    Tables replaced again since then keep their newer version.  Call this while
    no other job replaces tables of the same database: a swap under way looks
    like one cut short.  If it fails or is killed itself, call it again.
    """
    finished = []
    for last, staged in _noted_swaps(spark, store).items():
        left = {table: staging for table, staging in staged.items() if store.exists(spark, staging)}
        for move in _moves(spark, store, left):
            rename(spark, store, *move)
        for table, staging in left.items():
            if any(column.isPartition for column in spark.catalog.listColumns(store.qualified(table))):
                spark.sql(f"ALTER TABLE {store.qualified(table)} RECOVER PARTITIONS")
            spark.catalog.refreshTable(store.qualified(table))
            if staging == last:
                _forget_swap(spark, store, table)
        if last not in left.values():
            _forget_swap(spark, store, last)
        finished += left
    return finished


def _moves(spark, store, staged: dict[str, str]):
    """Renames that put staged tables into place, each decided when the one before it is done."""
    tag = uuid.uuid4().hex[:12]
    for table, staging in staged.items():
        if store.exists(spark, table):
            yield table, f"{table}__replaced_{tag}"
        yield staging, table


def _note_swap(spark, store, last: str, staged: dict[str, str]) -> None:
    spark.sql(f"ALTER TABLE {store.qualified(last)} SET TBLPROPERTIES ('{SWAP_PROPERTY}' = '{json.dumps(staged)}')")


def _forget_swap(spark, store, table: str) -> None:
    spark.sql(f"ALTER TABLE {store.qualified(table)} UNSET TBLPROPERTIES IF EXISTS ('{SWAP_PROPERTY}')")


def _noted_swaps(spark, store) -> dict[str, dict[str, str]]:
    """Swaps not yet completed: the last staging table to move, and staging tables by the table each replaces."""
    found = {}
    for row in spark.sql(f"SHOW TABLES IN `{store.database}` LIKE '*__staging_*'").collect():
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {store.qualified(row['tableName'])}").collect()}
        if SWAP_PROPERTY in properties:
            found[row["tableName"]] = json.loads(properties[SWAP_PROPERTY])
    return found

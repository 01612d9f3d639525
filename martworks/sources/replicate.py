"""Full-table copies between stores, driven by import specs, and their audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martworks.sources.specs import discover
from martworks.sources.stores import Partitioning, Store, partitioning_for


@dataclass(frozen=True)
class CopyResult:
    table: str
    target_table: str
    row_count: int


def replicate_table(
    spark: SparkSession,
    source: Store,
    table: str,
    target: Store,
    target_table: str | None = None,
    partitioning: Partitioning | None = None,
    keep_schema: bool = False,
) -> CopyResult:
    """Copy ``table`` in full from ``source`` to ``target``, replacing what the target held.

    No filter or conversion is applied.  A copy onto the same physical table
    is refused before anything runs: the overwrite would empty the table
    before the lazy read happens.  The row count is observed during the copy
    itself, without a second scan.
    """
    target_table = target_table or table
    if source.identity(table) == target.identity(target_table):
        raise ValueError(f"refusing to copy {table!r} onto itself")
    observation = Observation(f"copy_{target_table}")
    df = source.read(spark, table, partitioning).observe(observation, F.count(F.lit(1)).alias("rows"))
    target.write(df, target_table, mode="overwrite", keep_schema=keep_schema)
    return CopyResult(table, target_table, int(observation.get["rows"]))


COPY_SCHEMA = "table string, target_table string, row_count bigint"


def replicate_tables(spark: SparkSession, spec_dir: str, connections: dict[str, Store]) -> DataFrame:
    """Copy every table declared by an import spec below ``spec_dir``.

    Every spec is validated first, so an unknown task type fails the run
    before any table is copied.  A spec may name ``partition_column`` and
    ``num_partitions`` to read a JDBC source over that many connections.
    Returns one row per copy.
    """
    specs = [s for s in discover(spec_dir) if s.task_type == "import"]
    results = []
    for spec in specs:
        source = connections[spec.conn_id]
        partitioning = None
        if spec.partition_column and spec.num_partitions:
            partitioning = partitioning_for(spark, source, spec.table, spec.partition_column, spec.num_partitions)
        res = replicate_table(spark, source, spec.table, connections[spec.target_conn_id],
                              spec.target_table or spec.table, partitioning=partitioning)
        results.append((res.table, res.target_table, res.row_count))
    return spark.createDataFrame(results, COPY_SCHEMA)


def multiset_audit(source: DataFrame, target: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, both row counts, and whether the two are equal as multisets.

    Rows from both sides are tagged +1 and -1 and summed per distinct row, in
    one aggregation with map-side combine; NULLs group together.  The sides
    are equal exactly when every sum is zero.
    """
    cols = source.columns
    tagged = (source.select(*cols, F.lit(1).alias("_mw_side"))
              .unionByName(target.select(*cols, F.lit(-1).alias("_mw_side"))))
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_mw_side").alias("_mw_diff"),
        F.sum(F.when(F.col("_mw_side") == 1, 1).otherwise(0)).alias("_mw_src"),
        F.sum(F.when(F.col("_mw_side") == -1, 1).otherwise(0)).alias("_mw_tgt"),
    )
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_mw_src"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_mw_tgt"), F.lit(0)).cast("bigint").alias("target_rows"),
        (F.coalesce(F.sum(F.when(F.col("_mw_diff") != 0, 1).otherwise(0)), F.lit(0)) == 0).alias("matches"),
    )


def replication_audit(spark: SparkSession, pairs: list[tuple[str, Store, str, Store, str]]) -> DataFrame:
    """Audit copies given as ``(name, source, table, target, target_table)``."""
    audits = [multiset_audit(src.read(spark, t), tgt.read(spark, tt), name) for name, src, t, tgt, tt in pairs]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def replication_drift(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows added, removed and changed between two copies of a table, by ``key``.

    ``changed_columns`` names the differing columns in table order.  Null equals
    null only; text is compared exactly.  Unchanged rows are left out.
    """
    others = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*[F.col(f"`{c}`") for c in others]).alias("old"))
    new = after.select(key, F.struct(*[F.col(f"`{c}`") for c in others]).alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array(*[F.when(both & ~F.col("old").getField(c).eqNullSafe(F.col("new").getField(c)), F.lit(c)) for c in others])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, key, "full").select(key, change.alias("change"), F.array_compact(differing).alias("changed_columns")).where(
        "change != 'changed' OR size(changed_columns) > 0")

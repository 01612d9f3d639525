"""Building and maintaining marts in a catalog store.

* :func:`build_marts` runs the multi-statement SQL file of every ``insert``
  spec with Spark SQL scripting, so statements run in order, a semicolon in
  a quoted string is just text, and the first failing statement stops the
  script.
* :func:`materialize_mart_by_month` stores the mart partitioned by order month.
* :func:`daily_refresh` copies the five tables, rebuilds the mart from the
  copies and writes the four reports; each step replaces its table whole, so
  a rerun after a stop converges on the same state.
* :func:`build_incremental_mart` and :func:`refresh_incremental_mart` keep
  the mart current after checked loads by adding rows for new lines only.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import month_start
from martworks.plans import reports
from martworks.plans.sales import MART_COLUMNS, MART_TABLE, sales_analysis
from martworks.schema import SHOP_TABLES
from martworks.sources.materialize import materialize
from martworks.sources.replicate import replicate_tables
from martworks.sources.specs import discover
from martworks.sources.stores import CatalogStore, Store


def run_script(spark: SparkSession, store: CatalogStore, script: str) -> None:
    """Run a multi-statement SQL script with ``store``'s database current."""
    body = script.strip()
    if not body:
        return
    if not body.endswith(";"):
        body += ";"
    store.sql(spark, f"BEGIN\n{body}\nEND")


def build_marts(spark: SparkSession, spec_dir: str, store: CatalogStore,
                frames: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Build every mart declared by an insert spec below ``spec_dir``; return the built tables.

    The scripts read the store's tables, and ``frames`` under their names, so a
    mart's joins can be written once as a DataFrame and only stored by SQL.
    """
    for name, frame in (frames or {}).items():
        frame.createOrReplaceTempView(name)
    built = {}
    for spec in discover(spec_dir):
        if spec.task_type != "insert":
            continue
        with open(spec.sql_path, encoding="utf-8") as fh:
            run_script(spark, store, fh.read())
        if not store.exists(spark, spec.table):
            raise RuntimeError(f"{spec.path}: its SQL did not create table {spec.table!r}")
        built[spec.table] = store.read(spark, spec.table)
    return built


def run_specs(spark: SparkSession, spec_dir: str, connections: dict[str, Store], store: CatalogStore) -> dict[str, DataFrame]:
    """Make every declared copy, then build every declared mart in ``store``; return the built tables.

    All specs are read first, so an unknown task type changes nothing.  Marts read
    the copies by their target names.  The first failing copy or statement stops
    the run.
    """
    discover(spec_dir)
    replicate_tables(spark, spec_dir, connections)
    return build_marts(spark, spec_dir, store)


def mart_from_store(spark: SparkSession, store: Store) -> DataFrame:
    t = {name: store.read(spark, name) for name in SHOP_TABLES}
    return sales_analysis(t["shop_users"], t["shop_orders"], t["order_details"], t["products"],
                          t["product_categories"])


def materialize_mart_by_month(mart: DataFrame, store: CatalogStore, table: str = "sales_analysis_by_month") -> DataFrame:
    """Store the mart partitioned by ``order_month``; NULL order dates form their own partition."""
    monthly = mart.withColumn("order_month", month_start("order_date"))
    # Cluster rows by month so each task writes few partition files; unlike a
    # plain repartition, rebalancing lets adaptive execution split a large
    # month over several tasks instead of sending it all to one.
    monthly = monthly.hint("rebalance", "order_month")
    stored = materialize(monthly, store, table, partition_by=["order_month"])
    return stored.select(*MART_COLUMNS, "order_month")


# DuckDB statement of the month-partitioned mart's rows, over a mart statement.
MART_BY_MONTH_SQL_TEMPLATE = "SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM ({mart_sql})"


# The four reports the daily chain writes, by table name.
REPORT_TABLES = {
    "revenue_by_category": reports.revenue_by_category,
    "top_customers": reports.top_customers,
    "top_products": reports.top_products,
    "order_status_share": reports.order_status_share,
}


def daily_refresh(spark: SparkSession, import_specs: str, connections: dict[str, Store],
                  replica: CatalogStore) -> DataFrame:
    """Copy the five tables, rebuild the mart from the copies, then write the four reports.

    Every step replaces its target whole and only once it is complete, so a
    run stopped anywhere and started again ends in the same state as an
    uninterrupted one, and a second run on unchanged sources changes nothing.
    """
    replicate_tables(spark, import_specs, connections)
    mart = materialize(mart_from_store(spark, replica), replica, MART_TABLE)
    for name, build in REPORT_TABLES.items():
        materialize(build(mart), replica, name)
    return replica.read(spark, MART_TABLE)


# --- incremental refresh ---------------------------------------------------------

BASE_SUFFIX = "__base"
DELTA_PREFIX = "__lines_"


def _watermarks(spark: SparkSession, store: CatalogStore, table: str) -> tuple[int, int]:
    """Largest line id and order id the mart has considered so far."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {store.qualified(table + BASE_SUFFIX)}").collect()}
    line_hwm, order_hwm = int(props["martworks.max_line_id"]), int(props["martworks.max_order_id"])
    for name in _deltas(spark, store, table):
        line_to, order_to = name[len(table + DELTA_PREFIX):].split("_")
        line_hwm, order_hwm = max(line_hwm, int(line_to)), max(order_hwm, int(order_to))
    return line_hwm, order_hwm


def _deltas(spark: SparkSession, store: CatalogStore, table: str) -> list[str]:
    """Names of the delta tables added to the mart, ``<table>__lines_<line id>_<order id>``."""
    pattern = re.compile(re.escape(table + DELTA_PREFIX) + r"\d+_\d+")
    return sorted(t.name for t in spark.catalog.listTables(store.database) if pattern.fullmatch(t.name))


def _publish_view(spark: SparkSession, store: CatalogStore, table: str) -> None:
    parts = [table + BASE_SUFFIX] + _deltas(spark, store, table)
    cols = ", ".join(MART_COLUMNS)
    union = "\nUNION ALL\n".join(f"SELECT {cols} FROM {store.qualified(p)}" for p in parts)
    spark.sql(f"CREATE OR REPLACE VIEW {store.qualified(table)} AS {union}")


def build_incremental_mart(spark: SparkSession, store: CatalogStore, table: str = MART_TABLE) -> DataFrame:
    """Build the mart from ``store``'s tables as a base that later refreshes extend."""
    details, orders = store.read(spark, "order_details"), store.read(spark, "shop_orders")
    line_hwm = details.agg(F.max("order_detail_id")).first()[0] or 0
    order_hwm = orders.agg(F.max("order_id")).first()[0] or 0
    base = materialize(mart_from_store(spark, store), store, table + BASE_SUFFIX)
    spark.sql(f"ALTER TABLE {store.qualified(table + BASE_SUFFIX)} SET TBLPROPERTIES "
              f"('martworks.max_line_id' = '{line_hwm}', 'martworks.max_order_id' = '{order_hwm}')")
    _publish_view(spark, store, table)
    return base


def sales_of_lines(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Mart rows of some order lines; only the orders of these lines are joined to their buyers."""
    bought = tables["shop_orders"].join(lines.select("order_id").distinct(), "order_id", "left_semi")
    return sales_analysis(tables["shop_users"], bought, lines, tables["products"], tables["product_categories"])


def refresh_incremental_mart(spark: SparkSession, store: CatalogStore, table: str = MART_TABLE) -> DataFrame:
    """Add mart rows for order lines loaded since the last refresh; return the whole mart.

    New rows are those of lines above the line watermark, plus stored lines
    whose order is above the order watermark (they could not match before).
    They are written as a table named after the watermark range and then
    added to the mart view.  A rerun finds the range already written and adds
    nothing; a stop between the two steps is finished by the next run.
    """
    line_hwm, order_hwm = _watermarks(spark, store, table)
    details, orders = store.read(spark, "order_details"), store.read(spark, "shop_orders")
    line_to = details.agg(F.max("order_detail_id")).first()[0] or line_hwm
    order_to = orders.agg(F.max("order_id")).first()[0] or order_hwm
    if line_to > line_hwm or order_to > order_hwm:
        fresh = details.filter((F.col("order_detail_id") > line_hwm) | (F.col("order_id") > order_hwm))
        delta = sales_of_lines(fresh, {name: store.read(spark, name) for name in SHOP_TABLES})
        name = f"{table}{DELTA_PREFIX}{max(line_to, line_hwm)}_{max(order_to, order_hwm)}"
        materialize(delta, store, name)
    _publish_view(spark, store, table)
    return store.read(spark, table)

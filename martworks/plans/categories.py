"""The category tree: paths, broken chains, namesakes and revenue roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.hierarchy import OK, walk_to_root

PATH_SEPARATOR = " > "


def _walk(categories: DataFrame) -> DataFrame:
    return walk_to_root(categories, "category_id", "parent_category_id", "name")


def category_paths(categories: DataFrame) -> DataFrame:
    """Root, depth and 'root > ... > category' path of every category; broken chains get NULLs."""
    walked = _walk(categories)
    ok = F.col("status") == OK
    return walked.select(
        F.col("node_id").alias("category_id"),
        F.col("root_id").cast("int").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.when(ok, F.array_join("labels", PATH_SEPARATOR)).alias("path"),
        (~ok).alias("broken"),
    )


def category_hierarchy_check(categories: DataFrame) -> DataFrame:
    """Categories whose parent chain never reaches a root: a missing ancestor or a cycle."""
    walked = _walk(categories)
    return walked.filter(F.col("status") != OK).select(
        F.col("node_id").alias("category_id"),
        F.col("status").alias("problem"),
        F.col("missing_id").cast("int").alias("missing_id"),
    )


def category_name_collisions(categories: DataFrame) -> DataFrame:
    """Exact names held by two or more categories, with their ids ascending."""
    counts = categories.groupBy("name").agg(F.count(F.lit(1)).alias("categories")).filter(F.col("categories") > 1)
    ids = (categories.join(counts.select("name"), "name", "left_semi")
           .groupBy("name").agg(F.sort_array(F.collect_list("category_id")).alias("category_ids")))
    return counts.join(ids, "name")


CATEGORY_NAME_COLLISIONS_SQL = """
SELECT name, COUNT(*) AS categories, list(category_id ORDER BY category_id) AS category_ids
FROM product_categories GROUP BY name HAVING COUNT(*) > 1
"""


def category_rollup_revenue(mart: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Own revenue and revenue including every descendant category, for every category.

    Mart rows belong to their product's category.  Revenue is first reduced to
    one row per product, then to one per category; each category then adds its total to itself and to
    every existing ancestor its chain reaches (broken chains stop where they
    break), so the work is one row per (category, ancestor), not per line.
    """
    sold = mart.groupBy("product_id").agg(F.sum("total_price_per_product").alias("_sold"))
    own = (sold.join(products.select("product_id", "category_id"), "product_id")
           .groupBy("category_id").agg(F.sum("_sold").cast("decimal(31,2)").alias("_own")))
    walked = _walk(categories).select(F.col("node_id").alias("category_id"), "visited")
    spread = (walked.join(own, "category_id")
              .select(F.explode("visited").alias("ancestor"), "_own")
              .groupBy("ancestor").agg(F.sum("_own").alias("_subtree")))
    zero = F.lit(0).cast("decimal(31,2)")
    out = (categories.select("category_id", "name")
           .join(own, "category_id", "left")
           .join(spread.withColumnRenamed("ancestor", "category_id"), "category_id", "left"))
    return out.select(
        "category_id", "name",
        F.coalesce(F.col("_own"), zero).cast("decimal(31,2)").alias("own_revenue"),
        F.coalesce(F.col("_subtree"), zero).cast("decimal(38,2)").alias("subtree_revenue"),
    )


# DuckDB statement of the upward walk: one row per category, at the end of its chain.
_WALK_SQL = """
WITH RECURSIVE walk(node_id, cur, parent, depth, labels, visited) AS (
    SELECT category_id, category_id, parent_category_id, 0, [name], [category_id] FROM product_categories
    UNION ALL
    SELECT w.node_id, p.category_id, p.parent_category_id, w.depth + 1, list_prepend(p.name, w.labels),
           list_append(w.visited, p.category_id)
    FROM walk w JOIN product_categories p ON p.category_id = w.parent
    WHERE w.parent IS NOT NULL AND NOT list_contains(w.visited, w.parent)
),
ends AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY depth DESC) AS rn FROM walk
)
SELECT node_id, cur, parent, depth, labels, visited,
       CASE WHEN parent IS NULL THEN 'ok'
            WHEN parent NOT IN (SELECT category_id FROM product_categories) THEN 'missing_parent'
            ELSE 'cycle' END AS status
FROM ends WHERE rn = 1
"""

CATEGORY_PATHS_SQL = f"""
SELECT CAST(node_id AS INTEGER) AS category_id,
       CAST(CASE WHEN status = 'ok' THEN cur END AS INTEGER) AS root_id,
       CAST(CASE WHEN status = 'ok' THEN depth END AS INTEGER) AS depth,
       CASE WHEN status = 'ok' THEN array_to_string(labels, ' > ') END AS path,
       status <> 'ok' AS broken
FROM ({_WALK_SQL})
"""

CATEGORY_HIERARCHY_CHECK_SQL = f"""
SELECT CAST(node_id AS INTEGER) AS category_id, status AS problem,
       CAST(CASE WHEN status = 'missing_parent' THEN parent END AS INTEGER) AS missing_id
FROM ({_WALK_SQL}) WHERE status <> 'ok'
"""


def category_rollup_revenue_sql(mart_sql: str) -> str:
    """DuckDB statement of :func:`category_rollup_revenue` over a mart statement."""
    return f"""
WITH m AS ({mart_sql}),
own AS (SELECT p.category_id, SUM(m.total_price_per_product) AS own
        FROM m JOIN products p ON m.product_id = p.product_id GROUP BY p.category_id),
spread AS (SELECT unnest(w.visited) AS ancestor, o.own FROM ({_WALK_SQL}) w JOIN own o ON o.category_id = w.node_id),
sub AS (SELECT ancestor, SUM(own) AS sub FROM spread GROUP BY ancestor)
SELECT c.category_id, c.name, CAST(COALESCE(o.own, 0) AS DECIMAL(31,2)) AS own_revenue,
       CAST(COALESCE(s.sub, 0) AS DECIMAL(38,2)) AS subtree_revenue
FROM product_categories c LEFT JOIN own o ON o.category_id = c.category_id
LEFT JOIN sub s ON s.ancestor = c.category_id
"""


def category_rollup_units(mart: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and distinct orders per category, its descendants included, per order month.

    Each mart row counts for its product's category and every existing
    ancestor that category reaches (at most the tree depth per row); a broken
    chain stops where it breaks.  Rows with a NULL order date form a NULL month.
    """
    from martworks.functions.columns import month_start

    lines = (mart.select("product_id", "order_id", "quantity", month_start("order_date").alias("month"))
             .join(products.select("product_id", "category_id"), "product_id"))
    walked = _walk(categories).select(F.col("node_id").alias("category_id"), "visited")
    spread = lines.join(walked, "category_id").select(
        F.explode("visited").alias("category_id"), "month", "order_id", "quantity")
    return spread.groupBy("category_id", "month").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.countDistinct("order_id").alias("orders"))


def category_rollup_units_sql(mart_sql: str) -> str:
    """DuckDB statement of :func:`category_rollup_units` over a mart statement."""
    return f"""
WITH m AS ({mart_sql}),
l AS (SELECT p.category_id, m.order_id, m.quantity, CAST(date_trunc('month', m.order_date) AS DATE) AS month
      FROM m JOIN products p ON m.product_id = p.product_id),
s AS (SELECT unnest(w.visited) AS category_id, l.month, l.order_id, l.quantity
      FROM l JOIN ({_WALK_SQL}) w ON w.node_id = l.category_id)
SELECT CAST(category_id AS INTEGER) AS category_id, month, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders
FROM s GROUP BY 1, 2
"""

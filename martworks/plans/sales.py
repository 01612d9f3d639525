"""The ``sales_analysis`` mart: one row per order line with its order, buyer, product and category.

Four many-to-one inner equi-joins.  A NULL or unmatched key drops the line
silently, repeated lines stay repeated, and every order status is kept.

Join order is chosen for scale: orders meet their buyers first (the smaller
side, where a heavy corporate account skews ``user_id``), products meet their
category (a small dimension), and only then do the order lines, the largest
table, join each of them once: products first, while a line is still narrow,
and orders with their buyers' names and addresses last.  That leaves the mart
distributed by order, so reports that count orders need no further shuffle.
Spark broadcasts whichever side its size estimate allows and otherwise
sort-merges, splitting hot product keys with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import full_name, line_total

MART_TABLE = "sales_analysis"

MART_COLUMNS = (
    "user_id", "full_name", "email", "phone", "loyalty_status",
    "order_id", "order_date", "order_total",
    "product_id", "product_name", "category_name",
    "quantity", "price_per_unit", "total_price_per_product",
    "order_status",
)


def order_columns(orders: DataFrame) -> DataFrame:
    """Each order's columns under their mart names."""
    return orders.select("order_id", "user_id", "order_date", F.col("total_amount").alias("order_total"),
                         F.col("status").alias("order_status"))


def buyer_columns(users: DataFrame) -> DataFrame:
    """Each user's columns under their mart names."""
    return users.select("user_id", full_name("first_name", "last_name").alias("full_name"),
                        "email", "phone", "loyalty_status")


def with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each order with its buyer's columns; orders without a matching user drop out."""
    return order_columns(orders).join(buyer_columns(users), "user_id", "inner")


def with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with its own (direct) category name; no roll-up to the parent."""
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    return products.select("product_id", F.col("name").alias("product_name"), "category_id").join(
        cats, "category_id", "inner")


def line_columns(details: DataFrame) -> DataFrame:
    """Each order line's columns that the mart uses."""
    return details.select("order_id", "product_id", "quantity", "price_per_unit")


def with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Expand each order into its lines; orders without lines vanish."""
    return lines.join(orders, "order_id", "inner")


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product (already carrying its category) to each line."""
    return lines.join(products, "product_id", "inner")


def project_sales(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The fifteen mart columns in order, with the exact line total, then any ``extra`` columns."""
    return joined.select(
        *MART_COLUMNS[:13],
        line_total("quantity", "price_per_unit").alias("total_price_per_product"),
        "order_status",
        *extra,
    )


def sales_analysis(users: DataFrame, orders: DataFrame, details: DataFrame,
                   products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the mart from the five shop tables."""
    buyers = with_users(orders, users)
    catalog = with_categories(products, categories)
    return project_sales(with_lines(buyers, with_products(line_columns(details), catalog)))


# What statements over the mart select from.
MART_SQL = f"SELECT * FROM {MART_TABLE}"


# DuckDB statements of the join steps, in the column order the DataFrame steps produce.
_BUYERS_SQL = """
SELECT o.user_id, o.order_id, o.order_date, o.total_amount AS order_total, o.status AS order_status,
       u.first_name || ' ' || u.last_name AS full_name, u.email, u.phone, u.loyalty_status
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
"""
ORDERS_WITH_USERS_SQL = _BUYERS_SQL

ORDERS_WITH_LINES_SQL = f"""
SELECT d.order_id, d.product_id, d.quantity, d.price_per_unit, b.user_id, b.order_date, b.order_total,
       b.order_status, b.full_name, b.email, b.phone, b.loyalty_status
FROM order_details d JOIN ({_BUYERS_SQL}) b ON d.order_id = b.order_id
"""

PRODUCTS_WITH_CATEGORIES_SQL = """
SELECT p.category_id, p.product_id, p.name AS product_name, c.name AS category_name
FROM products p JOIN product_categories c ON p.category_id = c.category_id
"""

LINES_WITH_PRODUCTS_SQL = f"""
SELECT l.product_id, l.order_id, l.quantity, l.price_per_unit, l.user_id, l.order_date, l.order_total,
       l.order_status, l.full_name, l.email, l.phone, l.loyalty_status, c.category_id, c.product_name, c.category_name
FROM ({ORDERS_WITH_LINES_SQL}) l JOIN ({PRODUCTS_WITH_CATEGORIES_SQL}) c ON l.product_id = c.product_id
"""


def mart_coverage(users: DataFrame, orders: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines and revenue inside the mart, and outside it by the first link that is missing."""
    buyers = users.select("user_id").distinct().withColumn("buyer", F.lit(True))
    known = orders.join(buyers, "user_id", "left").groupBy("order_id").agg(F.coalesce(F.max("buyer"), F.lit(False)).alias("has_buyer"))
    named = categories.select("category_id").distinct().withColumn("category", F.lit(True))
    sold = products.join(named, "category_id", "left").groupBy("product_id").agg(F.coalesce(F.max("category"), F.lit(False)).alias("has_category"))
    outcome = (F.when(F.col("has_buyer").isNull(), "no_order").when(~F.col("has_buyer"), "no_buyer")
               .when(F.col("has_category").isNull(), "no_product").when(~F.col("has_category"), "no_category").otherwise("in_mart"))
    lines = details.select("order_id", "product_id", line_total("quantity", "price_per_unit").alias("total"))
    return lines.join(known, "order_id", "left").join(sold, "product_id", "left").groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").cast("decimal(31,2)").alias("revenue"))


MART_COVERAGE_SQL = """
SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id) THEN 'no_order'
            WHEN NOT EXISTS (SELECT 1 FROM shop_orders o JOIN shop_users USING (user_id) WHERE o.order_id = d.order_id) THEN 'no_buyer'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id) THEN 'no_product'
            WHEN NOT EXISTS (SELECT 1 FROM products p JOIN product_categories USING (category_id) WHERE p.product_id = d.product_id) THEN 'no_category'
            ELSE 'in_mart' END AS outcome,
       COUNT(*) AS lines, CAST(SUM(quantity * price_per_unit) AS DECIMAL(31,2)) AS revenue
FROM order_details d GROUP BY 1
"""

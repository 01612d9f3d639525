"""Integrity reports over the stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.checks import key_violations, orphans, shared_values
from martworks.schema import SHOP_SPECS


def check_primary_key(table: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Key values that are NULL or repeated, with their number of rows."""
    return key_violations(table, key, existing)


CHECK_PRIMARY_KEY_SQL = """
SELECT order_detail_id, COUNT(*) AS copies FROM order_details GROUP BY order_detail_id
HAVING order_detail_id IS NULL OR COUNT(*) > 1
"""


def check_unique(users: DataFrame) -> DataFrame:
    """Email and phone values held by two or more stored users, compared exactly."""
    shared = shared_values(users, ["email", "phone"], "user_id")
    return shared.select("column_name", "value", "users", F.col("ids").alias("user_ids"))


CHECK_UNIQUE_SQL = """
SELECT column_name, value, COUNT(*) AS users, list(user_id ORDER BY user_id) AS user_ids FROM (
  SELECT 'email' AS column_name, email AS value, user_id FROM shop_users WHERE email IS NOT NULL
  UNION ALL SELECT 'phone', phone, user_id FROM shop_users WHERE phone IS NOT NULL)
GROUP BY column_name, value HAVING COUNT(*) > 1
"""


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows whose non-NULL reference names no parent row, for every declared reference."""
    parts = []
    for spec in SHOP_SPECS:
        for ref in spec.references:
            child = tables[spec.name]
            missing = orphans(child, ref.column, tables[ref.parent_table], ref.parent_key)
            parts.append(missing.select(
                F.lit(f"{spec.name}.{ref.column}").alias("reference"),
                F.col(spec.key).cast("bigint").alias("child_key"),
                F.col(ref.column).cast("bigint").alias("missing_id"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_FOREIGN_KEY_SQL = """
SELECT 'product_categories.parent_category_id' AS reference, CAST(c.category_id AS BIGINT) AS child_key,
       CAST(c.parent_category_id AS BIGINT) AS missing_id
FROM product_categories c WHERE c.parent_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_categories p WHERE p.category_id = c.parent_category_id)
UNION ALL
SELECT 'products.category_id', p.product_id, CAST(p.category_id AS BIGINT) FROM products p
WHERE p.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.category_id = p.category_id)
UNION ALL
SELECT 'shop_orders.user_id', o.order_id, o.user_id FROM shop_orders o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
UNION ALL
SELECT 'order_details.order_id', d.order_detail_id, d.order_id FROM order_details d
WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id)
UNION ALL
SELECT 'order_details.product_id', d.order_detail_id, d.product_id FROM order_details d
WHERE d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
"""


def normalized_email(email: str = "email"):
    """Email with surrounding white space removed, then lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))


def duplicate_customers(users: DataFrame) -> DataFrame:
    """Users whose emails are equal apart from letter case and surrounding white space."""
    keyed = users.select("user_id", normalized_email().alias("normalized_email")).filter(
        F.col("normalized_email").isNotNull())
    counts = (keyed.groupBy("normalized_email").agg(F.count(F.lit(1)).alias("users"))
              .filter(F.col("users") > 1))
    ids = (keyed.join(counts.select("normalized_email"), "normalized_email", "left_semi")
           .groupBy("normalized_email").agg(F.sort_array(F.collect_list("user_id")).alias("user_ids")))
    return counts.join(ids, "normalized_email")


DUPLICATE_CUSTOMERS_SQL = """
SELECT lower(trim(email)) AS normalized_email, COUNT(*) AS users, list(user_id ORDER BY user_id) AS user_ids
FROM shop_users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

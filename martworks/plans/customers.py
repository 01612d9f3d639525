"""Customer behaviour over stored orders: first orders, gaps, cohorts, new versus returning.

All of these use ``shop_orders`` rows with a non-NULL ``user_id`` and
``order_date``, every status, whether or not the user was copied.  Each is
built from combinable aggregates (min, max, count), so no user's history is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import days_between, month_start


def _dated(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())


def first_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each customer's earliest order (ties to the lower id) and the days from sign-up to it."""
    first = _dated(orders).groupBy("user_id").agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
    signup = users.select("user_id", "registration_date")
    joined = first.join(signup, "user_id", "left")
    return joined.select(
        "user_id",
        F.col("_first.order_id").alias("order_id"),
        F.col("_first.order_date").alias("order_date"),
        F.datediff(F.to_date("_first.order_date"), F.to_date("registration_date")).cast("int").alias("days_to_first_order"),
    )


FIRST_ORDERS_SQL = """
SELECT f.user_id, f.order_id, f.order_date,
       CAST(date_diff('day', CAST(u.registration_date AS DATE), CAST(f.order_date AS DATE)) AS INTEGER) AS days_to_first_order
FROM (SELECT user_id, arg_min(order_id, (order_date, order_id)) AS order_id, MIN(order_date) AS order_date
      FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id) f
LEFT JOIN shop_users u ON f.user_id = u.user_id
"""


def order_gaps(orders: DataFrame) -> DataFrame:
    """Mean days between consecutive orders of each customer with two or more.

    The consecutive gaps telescope: their mean is (last - first) / (orders - 1),
    so no sort of a customer's orders is needed.
    """
    agg = _dated(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    return agg.filter(F.col("orders") >= 2).select(
        "user_id", "orders", (days_between("_last", "_first") / (F.col("orders") - 1)).alias("mean_gap_days"))


ORDER_GAPS_SQL = """
SELECT user_id, COUNT(*) AS orders,
       (epoch_us(MAX(order_date)) - epoch_us(MIN(order_date))) / 1000000.0 / 86400.0 / (COUNT(*) - 1) AS mean_gap_days
FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY user_id HAVING COUNT(*) >= 2
"""


def _active_months(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    dated = _dated(orders).select("user_id", month_start("order_date").alias("month"))
    active = dated.distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("first_month"))
    return active, first


def new_vs_returning_by_month(orders: DataFrame) -> DataFrame:
    """Per month: customers ordering for the first time and customers who had ordered before."""
    active, first = _active_months(orders)
    tagged = active.join(first, "user_id")
    return tagged.groupBy("month").agg(
        F.sum(F.when(F.col("month") == F.col("first_month"), 1).otherwise(0)).cast("bigint").alias("new_customers"),
        F.sum(F.when(F.col("month") > F.col("first_month"), 1).otherwise(0)).cast("bigint").alias("returning_customers"),
    )


NEW_VS_RETURNING_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT user_id, MIN(month) AS first_month FROM a GROUP BY user_id)
SELECT month, CAST(SUM(CASE WHEN month = first_month THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(SUM(CASE WHEN month > first_month THEN 1 ELSE 0 END) AS BIGINT) AS returning_customers
FROM a JOIN f USING (user_id) GROUP BY month
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort active in each later month.

    Every offset from 0 to the cohort's last active month is present, with
    zero where nobody ordered; offsets are generated per cohort (one row per
    month), never per user.
    """
    active, first = _active_months(orders)
    tagged = active.join(first, "user_id").select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("month_offset"),
    )
    counts = tagged.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = counts.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month_offset") == 0, F.col("active_users"))).alias("cohort_size"),
        F.max("month_offset").alias("_last"),
    )
    grid = cohorts.select("cohort_month", "cohort_size",
                          F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("month_offset"))
    out = grid.join(counts, ["cohort_month", "month_offset"], "left")
    return out.select(
        "cohort_month", "month_offset", "cohort_size",
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
    ).withColumn("retention", F.col("active_users").cast("double") / F.col("cohort_size").cast("double"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT user_id, MIN(month) AS cohort_month FROM a GROUP BY user_id),
     t AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS month_offset
           FROM a JOIN f USING (user_id)),
     c AS (SELECT cohort_month, month_offset, COUNT(*) AS active_users FROM t GROUP BY 1, 2),
     s AS (SELECT cohort_month, MAX(CASE WHEN month_offset = 0 THEN active_users END) AS cohort_size,
                  MAX(month_offset) AS last_offset FROM c GROUP BY 1),
     g AS (SELECT cohort_month, cohort_size, CAST(unnest(range(0, last_offset + 1)) AS INTEGER) AS month_offset FROM s)
SELECT g.cohort_month, g.month_offset, g.cohort_size, CAST(COALESCE(c.active_users, 0) AS BIGINT) AS active_users,
       CAST(COALESCE(c.active_users, 0) AS DOUBLE) / g.cohort_size AS retention
FROM g LEFT JOIN c ON g.cohort_month = c.cohort_month AND g.month_offset = c.month_offset
"""

"""Order-level analytics and data-quality lists over the stored orders and lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import days_between, line_total, month_start
from martworks.operators.derive import ntz_literal

AS_OF = dt.datetime(2025, 1, 1)


def delivery_times(orders: DataFrame) -> DataFrame:
    """Mean, shortest and longest days from order to delivery of Completed orders, per order month."""
    done = orders.filter((F.col("status") == "Completed") & F.col("order_date").isNotNull()
                         & F.col("delivery_date").isNotNull())
    days = days_between("delivery_date", "order_date")
    return done.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"), F.max(days).alias("max_days"))


DELIVERY_TIMES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders,
       AVG(d) AS avg_days, MIN(d) AS min_days, MAX(d) AS max_days
FROM (SELECT order_date, (epoch_us(delivery_date) - epoch_us(order_date)) / 1000000.0 / 86400.0 AS d
      FROM shop_orders WHERE status = 'Completed' AND order_date IS NOT NULL AND delivery_date IS NOT NULL)
GROUP BY 1
"""

# Age buckets of the pending backlog, in whole days: (label, upper bound inclusive).
AGE_BUCKETS = (("0-7", 7), ("8-30", 30), ("31-90", 90))
OLDEST_BUCKET = "91+"


def pending_backlog(orders: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Pending orders by whole-day age at ``as_of``, with their billed value."""
    pending = orders.filter((F.col("status") == "Pending") & F.col("order_date").isNotNull())
    age = F.floor(days_between(ntz_literal(as_of), "order_date"))
    bucket = None
    for label, upper in AGE_BUCKETS:
        bucket = F.when(age <= upper, F.lit(label)) if bucket is None else bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    return pending.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))


PENDING_BACKLOG_SQL = """
SELECT CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS amount
FROM (SELECT total_amount,
             floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(order_date)) / 1000000.0 / 86400.0) AS age
      FROM shop_orders WHERE status = 'Pending' AND order_date IS NOT NULL)
GROUP BY 1
"""


def orders_without_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Stored orders that have no order line (the mart drops them silently)."""
    return (orders.join(details.select("order_id").filter(F.col("order_id").isNotNull()), "order_id", "left_anti")
            .select("order_id", "user_id", "order_date", "total_amount", "status"))


ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, user_id, order_date, total_amount, status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id)
"""


def order_total_reconciliation(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders whose billed total differs from the exact sum of their stored lines."""
    lines = details.groupBy("order_id").agg(F.sum(line_total("quantity", "price_per_unit")).alias("lines_total"))
    joined = orders.select("order_id", "total_amount").join(lines, "order_id")
    return (joined.filter(F.col("total_amount") != F.col("lines_total"))
            .withColumn("difference", F.col("total_amount") - F.col("lines_total")))


ORDER_TOTAL_RECONCILIATION_SQL = """
SELECT o.order_id, o.total_amount, l.lines_total, CAST(o.total_amount - l.lines_total AS DECIMAL(32,2)) AS difference
FROM shop_orders o
JOIN (SELECT order_id, CAST(SUM(quantity * price_per_unit) AS DECIMAL(31,2)) AS lines_total
      FROM order_details GROUP BY order_id) l ON o.order_id = l.order_id
WHERE o.total_amount <> l.lines_total
"""


def price_deviation(details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the list price, once per line id.

    A list price of zero has no deviation in percent: NULL.
    """
    lines = details.select("order_detail_id", "product_id", "price_per_unit")
    listed = products.select("product_id", F.col("price").alias("list_price"))
    joined = lines.join(listed, "product_id").filter(F.col("price_per_unit") != F.col("list_price"))
    joined = joined.dropDuplicates(["order_detail_id"])
    ppu, price = F.col("price_per_unit").cast("double"), F.col("list_price").cast("double")
    return joined.select("order_detail_id", "product_id", "price_per_unit", "list_price",
                         (F.try_divide(ppu - price, price) * F.lit(100.0)).alias("deviation_pct"))


PRICE_DEVIATION_SQL = """
SELECT DISTINCT d.order_detail_id, d.product_id, d.price_per_unit, p.price AS list_price,
       (CAST(d.price_per_unit AS DOUBLE) - CAST(p.price AS DOUBLE)) / CAST(p.price AS DOUBLE) * 100.0 AS deviation_pct
FROM order_details d JOIN products p ON d.product_id = p.product_id
WHERE d.price_per_unit <> p.price
"""


def order_value_quantiles(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed totals per exact status.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most rows / ``accuracy``; the row count is exact.
    """
    pct = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), pct.alias("_q"))
    return agg.select("status", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def sample_orders_by_status(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A stratified random sample of about ``fraction`` of the orders of each status.

    Each order is kept when a seeded hash of its id falls below ``fraction``:
    no shuffle, and the same seed always gives the same sample.  A status
    whose draw came out empty contributes its lowest-hash order instead, so
    every stratum is represented.
    """
    cols = orders.columns
    u = (F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    scored = orders.withColumn("_u", u)
    drawn = scored.filter(F.col("_u") < F.lit(fraction)).select(*cols)
    strata = scored.groupBy("status").agg(
        F.sum(F.when(F.col("_u") < F.lit(fraction), 1).otherwise(0)).alias("_drawn"),
        F.min_by(F.struct(*cols), F.col("_u")).alias("_first"),
    )
    fallback = strata.filter(F.col("_drawn") == 0).select("_first.*")
    return drawn.unionByName(fallback)


def dedupe_order_details(details: DataFrame) -> DataFrame:
    """Order lines with exact repeated rows collapsed to one; rows differing anywhere stay."""
    return details.distinct()


DEDUPE_ORDER_DETAILS_SQL = "SELECT DISTINCT * FROM order_details"


def discount_effect(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold below, at and above the list price, and what the difference cost, per product and order month.

    ``given_away`` is the list value of the units sold below list price less what was
    paid for them, ``extra`` what was paid above it for the others.  Copies of a
    line count once and canceled orders do not count; lines without a stored order
    or product have no month or list price and are left out.
    """
    placed = orders.filter(~F.col("status").eqNullSafe("Canceled")).select("order_id", month_start("order_date").alias("month"))
    listed = products.select("product_id", F.col("price").alias("list_price"))
    lines = details.dropDuplicates(["order_detail_id"]).select("order_id", "product_id", "quantity", "price_per_unit")
    sold = lines.join(placed, "order_id").join(listed, "product_id")
    off = F.col("list_price") - F.col("price_per_unit")
    nothing = F.lit(0).cast("decimal(31,2)")

    def units(where):
        return F.coalesce(F.sum(F.when(where, F.col("quantity"))), F.lit(0))

    def value(where, each):
        return F.coalesce(F.sum(F.when(where, F.col("quantity") * each)).cast("decimal(31,2)"), nothing)

    return sold.groupBy("product_id", "month").agg(
        units(off > 0).alias("units_below"), units(off == 0).alias("units_at"), units(off < 0).alias("units_above"),
        value(off > 0, off).alias("given_away"), value(off < 0, -off).alias("extra"))


DISCOUNT_EFFECT_SQL = """
SELECT d.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE price_per_unit < price), 0) AS BIGINT) AS units_below,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE price_per_unit = price), 0) AS BIGINT) AS units_at,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE price_per_unit > price), 0) AS BIGINT) AS units_above,
       CAST(COALESCE(SUM(quantity * (price - price_per_unit)) FILTER (WHERE price_per_unit < price), 0) AS DECIMAL(31,2)) AS given_away,
       CAST(COALESCE(SUM(quantity * (price_per_unit - price)) FILTER (WHERE price_per_unit > price), 0) AS DECIMAL(31,2)) AS extra
FROM (SELECT DISTINCT * FROM order_details) d
JOIN shop_orders o ON d.order_id = o.order_id JOIN products p ON d.product_id = p.product_id
WHERE o.status IS DISTINCT FROM 'Canceled' GROUP BY 1, 2
"""

"""Promising the stock on hand, and following it as order lines come in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.convert import parse_int
from martworks.operators.derive import ntz_literal
from martworks.operators.running import total_before
from martworks.plans.feeds import _int_sql
from martworks.plans.sales import MART_SQL


def allocate_stock(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Give each product's stock to its pending order lines, oldest order first.

    A line gets its full quantity or what is left.  ``order_ready`` tells whether
    every line of the order gets its full quantity.  Copies of a line count once;
    missing or negative stock and unknown products have nothing to give.
    """
    pending = orders.filter(F.col("status") == "Pending").select("order_id", "order_date")
    lines = details.join(pending, "order_id").dropDuplicates(["order_detail_id"])
    lines = lines.select("order_detail_id", "order_id", "product_id", "quantity", "order_date", F.greatest("quantity", F.lit(0)).cast("long").alias("wanted"))
    stock = products.select("product_id", F.greatest("stock_quantity", F.lit(0)).alias("stock"))
    queue = total_before(lines, "wanted", "product_id", [F.col("order_date").asc_nulls_last(), "order_id", "order_detail_id"], "ahead")
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("ahead"), F.lit(0))
    served = queue.join(stock, "product_id", "left").withColumn("allocated", F.least("wanted", left).cast("int"))
    ready = F.min(F.col("allocated") >= F.col("quantity")).over(Window.partitionBy("order_id"))
    return served.select("order_detail_id", "order_id", "product_id", "quantity", "allocated", ready.alias("order_ready"))


ALLOCATE_STOCK_SQL = """
WITH lines AS (
    SELECT DISTINCT d.*, o.order_date, greatest(quantity, 0) AS wanted
    FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id WHERE o.status = 'Pending'),
queue AS (
    SELECT l.*, greatest(COALESCE(p.stock_quantity, 0), 0) AS stock,
           COALESCE(SUM(wanted) OVER (PARTITION BY l.product_id ORDER BY order_date NULLS LAST, order_id, order_detail_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id),
served AS (SELECT *, CAST(least(wanted, greatest(stock - ahead, 0)) AS INTEGER) AS allocated FROM queue)
SELECT order_detail_id, order_id, product_id, quantity, allocated, bool_and(allocated >= quantity) OVER (PARTITION BY order_id) AS order_ready
FROM served
"""


def sold_units(lines: DataFrame) -> DataFrame:
    """Product, units and arrival time of the order line rows whose product and quantity can be read."""
    sold = lines.select("batch_id", "row_no", "product_id", "received_at", parse_int("quantity").alias("units"))
    return sold.filter(F.col("product_id").isNotNull() & F.col("units").isNotNull())


def live_stock(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold, stock left and the moment the stock ran out, for each product with a sale.

    A sale counts at the time it was received, however late it was read, so the
    result does not depend on the order of reading.
    """
    by_time = sold.groupBy("product_id", "received_at").agg(F.sum("units").alias("units"))
    by_time = total_before(by_time, "units", "product_id", ["received_at"], "before")
    rows = by_time.join(products.select("product_id", "stock_quantity"), "product_id")
    gone = F.col("stock_quantity") - F.col("before") - F.col("units") <= 0
    sums = rows.groupBy("product_id", "stock_quantity").agg(F.sum("units").alias("units"), F.min(F.when(gone, F.col("received_at"))).alias("ran_out_at"))
    return sums.select("product_id", "units", (F.col("stock_quantity") - F.col("units")).alias("stock_left"), "ran_out_at")


LIVE_STOCK_SQL = f"""
WITH sold AS (
    SELECT f.product_id, f.received_at, f.units, p.stock_quantity,
           p.stock_quantity - SUM(f.units) OVER (PARTITION BY f.product_id ORDER BY f.received_at RANGE UNBOUNDED PRECEDING) AS remaining
    FROM (SELECT product_id, received_at, {_int_sql('quantity')} AS units FROM (SELECT DISTINCT * FROM detail_feed)) f
    JOIN products p ON f.product_id = p.product_id WHERE f.units IS NOT NULL)
SELECT product_id, CAST(SUM(units) AS BIGINT) AS units, CAST(any_value(stock_quantity) - SUM(units) AS BIGINT) AS stock_left,
       MIN(received_at) FILTER (WHERE remaining <= 0) AS ran_out_at
FROM sold GROUP BY product_id
"""


def reorder_plan(mart: DataFrame, products: DataFrame, as_of: dt.datetime, days: int = 90, lead_days: int = 14,
                 cover_days: int = 30, safety: float = 1.645) -> DataFrame:
    """What to order again, from how much and how evenly each product sold in the last ``days``.

    ``reorder_level`` is the stock that lasts until a delivery ``lead_days`` away,
    plus ``safety`` standard deviations of what is sold in that time (1.645: enough
    in 95 of 100 cases).  A product at or below it gets ``order_units``, enough
    for ``cover_days`` more; the others get 0.  Days without sales count, canceled
    orders do not.  Missing or negative stock counts as none; products not sold in
    that time are left out.
    """
    start, end = ntz_literal(as_of - dt.timedelta(days=days)), ntz_literal(as_of)
    recent = mart.filter((F.col("order_date") >= start) & (F.col("order_date") < end) & ~F.col("order_status").eqNullSafe("Canceled"))
    # days are counted back from as_of, so that each is whole
    age = F.timestamp_diff("MICROSECOND", F.col("order_date"), end)
    daily = recent.groupBy("product_id", F.floor((age - 1) / 86_400_000_000).alias("day")).agg(F.sum("quantity").cast("double").alias("units"))
    sold = daily.groupBy("product_id").agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares")).filter("units > 0")
    rate = F.col("units") / days
    spread = F.sqrt(F.greatest(F.col("squares") / days - rate * rate, F.lit(0.0)))
    level = F.ceil(rate * lead_days + spread * safety * F.sqrt(F.lit(float(lead_days))))
    held = products.select("product_id", F.greatest(F.coalesce("stock_quantity", F.lit(0)), F.lit(0)).cast("long").alias("stock"))
    plan = held.join(sold, "product_id").select("product_id", "stock", rate.alias("daily_units"), spread.alias("daily_spread"), level.alias("reorder_level"))
    wanted = F.col("reorder_level") + F.ceil(F.col("daily_units") * cover_days) - F.col("stock")
    return plan.withColumn("order_units", F.when(F.col("stock") <= F.col("reorder_level"), wanted).otherwise(0))


# DuckDB statement of the plan on 1 January 2025 with the parameters' defaults.
REORDER_PLAN_SQL = f"""
WITH daily AS (
    SELECT product_id, CAST(order_date AS DATE) AS day, CAST(SUM(quantity) AS DOUBLE) AS units FROM ({MART_SQL})
    WHERE order_date >= TIMESTAMP '2024-10-03' AND order_date < TIMESTAMP '2025-01-01' AND order_status IS DISTINCT FROM 'Canceled'
    GROUP BY 1, 2),
rates AS (
    SELECT product_id, SUM(units) / 90 AS rate, sqrt(greatest(SUM(units * units) / 90 - (SUM(units) / 90) * (SUM(units) / 90), 0)) AS spread
    FROM daily GROUP BY 1 HAVING SUM(units) > 0),
levels AS (
    SELECT p.product_id, CAST(greatest(COALESCE(stock_quantity, 0), 0) AS BIGINT) AS stock, rate, spread,
           CAST(ceil(rate * 14 + spread * 1.645::DOUBLE * sqrt(14)) AS BIGINT) AS level
    FROM products p JOIN rates r ON p.product_id = r.product_id)
SELECT *, CASE WHEN stock <= level THEN level + CAST(ceil(rate * 30) AS BIGINT) - stock ELSE 0 END AS order_units FROM levels
"""

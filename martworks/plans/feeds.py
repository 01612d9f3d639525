"""Raw insert feeds: typing their text, the columns a database would fill, and row-level checks.

The feeds hold text as received.  The conversions here are the ones the
checked loads in :mod:`martworks.plans.loads` apply; each returns the typed
value plus a flag for non-NULL text that failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import seconds_between
from martworks.functions.convert import failed, parse_int, parse_money, parse_timestamp
from martworks.operators.checks import domain_violations, names_where, null_violations, too_long
from martworks.operators.derive import apply_defaults, generated_total
from martworks.operators.keys import assign_keys, next_key
from martworks.schema import LOYALTY_LEVELS, ORDER_STATUSES, ORDERS, USERS

FEED_ID = ["batch_id", "row_no"]
ORDER_FEED_COLUMNS = ["batch_id", "row_no", "received_at", "user_id", "order_date", "total_amount", "status",
                      "delivery_date"]


def distinct_rows(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, row_no); the feeds' repeats are exact copies."""
    return feed.dropDuplicates(FEED_ID)


# --- order feed ----------------------------------------------------------------

def conform_orders(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed order feed columns plus one failure flag per converted column, then any ``extra`` columns.

    Adds ``_bad_order_date``, ``_bad_total_amount``, ``_bad_status`` (longer
    than its declared 20 characters) and ``_bad_delivery_date``.
    """
    status_len = ORDERS.column("status").max_length
    typed = feed.select(
        "batch_id", "row_no", "received_at", "user_id",
        parse_timestamp("order_date").alias("_order_date"),
        parse_money("total_amount").alias("_total_amount"),
        F.col("status").alias("_status"),
        parse_timestamp("delivery_date").alias("_delivery_date"),
        F.col("order_date").alias("_raw_order_date"),
        F.col("total_amount").alias("_raw_total_amount"),
        F.col("delivery_date").alias("_raw_delivery_date"),
        *extra,
    )
    return typed.select(
        "batch_id", "row_no", "received_at", "user_id",
        F.col("_order_date").alias("order_date"),
        F.col("_total_amount").alias("total_amount"),
        F.col("_status").alias("status"),
        F.col("_delivery_date").alias("delivery_date"),
        failed("_raw_order_date", F.col("_order_date")).alias("_bad_order_date"),
        failed("_raw_total_amount", F.col("_total_amount")).alias("_bad_total_amount"),
        too_long("_status", status_len).alias("_bad_status"),
        failed("_raw_delivery_date", F.col("_delivery_date")).alias("_bad_delivery_date"),
        F.col("_raw_total_amount").isNull().alias("_null_total_amount"),
        *extra,
    )


def conform_order_feed(feed: DataFrame) -> DataFrame:
    """Every order feed row with typed values and the names of the columns that failed."""
    typed = conform_orders(feed)
    bad = names_where({
        "order_date": F.col("_bad_order_date"),
        "total_amount": F.col("_bad_total_amount"),
        "status": F.col("_bad_status"),
        "delivery_date": F.col("_bad_delivery_date"),
    })
    return typed.select("batch_id", "row_no", "user_id", "order_date", "total_amount", "status", "delivery_date",
                        bad.alias("bad_columns"))


def late_order_rows(feed: DataFrame, hours: float = 24.0) -> DataFrame:
    """Distinct order feed rows that arrived more than ``hours`` after their order date."""
    typed = distinct_rows(feed).select("batch_id", "row_no", "received_at",
                                       parse_timestamp("order_date").alias("order_date"))
    lag = seconds_between("received_at", "order_date") / F.lit(3600.0)
    return (typed.filter(F.col("order_date").isNotNull())
            .select("batch_id", "row_no", "order_date", "received_at", lag.alias("lag_hours"))
            .filter(F.col("lag_hours") > F.lit(hours)))


def feed_lag_quantiles(feed: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per arrival day: exact row count and approximate median and 95th percentile lag in seconds."""
    typed = distinct_rows(feed).select("received_at", parse_timestamp("order_date").alias("order_date"))
    lagged = typed.filter(F.col("order_date").isNotNull()).select(
        F.to_date("received_at").alias("day"), seconds_between("received_at", "order_date").alias("lag"))
    agg = lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("day", "rows", F.col("_q")[0].alias("lag_p50_s"), F.col("_q")[1].alias("lag_p95_s"))


# --- detail feed -----------------------------------------------------------------

def conform_details(feed: DataFrame, order: str = "order_id") -> DataFrame:
    """Typed detail feed columns, the generated total, and failure flags; ``order`` names the order of a line."""
    typed = feed.select(
        "batch_id", "row_no", "received_at", order, "product_id",
        parse_int("quantity").alias("_quantity"), parse_money("price_per_unit").alias("_price"),
        F.col("quantity").alias("_raw_quantity"), F.col("price_per_unit").alias("_raw_price"),
        F.col("total_price").isNotNull().alias("supplied"),
    )
    total, overflow = generated_total("_quantity", "_price")
    return typed.select(
        "batch_id", "row_no", "received_at", order, "product_id",
        F.col("_quantity").alias("quantity"), F.col("_price").alias("price_per_unit"),
        total.alias("total_price"), overflow.alias("overflow"), "supplied",
        failed("_raw_quantity", F.col("_quantity")).alias("_bad_quantity"),
        failed("_raw_price", F.col("_price")).alias("_bad_price"),
        F.col("_raw_quantity").isNull().alias("_null_quantity"),
        F.col("_raw_price").isNull().alias("_null_price"),
    )


def generated_columns(feed: DataFrame) -> DataFrame:
    """Convertible detail feed rows with the generated line total and its two flags."""
    typed = conform_details(feed)
    return (typed.filter(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull())
            .select("batch_id", "row_no", "quantity", "price_per_unit", "total_price", "overflow", "supplied"))


# --- user feed -------------------------------------------------------------------

def check_not_null(feed: DataFrame) -> DataFrame:
    """One row per user feed row and required column that is NULL there."""
    return null_violations(feed, USERS.required, FEED_ID)


def column_defaults(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The user feed with the omitted ``registration_date`` filled with the load time."""
    filled = apply_defaults(feed, USERS, as_of)
    return filled.select("batch_id", "row_no", "received_at", "first_name", "last_name", "email", "phone",
                         "loyalty_status", "registration_date")


def surrogate_keys(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Number every user feed row after the largest stored user id, in insert order."""
    keyed = assign_keys(feed, "user_id", FEED_ID, start=next_key(users, "user_id"))
    return keyed.select("user_id", "batch_id", "row_no", "received_at", "first_name", "last_name", "email",
                        "phone", "loyalty_status")


def check_domain(order_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Feed rows whose status or loyalty value is not exactly an allowed one (NULL passes)."""
    orders = domain_violations(order_feed, "status", ORDER_STATUSES).select(
        F.lit("order_feed").alias("feed"), "batch_id", "row_no", F.lit("status").alias("column_name"),
        F.col("status").alias("value"))
    users = domain_violations(user_feed, "loyalty_status", LOYALTY_LEVELS).select(
        F.lit("user_feed").alias("feed"), "batch_id", "row_no", F.lit("loyalty_status").alias("column_name"),
        F.col("loyalty_status").alias("value"))
    return orders.unionByName(users)


CHECK_DOMAIN_SQL = """
SELECT 'order_feed' AS feed, batch_id, row_no, 'status' AS column_name, status AS value FROM order_feed
WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Completed', 'Canceled')
UNION ALL
SELECT 'user_feed', batch_id, row_no, 'loyalty_status', loyalty_status FROM user_feed
WHERE loyalty_status IS NOT NULL AND loyalty_status NOT IN ('Gold', 'Silver', 'Bronze')
"""

CHECK_NOT_NULL_SQL = """
SELECT batch_id, row_no, column_name FROM (
  SELECT batch_id, row_no, 'first_name' AS column_name FROM user_feed WHERE first_name IS NULL
  UNION ALL SELECT batch_id, row_no, 'last_name' FROM user_feed WHERE last_name IS NULL
  UNION ALL SELECT batch_id, row_no, 'email' FROM user_feed WHERE email IS NULL)
"""

LATE_ORDER_ROWS_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, row_no) batch_id, row_no, received_at,
             CASE WHEN regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2}')
                  THEN try_strptime(order_date, '%Y-%m-%d') END AS order_date
           FROM order_feed)
SELECT batch_id, row_no, order_date, received_at,
       (epoch_us(received_at) - epoch_us(order_date)) / 1000000.0 / 3600.0 AS lag_hours
FROM d WHERE order_date IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(order_date)) / 1000000.0 / 3600.0 > 24.0
"""


# --- DuckDB statements of the conversions, for tests --------------------------------

def _ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END")


def _money_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') "
            f"AND abs(TRY_CAST(trim({c}) AS DECIMAL(20,2))) <= 99999999.99 "
            f"THEN CAST(TRY_CAST(trim({c}) AS DECIMAL(20,2)) AS DECIMAL(10,2)) END")


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim({c}) AS INTEGER) END"


CONFORM_ORDER_FEED_SQL = f"""
SELECT batch_id, row_no, user_id, od AS order_date, ta AS total_amount, status, dd AS delivery_date,
       list_filter(['order_date', 'total_amount', 'status', 'delivery_date'],
                   lambda x, i: [order_date IS NOT NULL AND od IS NULL, total_amount IS NOT NULL AND ta IS NULL,
                              coalesce(length(status) > 20, false), delivery_date IS NOT NULL AND dd IS NULL][i])
         AS bad_columns
FROM (SELECT *, {_ts_sql('order_date')} AS od, {_money_sql('total_amount')} AS ta, {_ts_sql('delivery_date')} AS dd
      FROM order_feed)
"""

GENERATED_COLUMNS_SQL = f"""
SELECT batch_id, row_no, q AS quantity, p AS price_per_unit,
       CASE WHEN abs(q * p) <= 99999999.99 THEN CAST(q * p AS DECIMAL(10,2)) END AS total_price,
       abs(q * p) > 99999999.99 AS overflow, total_price IS NOT NULL AS supplied
FROM (SELECT *, {_int_sql('quantity')} AS q, {_money_sql('price_per_unit')} AS p FROM detail_feed)
WHERE q IS NOT NULL AND p IS NOT NULL
"""

COLUMN_DEFAULTS_SQL = """
SELECT batch_id, row_no, received_at, first_name, last_name, email, phone, loyalty_status,
       TIMESTAMP '2025-01-01 00:00:00' AS registration_date
FROM user_feed
"""

SURROGATE_KEYS_SQL = """
SELECT (SELECT COALESCE(MAX(user_id), 0) FROM shop_users) + row_number() OVER (ORDER BY batch_id, row_no) AS user_id,
       batch_id, row_no, received_at, first_name, last_name, email, phone, loyalty_status
FROM user_feed
"""

ORDER_FEED_ROWS_SQL = "SELECT DISTINCT * FROM order_feed"

STATUS_COUNTS_SQL = "SELECT status, COUNT(*) AS rows FROM (SELECT DISTINCT * FROM order_feed) GROUP BY status"

HOURLY_ORDER_COUNTS_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS orders, CAST(SUM(a) AS DECIMAL(20,2)) AS amount
FROM (SELECT {_ts_sql('order_date')} AS t, {_money_sql('total_amount')} AS a FROM (SELECT DISTINCT * FROM order_feed))
WHERE t IS NOT NULL GROUP BY 1, 2
"""

ENRICHED_LINES_SQL = f"""
SELECT u.user_id, u.first_name || ' ' || u.last_name AS full_name, u.email, u.phone, u.loyalty_status,
       o.order_id, o.order_date, o.total_amount AS order_total, p.product_id, p.name AS product_name,
       c.name AS category_name, l.q AS quantity, l.pr AS price_per_unit,
       CAST(l.q * l.pr AS DECIMAL(21,2)) AS total_price_per_product, o.status AS order_status, l.batch_id, l.row_no
FROM (SELECT *, {_int_sql('quantity')} AS q, {_money_sql('price_per_unit')} AS pr
      FROM (SELECT DISTINCT * FROM detail_feed)) l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN shop_users u ON o.user_id = u.user_id
JOIN products p ON l.product_id = p.product_id
JOIN product_categories c ON p.category_id = c.category_id
WHERE l.q IS NOT NULL AND l.pr IS NOT NULL
"""

STREAMED_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category_name, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue, COUNT(*) AS lines
FROM ({ENRICHED_LINES_SQL}) GROUP BY category_name
"""


def late_feed_batches(feed: DataFrame, hours: float = 24.0) -> DataFrame:
    """Per order feed batch: distinct rows, rows later than ``hours``, their share and the longest lag.

    Rows whose order date does not convert count in ``rows`` but are never late.
    """
    typed = distinct_rows(feed).select("batch_id", "received_at", parse_timestamp("order_date").alias("od"))
    lag = seconds_between("received_at", "od") / F.lit(3600.0)
    late = F.coalesce(lag > F.lit(hours), F.lit(False))
    agg = typed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(F.when(late, lag)).alias("max_lag_hours"))
    return agg.select("batch_id", "rows", "late_rows",
                      (F.col("late_rows").cast("double") / F.col("rows").cast("double")).alias("late_share"),
                      "max_lag_hours")


LATE_FEED_BATCHES_SQL = f"""
SELECT batch_id, COUNT(*) AS rows, CAST(SUM(CASE WHEN lag > 24.0 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN lag > 24.0 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS late_share,
       MAX(CASE WHEN lag > 24.0 THEN lag END) AS max_lag_hours
FROM (SELECT batch_id, (epoch_us(received_at) - epoch_us(od)) / 1000000.0 / 3600.0 AS lag
      FROM (SELECT *, {_ts_sql('order_date')} AS od FROM (SELECT DISTINCT * FROM order_feed)))
GROUP BY batch_id
"""

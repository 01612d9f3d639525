"""Loading new orders together with their lines, which name their order by a reference of the sender.

A batch is accepted if every order and every line in it is sound; then its
orders and lines get their keys and are appended together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.checks import has_parent
from martworks.operators.keys import assign_keys, next_key
from martworks.plans.feeds import FEED_ID, conform_details, distinct_rows
from martworks.plans.loads import (
    _INT,
    _MONEY,
    _TS,
    DETAIL_COLUMNS,
    ORDER_COLUMNS,
    RULES,
    batch_decisions,
    check_order_rows,
    missing_rows,
    rule_flags,
)

LOG_TABLE = "checkout__loaded"


def check_checkout_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Typed lines with one flag per rule kind; a reference must be exactly that of an order in the batch."""
    typed = has_parent(conform_details(lines, order="order_ref"), "product_id", products, "product_id", "_no_product")
    named = orders.select(F.col("batch_id").alias("_batch"), F.col("order_ref").alias("_ref")).distinct()
    typed = typed.join(named, (F.col("batch_id") == F.col("_batch")) & (F.col("order_ref") == F.col("_ref")), "left")
    return typed.select(
        *FEED_ID, "order_ref", "product_id", "quantity", "price_per_unit", "total_price",
        *rule_flags(
            type=F.col("_bad_quantity") | F.col("_bad_price"),
            not_null=F.col("_null_quantity") | F.col("_null_price"),
            generated=F.col("supplied") | F.col("overflow"),
            reference=F.col("_no_product") | (F.col("order_ref").isNotNull() & F.col("_ref").isNull()),
        ),
    )


def checkout_batches(order_feed: DataFrame, line_feed: DataFrame, users: DataFrame, products: DataFrame,
                     stored_orders: DataFrame, stored_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide every batch; return the orders and the lines to append, with their keys, and the decisions.

    Copies of a feed row count once.  Two orders of a batch may not share a
    reference.  Orders and lines are numbered in batch and row order after the
    largest stored keys; a line without a reference belongs to no order.
    """
    flags = [f"_r_{rule}" for rule in RULES]
    orders = check_order_rows(distinct_rows(order_feed), users, extra=("order_ref",)).checkpoint()
    lines = check_checkout_lines(distinct_rows(line_feed), orders, products).checkpoint()
    shared = orders.filter(F.col("order_ref").isNotNull()).groupBy("batch_id", "order_ref").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    rows = orders.select("batch_id", *flags).unionByName(lines.select("batch_id", *flags))
    decisions = batch_decisions(rows.unionByName(shared.select("batch_id", *rule_flags(unique=F.lit(True))))).checkpoint()
    sound = decisions.filter("accepted").select("batch_id")
    new_orders = assign_keys(orders.join(sound, "batch_id", "left_semi"), "order_id", FEED_ID, start=next_key(stored_orders, "order_id"))
    keys = new_orders.select(F.col("batch_id").alias("_batch"), F.col("order_ref").alias("_ref"), "order_id")
    placed = lines.join(sound, "batch_id", "left_semi").join(keys, (F.col("batch_id") == F.col("_batch")) & (F.col("order_ref") == F.col("_ref")), "left")
    new_lines = assign_keys(placed, "order_detail_id", FEED_ID, start=next_key(stored_lines, "order_detail_id"))
    return new_orders.select(*ORDER_COLUMNS, *FEED_ID), new_lines.select(*DETAIL_COLUMNS, *FEED_ID), decisions


def load_checkout_batches(order_feed: DataFrame, line_feed: DataFrame, users: DataFrame, products: DataFrame, store) -> DataFrame:
    """Append the accepted batches to ``shop_orders`` and ``order_details``; return the appended lines.

    Orders and lines first go to one log in a single write, which commits the load:
    a run that stops before it changes nothing, and one that stops after it is
    finished by the next, which appends what either table still lacks.  Batches in
    the log are not loaded again.
    """
    spark = order_feed.sparkSession
    if store.exists(spark, LOG_TABLE):
        _append_missing(spark, store)
        done = store.read(spark, LOG_TABLE).select("batch_id").distinct()
        order_feed, line_feed = (feed.join(done, "batch_id", "left_anti") for feed in (order_feed, line_feed))
    orders, lines, _ = checkout_batches(order_feed, line_feed, users, products, store.read(spark, "shop_orders"), store.read(spark, "order_details"))
    order, line = F.struct(*ORDER_COLUMNS).alias("new_order"), F.struct(*DETAIL_COLUMNS).alias("new_line")
    log = orders.select(*FEED_ID, order).unionByName(lines.select(*FEED_ID, line), allowMissingColumns=True)
    store.write(log, LOG_TABLE, mode="append")
    _append_missing(spark, store)
    return store.read(spark, LOG_TABLE).filter(F.col("new_line").isNotNull()).select("new_line.*", *FEED_ID)


def _append_missing(spark, store) -> None:
    log = store.read(spark, LOG_TABLE)
    for table, column, key in (("shop_orders", "new_order", "order_id"), ("order_details", "new_line", "order_detail_id")):
        logged = log.filter(F.col(column).isNotNull()).select(f"{column}.*")
        store.write(missing_rows(logged, store.read(spark, table), key).checkpoint(), table, mode="append")


CHECKOUT_LOAD_SQL = f"""
WITH o AS (SELECT *, {_TS('order_date')} AS od, {_MONEY('total_amount')} AS ta, {_TS('delivery_date')} AS dd
           FROM (SELECT DISTINCT * FROM checkout_orders)),
l AS (SELECT *, {_INT('quantity')} AS q, {_MONEY('price_per_unit')} AS p FROM (SELECT DISTINCT * FROM checkout_lines)),
bad AS (
    SELECT batch_id FROM o
    WHERE (order_date IS NOT NULL AND od IS NULL) OR (delivery_date IS NOT NULL AND dd IS NULL) OR ta IS NULL OR length(status) > 20
       OR (status IS NOT NULL AND status NOT IN ('Pending', 'Completed', 'Canceled'))
       OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users))
    UNION SELECT batch_id FROM o WHERE order_ref IS NOT NULL GROUP BY batch_id, order_ref HAVING COUNT(*) > 1
    UNION SELECT batch_id FROM l
    WHERE q IS NULL OR p IS NULL OR total_price IS NOT NULL OR abs(q * p) > 99999999.99
       OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
       OR (order_ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o WHERE o.batch_id = l.batch_id AND o.order_ref = l.order_ref))),
placed AS (
    SELECT batch_id, order_ref, (SELECT COALESCE(MAX(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY batch_id, row_no) AS order_id
    FROM o WHERE batch_id NOT IN (FROM bad))
SELECT (SELECT COALESCE(MAX(order_detail_id), 0) FROM order_details) + row_number() OVER (ORDER BY l.batch_id, l.row_no) AS order_detail_id,
       placed.order_id, product_id, q AS quantity, p AS price_per_unit, CAST(q * p AS DECIMAL(10,2)) AS total_price, l.batch_id, l.row_no
FROM l LEFT JOIN placed ON l.batch_id = placed.batch_id AND l.order_ref = placed.order_ref
WHERE l.batch_id NOT IN (FROM bad)
"""

# Every pair of order and line of one batch with the same reference, whatever else is in them.
CHECKOUT_PAIRS_SQL = """
SELECT o.batch_id, o.row_no AS order_no, l.row_no AS line_no, o.order_ref, o.user_id, l.product_id, l.quantity, l.price_per_unit
FROM (SELECT DISTINCT * FROM checkout_orders) o
JOIN (SELECT DISTINCT * FROM checkout_lines) l ON o.batch_id = l.batch_id AND o.order_ref = l.order_ref
"""

"""Versions of the customers over successive full copies, and each order's buyer as of its time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import full_name
from martworks.operators.derive import ntz_literal
from martworks.plans.loads import ORDER_LOAD_SQL
from martworks.sources.materialize import materialize

HISTORY_TABLE = "customer_history"


def record_copy(copy: DataFrame, copied_at: dt.datetime, store, key: str = "user_id", table: str = HISTORY_TABLE) -> DataFrame:
    """Add a full copy of a table to its stored history; return the history.

    A version is a row as copied, valid from ``valid_from`` until ``valid_to``, the
    time of the next copy in which the key is missing or any column differs (NULL:
    still valid).  NULL equals NULL and text is compared exactly.  Copies are
    recorded in the order of their times: an earlier one is refused, and recording
    the latest again changes nothing.
    """
    spark, columns = copy.sparkSession, copy.columns
    at, never = ntz_literal(copied_at), F.lit(None).cast("timestamp_ntz")
    if not store.exists(spark, table):
        return materialize(copy.select("*", at.alias("valid_from"), never.alias("valid_to")), store, table)
    history = store.read(spark, table)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and copied_at < latest:
        raise ValueError(f"a copy of {latest} is recorded; one of {copied_at} comes too late")
    if copied_at == latest:
        return history
    held = history.filter(F.col("valid_to").isNull()).select(F.col(key).alias("_key"), F.struct(*columns).alias("old"), "valid_from")
    both = held.join(copy.select(F.col(key).alias("_key"), F.struct(*columns).alias("new")), "_key", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    old = F.struct(F.col("old").alias("row"), "valid_from", F.when(~same, at).alias("valid_to"))
    new = F.struct(F.col("new").alias("row"), at.alias("valid_from"), never.alias("valid_to"))
    versions = F.array_compact(F.array(F.when(F.col("old").isNotNull(), old), F.when(F.col("new").isNotNull() & ~same, new)))
    current = both.select(F.explode(versions).alias("version")).select("version.row.*", "version.valid_from", "version.valid_to")
    return materialize(history.filter(F.col("valid_to").isNotNull()).unionByName(current), store, table)


# The history of two copies, the earlier customers and the present ones.
CUSTOMER_HISTORY_SQL = """
WITH same AS (SELECT * FROM shop_users_before INTERSECT SELECT * FROM shop_users)
SELECT b.*, TIMESTAMP '2024-12-18' AS valid_from,
       CASE WHEN user_id NOT IN (SELECT user_id FROM same) THEN TIMESTAMP '2025-01-01' END AS valid_to
FROM shop_users_before b
UNION ALL
SELECT u.*, TIMESTAMP '2025-01-01', NULL FROM shop_users u WHERE user_id NOT IN (SELECT user_id FROM same)
"""


def buyer_at_order_time(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with its buyer's details as they were valid at the order's time.

    An order from before the buyer's first version takes that version.  The
    details are NULL where none applies: no known buyer, no order time, or an
    account that was gone by then.
    """
    first = F.min("valid_from").over(Window.partitionBy("user_id"))
    versions = history.select(
        F.col("user_id").alias("_buyer"), F.nullif("valid_from", first).alias("_since"), F.col("valid_to").alias("_until"),
        F.col("valid_from").alias("version_from"), full_name("first_name", "last_name").alias("full_name"), "email", "phone", "loyalty_status")
    placed = F.col("order_date")
    valid = placed.isNotNull() & (F.col("_since").isNull() | (placed >= F.col("_since"))) & (F.col("_until").isNull() | (placed < F.col("_until")))
    return orders.join(versions, (F.col("user_id") == F.col("_buyer")) & valid, "left").select(
        "order_id", "user_id", "order_date", "total_amount", "version_from", "full_name", "email", "phone", "loyalty_status")


BUYER_AT_ORDER_TIME_SQL = f"""
WITH versions AS (SELECT *, MIN(valid_from) OVER (PARTITION BY user_id) AS first_from FROM ({CUSTOMER_HISTORY_SQL})),
placed AS (SELECT order_id, user_id, order_date, total_amount FROM shop_orders
           UNION ALL SELECT order_id, user_id, order_date, total_amount FROM ({ORDER_LOAD_SQL}))
SELECT o.*, v.valid_from AS version_from, v.first_name || ' ' || v.last_name AS full_name, v.email, v.phone, v.loyalty_status
FROM placed o LEFT JOIN versions v ON o.user_id = v.user_id AND o.order_date IS NOT NULL
     AND (o.order_date >= v.valid_from OR v.valid_from = v.first_from) AND (v.valid_to IS NULL OR o.order_date < v.valid_to)
"""

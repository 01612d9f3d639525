"""Checked loads: raw insert batches into the stored shop tables.

A relational database rejects a whole insert batch when any row breaks a
declared rule.  The loaders reproduce that with DataFrame operators:

1. every feed row is typed and checked, giving one boolean per kind of rule
   (``not_null``, ``length``, ``type``, ``domain``, ``unique``, ``reference``,
   ``generated``);
2. one aggregation per batch turns those into a decision;
3. rows of accepted batches get dense keys after the stored maximum, in
   insert order (batch, then row), and are appended.

Order and line batches are independent of each other's outcome, so all of
them are decided in one pass.  User batches are not: an email or phone may
not repeat one from an earlier *accepted* batch.  That dependency is resolved
by a short fixpoint over the values shared between batches (see
:func:`resolve_unique_batches`), never by looping over batches on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.operators.checks import has_parent, too_long
from martworks.operators.derive import ntz_literal
from martworks.operators.keys import assign_keys, next_key
from martworks.plans.feeds import FEED_ID, conform_details, conform_orders
from martworks.schema import LOYALTY_LEVELS, ORDER_STATUSES, USERS

# Kinds of rule, in the (alphabetical) order reports list them.
RULES = ("domain", "generated", "length", "not_null", "reference", "type", "unique")

ORDER_COLUMNS = ["order_id", "user_id", "order_date", "total_amount", "status", "delivery_date"]
DETAIL_COLUMNS = ["order_detail_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price"]
# Keys per range in which a load log and its table are compared.
KEY_RANGE = 1_000_000
USER_COLUMNS = ["user_id", "first_name", "last_name", "email", "phone", "registration_date", "loyalty_status"]


def _false() -> Column:
    return F.lit(False)


def rule_flags(**flags: Column) -> list[Column]:
    """One boolean column per rule kind, named ``_r_<kind>``; absent kinds are false."""
    return [F.coalesce(flags.get(k, _false()), _false()).alias(f"_r_{k}") for k in RULES]


def batch_decisions(checked: DataFrame) -> DataFrame:
    """Per batch: row count, broken rule kinds (sorted, distinct) and whether it is accepted."""
    agg = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(f"_r_{k}").alias(f"_any_{k}") for k in RULES])
    rules = F.filter(F.array(*[F.when(F.col(f"_any_{k}"), F.lit(k)) for k in RULES]), lambda x: x.isNotNull())
    return agg.select("batch_id", "rows", (F.size(rules) == 0).alias("accepted"), rules.alias("rules"))


def _accepted_rows(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of accepted batches.  Once decided they need no check, so ``rows`` are typed feed rows that met no other table."""
    ok = decisions.filter("accepted").select("batch_id")
    return rows.join(ok, "batch_id", "left_semi")


# --- orders --------------------------------------------------------------------

def check_order_rows(feed: DataFrame, users: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed order feed rows, with any ``extra`` columns and one flag per rule kind."""
    typed = has_parent(conform_orders(feed, extra), "user_id", users, "user_id", "_orphan")
    status = F.col("status")
    return typed.select(
        *FEED_ID, "received_at", "user_id", "order_date", "total_amount", "status", "delivery_date", *extra,
        *rule_flags(
            type=F.col("_bad_order_date") | F.col("_bad_total_amount") | F.col("_bad_delivery_date"),
            not_null=F.col("_null_total_amount"),
            length=F.col("_bad_status"),
            domain=status.isNotNull() & ~status.isin(list(ORDER_STATUSES)),
            reference=F.col("_orphan"),
        ),
    )


def order_decisions(feed: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked order feed rows and one decision per batch (no keys assigned)."""
    checked = check_order_rows(feed, users)
    return checked, batch_decisions(checked)


def order_batches(feed: DataFrame, users: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every order batch; return ``(appended rows with keys, decisions)``."""
    _, decisions = order_decisions(feed, users)
    accepted = _accepted_rows(conform_orders(feed), decisions)
    keyed = assign_keys(accepted, "order_id", FEED_ID, start=next_key(orders, "order_id"))
    return keyed.select(*ORDER_COLUMNS, *FEED_ID), decisions


# --- order lines -------------------------------------------------------------------

def check_detail_rows(feed: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Typed order-line feed rows with one flag per rule kind."""
    typed = conform_details(feed)
    typed = has_parent(typed, "order_id", orders, "order_id", "_no_order")
    typed = has_parent(typed, "product_id", products, "product_id", "_no_product")
    return typed.select(
        *FEED_ID, "received_at", "order_id", "product_id", "quantity", "price_per_unit", "total_price",
        *rule_flags(
            type=F.col("_bad_quantity") | F.col("_bad_price"),
            not_null=F.col("_null_quantity") | F.col("_null_price"),
            generated=F.col("supplied") | F.col("overflow"),
            reference=F.col("_no_order") | F.col("_no_product"),
        ),
    )


def detail_decisions(feed: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked order-line feed rows and one decision per batch (no keys assigned)."""
    checked = check_detail_rows(feed, orders, products)
    return checked, batch_decisions(checked)


def detail_batches(feed: DataFrame, orders: DataFrame, products: DataFrame,
                   details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every order-line batch; return ``(appended rows with keys, decisions)``."""
    _, decisions = detail_decisions(feed, orders, products)
    accepted = _accepted_rows(conform_details(feed), decisions)
    keyed = assign_keys(accepted, "order_detail_id", FEED_ID, start=next_key(details, "order_detail_id"))
    return keyed.select(*DETAIL_COLUMNS, *FEED_ID), decisions


# --- users -------------------------------------------------------------------------

UNIQUE_COLUMNS = ("email", "phone")


def _unique_values(rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """(ids..., column_name, value) for every non-NULL unique-column value."""
    return rows.select(
        *id_cols,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in UNIQUE_COLUMNS])).alias("_cv"),
    ).select(*id_cols, "_cv.column_name", "_cv.value").filter(F.col("value").isNotNull())


def check_user_rows(feed: DataFrame, users: DataFrame) -> DataFrame:
    """User feed rows with flags for the rules that do not depend on other batches.

    ``_r_unique`` here covers a value repeated within the batch (a repeated
    row is two inserts, so it repeats its own email) or already stored.
    """
    lengths = USERS.lengths
    long_any = None
    for c, n in lengths.items():
        flag = too_long(c, n)
        long_any = flag if long_any is None else (long_any | flag)
    values = _unique_values(feed, ["batch_id"])
    in_batch = (values.groupBy("batch_id", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("batch_id", "column_name", "value"))
    # the stored values are reduced to those of the feed before anything is shuffled
    offered = values.select("column_name", "value").distinct()
    stored = _unique_values(users, []).join(offered, ["column_name", "value"], "left_semi")
    clash = (values.join(stored, ["column_name", "value"], "left_semi").select("batch_id", "column_name", "value")
             .unionByName(in_batch))
    # Flag rows whose own value clashes (the batch decision is the same either way).
    row_values = _unique_values(feed, FEED_ID)
    bad_rows = (row_values.join(clash.distinct(), ["batch_id", "column_name", "value"], "left_semi")
                .select(*FEED_ID).distinct().withColumn("_clash", F.lit(True)))
    flagged = feed.join(bad_rows, FEED_ID, "left")
    loyalty = F.col("loyalty_status")
    return flagged.select(
        *FEED_ID, "received_at", "first_name", "last_name", "email", "phone", "loyalty_status",
        *rule_flags(
            not_null=F.col("first_name").isNull() | F.col("last_name").isNull() | F.col("email").isNull(),
            length=long_any,
            domain=loyalty.isNotNull() & ~loyalty.isin(list(LOYALTY_LEVELS)),
            unique=F.col("_clash"),
        ),
    )


def resolve_unique_batches(values: DataFrame, intrinsic: DataFrame) -> DataFrame:
    """Decide batches whose only open question is a clash with earlier accepted batches.

    ``values`` holds (batch_id, column_name, value) for values appearing in two
    or more batches; ``intrinsic`` holds (batch_id, ok) from the per-batch
    rules.  A batch is accepted when it is ok and every earlier batch sharing
    one of its values was rejected; it is rejected when an earlier accepted
    batch shares a value.  Each round decides at least the lowest open batch,
    and usually all of them: a round is two aggregations over the shared
    values, which are few.  Returns (batch_id, accepted, clash) where clash
    tells whether an earlier accepted batch shares a value.
    """
    values = values.checkpoint()
    status = intrinsic.select("batch_id", F.when(F.col("ok"), F.lit("open")).otherwise(F.lit("rejected")).alias("state"))
    status = status.checkpoint()
    while True:
        if status.filter(F.col("state") == "open").isEmpty():
            break
        live = values.join(status.filter(F.col("state") != "rejected"), "batch_id")
        per_value = live.groupBy("column_name", "value").agg(
            F.min("batch_id").alias("_first_live"),
            F.min(F.when(F.col("state") == "accepted", F.col("batch_id"))).alias("_first_accepted"),
        )
        per_batch = (live.filter(F.col("state") == "open").join(per_value, ["column_name", "value"])
                     .groupBy("batch_id").agg(
                         F.max(F.coalesce(F.col("_first_accepted") < F.col("batch_id"), F.lit(False))).alias("_blocked"),
                         F.min(F.col("_first_live") == F.col("batch_id")).alias("_clear")))
        status = (status.join(per_batch, "batch_id", "left").select(
            "batch_id",
            F.when(F.col("state") != "open", F.col("state"))
            .when(F.coalesce(F.col("_blocked"), F.lit(False)), F.lit("rejected"))
            .when(F.coalesce(F.col("_clear"), F.lit(True)), F.lit("accepted"))
            .otherwise(F.lit("open")).alias("state"))).checkpoint()
    accepted = status.filter(F.col("state") == "accepted").select("batch_id")
    first_accepted = (values.join(accepted, "batch_id", "left_semi").groupBy("column_name", "value")
                      .agg(F.min("batch_id").alias("_first_accepted")))
    clash = (values.join(first_accepted, ["column_name", "value"])
             .filter(F.col("_first_accepted") < F.col("batch_id"))
             .select("batch_id").distinct().withColumn("clash", F.lit(True)))
    return status.join(clash, "batch_id", "left").select(
        "batch_id", (F.col("state") == "accepted").alias("accepted"),
        F.coalesce(F.col("clash"), F.lit(False)).alias("clash"))


def user_decisions(feed: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked user feed rows and one decision per batch, decided in batch order (no keys assigned)."""
    checked = check_user_rows(feed, users)
    base = batch_decisions(checked)
    values = _unique_values(feed, ["batch_id"]).distinct()
    shared_keys = (values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_batches"))
                   .filter(F.col("_batches") > 1).select("column_name", "value"))
    shared = values.join(shared_keys, ["column_name", "value"], "left_semi")
    decided = resolve_unique_batches(shared, base.select("batch_id", F.col("accepted").alias("ok")))
    merged = base.drop("accepted").join(decided, "batch_id")
    no_rules = F.array().cast("array<string>")
    rules = F.array_sort(F.array_distinct(F.concat(
        F.col("rules"), F.when(F.col("clash"), F.array(F.lit("unique"))).otherwise(no_rules))))
    return checked, merged.select("batch_id", "rows", "accepted", rules.alias("rules"))


def user_batches(feed: DataFrame, users: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Decide every user batch in batch order; return ``(appended rows with keys, decisions)``."""
    _, decisions = user_decisions(feed, users)
    accepted = _accepted_rows(feed, decisions).withColumn("registration_date", ntz_literal(as_of))
    keyed = assign_keys(accepted, "user_id", FEED_ID, start=next_key(users, "user_id"))
    return keyed.select(*USER_COLUMNS, *FEED_ID), decisions


# --- publishing ----------------------------------------------------------------------

def log_table(table: str) -> str:
    """Name of the table recording every row a checked load appended to ``table``."""
    return f"{table}__loaded"


def append_batches(spark, store, table: str, key: str, columns: list[str], decide) -> DataFrame:
    """Append accepted batches to ``store.table`` exactly once, and return the load log.

    ``decide(stored_table, pending_feed_filter)`` returns the keyed rows to
    append (with ``batch_id`` and ``row_no``).  The log table is the commit
    record: rows are first appended to the log, then to the table.  A run
    first finishes any append an earlier run left half done (log rows whose
    key the table lacks), and batches already in the log are never decided
    again, so reruns and restarts add nothing twice.
    """
    log = log_table(table)
    if store.exists(spark, log):
        _repair(spark, store, table, key, columns)
        done = store.read(spark, log).select("batch_id").distinct()
    else:
        done = None
    # Keys come from a checkpointed layout (see assign_keys), so the rows are
    # stable between the log append and the table append.
    rows = decide(store.read(spark, table), done)
    store.write(rows, log, mode="append")
    _repair(spark, store, table, key, columns)
    return store.read(spark, log)


def missing_rows(logged: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``logged`` whose ``key`` is absent from ``stored``.

    Both sides are first summed up per range of keys.  Only ranges whose counts
    or checksums differ are compared row by row, so the cost of a load follows
    what it appends and not what the table holds.
    """
    def ranged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_range", F.floor(F.col(key) / KEY_RANGE))

    def sums(rows: DataFrame) -> DataFrame:
        return ranged(rows.select(key)).groupBy("_range").agg(
            F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64(F.col(key).cast("long"))).alias("_keys"))

    # one row per range at most, so it goes to the keys rather than all keys to it
    unequal = F.broadcast(sums(logged).join(sums(stored), ["_range", "_n", "_keys"], "left_anti").select("_range"))
    held = ranged(stored.select(key)).join(unequal, "_range", "left_semi").select(key)
    return ranged(logged).join(unequal, "_range", "left_semi").drop("_range").join(held, key, "left_anti")


def _repair(spark, store, table: str, key: str, columns: list[str]) -> None:
    missing = missing_rows(store.read(spark, log_table(table)), store.read(spark, table), key).select(*columns)
    store.write(missing.checkpoint(), table, mode="append")


def _pending(feed: DataFrame, done: DataFrame | None) -> DataFrame:
    return feed if done is None else feed.join(done, "batch_id", "left_anti")


def load_order_batches(feed: DataFrame, users: DataFrame, store, table: str = "shop_orders") -> DataFrame:
    """Append the accepted order batches of ``feed`` to ``store.table``; return the appended rows."""
    def decide(stored, done):
        rows, _ = order_batches(_pending(feed, done), users, stored)
        return rows
    return append_batches(feed.sparkSession, store, table, "order_id", ORDER_COLUMNS, decide)


def load_detail_batches(feed: DataFrame, orders: DataFrame, products: DataFrame, store,
                        table: str = "order_details") -> DataFrame:
    """Append the accepted order-line batches of ``feed`` to ``store.table``; return the appended rows."""
    def decide(stored, done):
        rows, _ = detail_batches(_pending(feed, done), orders, products, stored)
        return rows
    return append_batches(feed.sparkSession, store, table, "order_detail_id", DETAIL_COLUMNS, decide)


def load_user_batches(feed: DataFrame, store, as_of: dt.datetime, table: str = "shop_users") -> DataFrame:
    """Append the accepted user batches of ``feed`` to ``store.table``; return the appended rows."""
    def decide(stored, done):
        rows, _ = user_batches(_pending(feed, done), stored, as_of)
        return rows
    return append_batches(feed.sparkSession, store, table, "user_id", USER_COLUMNS, decide)


def load_violation_report(user_feed: DataFrame, order_feed: DataFrame, detail_feed: DataFrame,
                          users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per feed and batch: rows, whether the checked load accepts it, and the rule kinds broken."""
    _, uv = user_decisions(user_feed, users)
    _, ov = order_decisions(order_feed, users)
    _, dv = detail_decisions(detail_feed, orders, products)
    parts = [v.select(F.lit(name).alias("feed"), "batch_id", "rows", "accepted", "rules")
             for name, v in (("user_feed", uv), ("order_feed", ov), ("detail_feed", dv))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- DuckDB statements of the order and line loads, for tests ---------------------------

def _sql_fragments():
    from martworks.plans.feeds import _int_sql, _money_sql, _ts_sql

    return _ts_sql, _money_sql, _int_sql


_TS, _MONEY, _INT = _sql_fragments()

ORDER_LOAD_SQL = f"""
WITH f AS (SELECT *, {_TS('order_date')} AS od, {_MONEY('total_amount')} AS ta, {_TS('delivery_date')} AS dd
           FROM order_feed),
bad AS (SELECT DISTINCT batch_id FROM f
        WHERE (order_date IS NOT NULL AND od IS NULL) OR (delivery_date IS NOT NULL AND dd IS NULL)
           OR total_amount IS NULL OR ta IS NULL OR length(status) > 20
           OR (status IS NOT NULL AND status NOT IN ('Pending', 'Completed', 'Canceled'))
           OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)))
SELECT (SELECT COALESCE(MAX(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY batch_id, row_no) AS order_id,
       user_id, od AS order_date, ta AS total_amount, status, dd AS delivery_date, batch_id, row_no
FROM f WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""

DETAIL_LOAD_SQL = f"""
WITH f AS (SELECT *, {_INT('quantity')} AS q, {_MONEY('price_per_unit')} AS p FROM detail_feed),
bad AS (SELECT DISTINCT batch_id FROM f
        WHERE q IS NULL OR p IS NULL OR total_price IS NOT NULL OR abs(q * p) > 99999999.99
           OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
           OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))
SELECT (SELECT COALESCE(MAX(order_detail_id), 0) FROM order_details)
         + row_number() OVER (ORDER BY batch_id, row_no) AS order_detail_id,
       order_id, product_id, q AS quantity, p AS price_per_unit, CAST(q * p AS DECIMAL(10,2)) AS total_price,
       batch_id, row_no
FROM f WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""

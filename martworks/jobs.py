"""Runnable jobs: each takes a session and the folder holding the shop tables.

The folder holds one Parquet dataset per table (``<root>/<table>.parquet``).
Every job reads the whole of the tables it needs and returns a DataFrame;
jobs that store tables write them into a fresh catalog database under the
session's checkpoint folder and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.plans import accounts, categories, checkout, customers, feeds, history, loads, marts, orders, products, quality, reports, retention, sound, stock
from martworks.plans.initial import initial_load, load_table
from martworks.plans.marts import (
    build_incremental_mart,
    build_marts,
    daily_refresh,
    mart_from_store,
    materialize_mart_by_month,
    refresh_incremental_mart,
)
from martworks.plans.sales import (
    MART_TABLE,
    line_columns,
    mart_coverage,
    sales_analysis,
    with_categories,
    with_lines,
    with_products,
    with_users,
)
from martworks.schema import SHOP_TABLES, USERS
from martworks.session import run_location
from martworks.sources.materialize import materialize
from martworks.sources.replicate import replicate_table, replicate_tables, replication_audit, replication_drift
from martworks.sources.specs import discover
from martworks.sources.stores import CatalogStore, FolderStore, read_query, read_table
from martworks.streaming import feeds as streams

AS_OF = dt.datetime(2025, 1, 1)

TASKS_DIR = os.path.join(os.path.dirname(__file__), "tasks")
IMPORT_SPECS = os.path.join(TASKS_DIR, "import")
MART_SPECS = os.path.join(TASKS_DIR, "marts")
STOCK_SPECS = os.path.join(TASKS_DIR, "stock")


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return FolderStore(root).read(spark, table)


def mart(spark: SparkSession, root: str) -> DataFrame:
    """The ``sales_analysis`` rows over the five stored tables (not stored)."""
    tables = {t: _read(spark, root, t) for t in SHOP_TABLES}
    return sales_analysis(tables["shop_users"], tables["shop_orders"], tables["order_details"],
                          tables["products"], tables["product_categories"])


# --- mart and reports ------------------------------------------------------------

def sales_analysis_rows(spark, root):
    """The mart's rows, computed and not stored."""
    return mart(spark, root)


def join_order_users(spark, root):
    """Each stored order with its buyer's columns."""
    return with_users(_read(spark, root, "shop_orders"), _read(spark, root, "shop_users"))


def join_order_lines(spark, root):
    """Each stored order, with its buyer, expanded into its lines."""
    return with_lines(join_order_users(spark, root), line_columns(_read(spark, root, "order_details")))


def join_product_categories(spark, root):
    """Each product with its direct category's name."""
    return with_categories(_read(spark, root, "products"), _read(spark, root, "product_categories"))


def join_line_products(spark, root):
    """Each order line with its order, buyer, product and category, before the final projection."""
    lines, orders, products = line_columns(_read(spark, root, "order_details")), join_order_users(spark, root), join_product_categories(spark, root)
    columns = dict.fromkeys(["product_id", "order_id", *lines.columns, *orders.columns, *products.columns])
    return with_lines(orders, with_products(lines, products)).select(*columns)


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the mart and store it as table ``sales_analysis``, replacing any previous one."""
    store = CatalogStore.create(spark, "sales_mart")
    return materialize(mart(spark, root), store, MART_TABLE)


def revenue_by_category(spark, root):
    """Line revenue per exact category name, highest first."""
    return reports.revenue_by_category(mart(spark, root))


def revenue_by_category_collated(spark, root):
    """Line revenue per category name, names equal up to case and accents merged."""
    return reports.revenue_by_category_collated(mart(spark, root))


def top_customers(spark, root):
    """The five customers with the highest summed order totals, an order counted once per line."""
    return reports.top_customers(mart(spark, root), 5, grain="line")


def top_customers_by_order(spark, root):
    """The five customers with the highest summed order totals, each order counted once."""
    return reports.top_customers(mart(spark, root), 5, grain="order")


def top_products(spark, root):
    """The ten products with the most units sold."""
    return reports.top_products(mart(spark, root), 10)


def order_status_share(spark, root):
    """Mart lines and their percentage per order status."""
    return reports.order_status_share(mart(spark, root), grain="line")


def order_status_share_by_order(spark, root):
    """Distinct orders and their percentage per order status."""
    return reports.order_status_share(mart(spark, root), grain="order")


def revenue_by_product(spark, root):
    """Line revenue per product, highest first."""
    return reports.revenue_by_product(mart(spark, root))


def revenue_by_customer(spark, root):
    """Line revenue per customer, highest first."""
    return reports.revenue_by_customer(mart(spark, root))


def monthly_category_revenue(spark, root):
    """Revenue, distinct orders and units per order month and category name."""
    return reports.monthly_category_revenue(mart(spark, root))


def revenue_changes(spark, root):
    """Why each category's revenue differs from the month before: units, prices, new and ended products."""
    return reports.revenue_changes(mart(spark, root))


def loyalty_revenue(spark, root):
    """Revenue, distinct orders and revenue per order for each loyalty status."""
    return reports.loyalty_revenue(mart(spark, root))


def running_daily_revenue(spark, root):
    """Daily line revenue with its running total."""
    return reports.running_daily_revenue(mart(spark, root))


def top_products_per_category(spark, root):
    """The three best-selling products by units within each category name."""
    return reports.top_products_per_category(mart(spark, root), 3)


def top_customers_per_loyalty(spark, root):
    """The three customers with the most line revenue within each loyalty status."""
    return reports.top_customers_per_loyalty(mart(spark, root), 3)


def basket_size_distribution(spark, root):
    """Number of orders per count of mart lines."""
    return reports.basket_size_distribution(mart(spark, root))


def cancel_rate_by_product(spark, root):
    """Share of each product's mart lines that belong to canceled orders."""
    return reports.cancel_rate_by_product(mart(spark, root))


def customer_rfm(spark, root):
    """Recency, frequency and monetary value of every mart customer."""
    return reports.customer_rfm(mart(spark, root), AS_OF)


def repeat_purchase_rate(spark, root):
    """Share of buyers with two or more orders, per loyalty status."""
    return reports.repeat_purchase_rate(mart(spark, root))


def approx_buyers_per_category(spark, root):
    """Estimated distinct buyers per category name."""
    return reports.approx_buyers_per_category(mart(spark, root))


def stock_coverage(spark, root):
    """Products whose stock is below the units sold in the last thirty days."""
    return reports.stock_coverage(mart(spark, root), _read(spark, root, "products"), AS_OF)


def stock_days_of_cover(spark, root):
    """Days of stock left at the last thirty days' selling rate, fewest first."""
    return reports.stock_days_of_cover(mart(spark, root), _read(spark, root, "products"), AS_OF)


def reorder_plan(spark, root):
    """Stock level at which to order each product again, and how many units to order now."""
    return stock.reorder_plan(mart(spark, root), _read(spark, root, "products"), AS_OF)


def frequent_product_pairs(spark, root):
    """Product pairs bought together in at least one in a thousand orders, with support, confidence and lift."""
    return products.frequent_product_pairs(mart(spark, root))


def product_recommendations(spark, root):
    """Top ten products per customer, from what is bought together with their own purchases."""
    return products.product_recommendations(mart(spark, root))


def weekly_demand_forecast(spark, root):
    """Weekly units per category name forecast four weeks ahead from a linear trend."""
    return products.weekly_demand_forecast(mart(spark, root))


def customer_segments(spark, root):
    """K-means segments of customers by recency, frequency and monetary value."""
    return products.customer_segments(reports.customer_rfm(mart(spark, root), AS_OF))


def category_rollup_revenue(spark, root):
    """Own and subtree line revenue of every category."""
    return categories.category_rollup_revenue(mart(spark, root), _read(spark, root, "products"),
                                              _read(spark, root, "product_categories"))


def category_rollup_units(spark, root):
    """Units and distinct orders per category subtree and order month."""
    return categories.category_rollup_units(mart(spark, root), _read(spark, root, "products"),
                                            _read(spark, root, "product_categories"))


# --- stored tables -----------------------------------------------------------------

def heavy_hitter_products(spark, root):
    """Products on at least one percent of all stored order lines."""
    return products.heavy_hitter_products(_read(spark, root, "order_details"))


def first_orders(spark, root):
    """Each customer's first order and the days from sign-up to it."""
    return customers.first_orders(_read(spark, root, "shop_orders"), _read(spark, root, "shop_users"))


def order_gaps(spark, root):
    """Mean days between consecutive orders of each repeat customer."""
    return customers.order_gaps(_read(spark, root, "shop_orders"))


def new_vs_returning_by_month(spark, root):
    """Per month, first-time and returning ordering customers."""
    return customers.new_vs_returning_by_month(_read(spark, root, "shop_orders"))


def cohort_retention(spark, root):
    """Share of each first-order cohort active in each later month."""
    return customers.cohort_retention(_read(spark, root, "shop_orders"))


def delivery_times(spark, root):
    """Mean, shortest and longest days to delivery per order month."""
    return orders.delivery_times(_read(spark, root, "shop_orders"))


def pending_backlog(spark, root):
    """Pending orders by age bucket with their billed value."""
    return orders.pending_backlog(_read(spark, root, "shop_orders"), AS_OF)


def orders_without_lines(spark, root):
    """Stored orders without any order line."""
    return orders.orders_without_lines(_read(spark, root, "shop_orders"), _read(spark, root, "order_details"))


def order_total_reconciliation(spark, root):
    """Orders whose billed total differs from the sum of their lines."""
    return orders.order_total_reconciliation(_read(spark, root, "shop_orders"), _read(spark, root, "order_details"))


def price_deviation(spark, root):
    """Order lines sold at a price other than the list price."""
    return orders.price_deviation(_read(spark, root, "order_details"), _read(spark, root, "products"))


def discount_effect(spark, root):
    """Units sold below, at and above list price, and the value of the difference, per product and month."""
    return orders.discount_effect(*[_read(spark, root, t) for t in ("shop_orders", "order_details", "products")])


def order_value_quantiles(spark, root):
    """Approximate median, 90th and 99th percentile of order totals per status."""
    return orders.order_value_quantiles(_read(spark, root, "shop_orders"))


def sample_orders_by_status(spark, root):
    """A seeded stratified sample of about one percent of orders per status."""
    return orders.sample_orders_by_status(_read(spark, root, "shop_orders"))


def dedupe_order_details(spark, root):
    """Write the de-duplicated order lines as a table and return it."""
    store = CatalogStore.create(spark, "clean_lines")
    return materialize(orders.dedupe_order_details(_read(spark, root, "order_details")), store, "order_details")


def category_paths(spark, root):
    """Root, depth and path of every category."""
    return categories.category_paths(_read(spark, root, "product_categories"))


def category_hierarchy_check(spark, root):
    """Categories whose parent chain has a missing ancestor or a cycle."""
    return categories.category_hierarchy_check(_read(spark, root, "product_categories"))


def category_name_collisions(spark, root):
    """Category names held by more than one category."""
    return categories.category_name_collisions(_read(spark, root, "product_categories"))


def check_primary_key(spark, root):
    """Order line ids that are NULL or repeated."""
    return quality.check_primary_key(_read(spark, root, "order_details"), "order_detail_id")


def check_unique(spark, root):
    """Emails and phones shared by more than one stored user."""
    return quality.check_unique(_read(spark, root, "shop_users"))


def check_foreign_key(spark, root):
    """Stored rows whose non-NULL reference has no parent, for all five references."""
    return quality.check_foreign_key({t: _read(spark, root, t) for t in SHOP_TABLES})


def duplicate_customers(spark, root):
    """Users whose emails are equal apart from case and surrounding spaces."""
    return quality.duplicate_customers(_read(spark, root, "shop_users"))


# --- feeds -------------------------------------------------------------------------

def check_domain(spark, root):
    """Feed rows with a status or loyalty value outside the allowed ones."""
    return feeds.check_domain(_read(spark, root, "order_feed"), _read(spark, root, "user_feed"))


def check_not_null(spark, root):
    """User feed rows with a NULL required column, one row per column."""
    return feeds.check_not_null(_read(spark, root, "user_feed"))


def column_defaults(spark, root):
    """The user feed with its omitted registration time filled with the load time."""
    return feeds.column_defaults(_read(spark, root, "user_feed"), AS_OF)


def generated_columns(spark, root):
    """Convertible order-line feed rows with the generated line total and its flags."""
    return feeds.generated_columns(_read(spark, root, "detail_feed"))


def conform_order_feed(spark, root):
    """The order feed converted to declared types, with the columns that failed."""
    return feeds.conform_order_feed(_read(spark, root, "order_feed"))


def surrogate_keys(spark, root):
    """User feed rows numbered after the largest stored user id, in insert order."""
    return feeds.surrogate_keys(_read(spark, root, "user_feed"), _read(spark, root, "shop_users"))


def late_order_rows(spark, root):
    """Order feed rows that arrived more than a day after they were ordered."""
    return feeds.late_order_rows(_read(spark, root, "order_feed"))


def late_feed_batches(spark, root):
    """Per order feed batch, the share of rows arriving more than a day late and the longest lag."""
    return feeds.late_feed_batches(_read(spark, root, "order_feed"))


def feed_lag_quantiles(spark, root):
    """Per arrival day, approximate median and 95th percentile feed delay."""
    return feeds.feed_lag_quantiles(_read(spark, root, "order_feed"))


# --- stores and replication ---------------------------------------------------------

def _source(spark: SparkSession, root: str) -> CatalogStore:
    """The folder's shop tables registered in place as a catalog database (nothing copied)."""
    return CatalogStore.attach(spark, root, SHOP_TABLES, "shop")


def _working_copy(spark: SparkSession, root: str, tables: list[str] | tuple[str, ...], label: str) -> CatalogStore:
    """A fresh catalog store with full copies of ``tables``, which the job writes to.

    The other shop tables are attached in place, read-only, so they are not copied.
    """
    folder = FolderStore(root)
    store = CatalogStore.attach(spark, root, [t for t in SHOP_TABLES if t not in tables], label)
    for t in tables:
        replicate_table(spark, folder, t, store, t)
    return store


# DuckDB statements of what the copy and scan jobs return: their sources, whole.
REPLICATED_ORDERS_SQL = "SELECT * FROM shop_orders"
SCANNED_USERS_SQL = "SELECT * FROM shop_users"


# After a replication run: one row per shipped import spec, and every copy matching its source.
REPLICATED_TABLES_SQL = """
SELECT * FROM (VALUES
    ('order_details', 'order_details', (SELECT COUNT(*) FROM order_details)),
    ('product_categories', 'product_categories', (SELECT COUNT(*) FROM product_categories)),
    ('products', 'products', (SELECT COUNT(*) FROM products)),
    ('shop_orders', 'shop_orders', (SELECT COUNT(*) FROM shop_orders)),
    ('shop_users', 'shop_users', (SELECT COUNT(*) FROM shop_users))) AS t("table", target_table, row_count)
"""
REPLICATION_AUDIT_SQL = """
SELECT table_name, n AS source_rows, n AS target_rows, true AS matches FROM (VALUES
    ('shop_users', (SELECT COUNT(*) FROM shop_users)),
    ('product_categories', (SELECT COUNT(*) FROM product_categories)),
    ('products', (SELECT COUNT(*) FROM products)),
    ('shop_orders', (SELECT COUNT(*) FROM shop_orders)),
    ('order_details', (SELECT COUNT(*) FROM order_details))) AS t(table_name, n)
"""


def replicate_one(spark, root):
    """Copy ``shop_orders`` in full to another store and return the target's rows."""
    target = CatalogStore.create(spark, "replica")
    replicate_table(spark, _source(spark, root), "shop_orders", target, "shop_orders")
    return target.read(spark, "shop_orders")


def replicate_all(spark, root):
    """Copy every table named by the shipped import specs; one row per copy with its row count."""
    return replicate_tables(spark, IMPORT_SPECS, {"shop": _source(spark, root),
                                                   "replica": CatalogStore.create(spark, "replica")})


def replication_audit_job(spark, root):
    """Copy the five tables, then verify each target holds exactly its source's rows."""
    source, replica = _source(spark, root), CatalogStore.create(spark, "replica")
    replicate_tables(spark, IMPORT_SPECS, {"shop": source, "replica": replica})
    return replication_audit(spark, [(t, source, t, replica, t) for t in SHOP_TABLES])


def table_scan(spark, root):
    """Read ``shop_users`` whole through a named store."""
    return read_table(spark, _source(spark, root), "shop_users")


PENDING_ORDERS_QUERY = "SELECT order_id, user_id, total_amount FROM shop_orders WHERE status = 'Pending'"


def query_scan(spark, root):
    """Run a SELECT on the store holding ``shop_orders``."""
    return read_query(spark, _source(spark, root), PENDING_ORDERS_QUERY)


# --- marts -------------------------------------------------------------------------

def build_sql_marts(spark, root):
    """Build the marts of the shipped insert specs from their SQL files, over the stored tables."""
    store = _source(spark, root)
    return build_marts(spark, MART_SPECS, store, {"sales_lines": mart_from_store(spark, store)})[MART_TABLE]


def materialize_mart_by_month_job(spark, root):
    """Store the mart partitioned by order month and return the stored rows."""
    return materialize_mart_by_month(mart(spark, root), CatalogStore.create(spark, "monthly_mart"))


def daily_refresh_job(spark, root):
    """Replicate, rebuild the mart from the copies, write the four reports; return the mart."""
    replica = CatalogStore.create(spark, "daily")
    return daily_refresh(spark, IMPORT_SPECS, {"shop": _source(spark, root), "replica": replica}, replica)


def incremental_mart_refresh(spark, root):
    """Build the mart, load the order and line feeds, then add mart rows for the new lines only."""
    store = _working_copy(spark, root, ["shop_orders", "order_details"], "incremental")
    build_incremental_mart(spark, store)
    # Both loads check references against the stored tables as they were given.
    loads.load_order_batches(_read(spark, root, "order_feed"), _read(spark, root, "shop_users"), store)
    loads.load_detail_batches(_read(spark, root, "detail_feed"), _read(spark, root, "shop_orders"),
                              _read(spark, root, "products"), store)
    return refresh_incremental_mart(spark, store)


# --- checked loads -------------------------------------------------------------------

def load_user_batches(spark, root):
    """Append the accepted user feed batches to a copy of the stored users."""
    store = _working_copy(spark, root, ["shop_users"], "user_load")
    return loads.load_user_batches(_read(spark, root, "user_feed"), store, AS_OF)


def load_order_batches(spark, root):
    """Append the accepted order feed batches to a copy of the stored orders."""
    store = _working_copy(spark, root, ["shop_orders"], "order_load")
    return loads.load_order_batches(_read(spark, root, "order_feed"), _read(spark, root, "shop_users"), store)


def load_detail_batches(spark, root):
    """Append the accepted order-line feed batches to a copy of the stored lines."""
    store = _working_copy(spark, root, ["order_details"], "line_load")
    return loads.load_detail_batches(_read(spark, root, "detail_feed"), _read(spark, root, "shop_orders"),
                                     _read(spark, root, "products"), store)


def load_violation_report(spark, root):
    """Per feed batch: rows, whether the checked load accepts it, rules broken."""
    r = {t: _read(spark, root, t) for t in ("user_feed", "order_feed", "detail_feed", "shop_users",
                                            "shop_orders", "products")}
    return loads.load_violation_report(r["user_feed"], r["order_feed"], r["detail_feed"], r["shop_users"],
                                       r["shop_orders"], r["products"])


# DuckDB statement of load_table_job's report: the feed as one batch, checked against itself
# and the stored users.
LOAD_TABLE_SQL = """
WITH f AS (SELECT *, COUNT(email) OVER (PARTITION BY email) AS ne, COUNT(phone) OVER (PARTITION BY phone) AS np
           FROM user_feed),
b AS (SELECT COUNT(*) AS n, CAST(COALESCE(SUM(CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL
          OR length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100 OR length(phone) > 15
          OR length(loyalty_status) > 20
          OR (loyalty_status IS NOT NULL AND loyalty_status NOT IN ('Gold', 'Silver', 'Bronze'))
          OR ne > 1 OR np > 1
          OR email IN (SELECT email FROM shop_users WHERE email IS NOT NULL)
          OR phone IN (SELECT phone FROM shop_users WHERE phone IS NOT NULL)
          THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM f)
SELECT 'shop_users' AS table_name, n AS rows_in, bad AS bad_rows, bad = 0 AS loaded FROM b
"""


def load_table_job(spark, root):
    """Offer the whole user feed as one insert batch to the stored users, with every rule checked.

    The feed omits ``user_id`` and ``registration_date``: keys continue after
    the stored maximum in feed order and the sign-up time is the load time.
    """
    store = _working_copy(spark, root, ["shop_users"], "table_load")
    feed = _read(spark, root, "user_feed")
    rows = feed.select(F.col("batch_id").alias("_mw_batch_id"), F.col("row_no").alias("_mw_row_no"),
                       "first_name", "last_name", "email", "phone", "loyalty_status")
    return load_table(rows, USERS, store, AS_OF, order_by=["_mw_batch_id", "_mw_row_no"])


def initial_load_job(spark, root):
    """Offer the stored rows of all five tables to a checked initial load into an empty store."""
    frames = {t: _read(spark, root, t) for t in SHOP_TABLES}
    return initial_load(spark, frames, CatalogStore.create(spark, "initial"))


# --- streams -------------------------------------------------------------------------

def _feed_path(root: str, feed: str) -> str:
    return FolderStore(root).path(feed)


def _dedup_to_folder(spark: SparkSession, root: str, feed: str, base: str) -> str:
    rows = f"{base}/rows"
    streams.await_query(streams.write_rows(streams.dedup_feed(streams.read_feed(spark, _feed_path(root, feed))),
                                           rows, f"{base}/dedup_checkpoint"))
    return rows


def order_feed_dedup_stream(spark, root):
    """Stream the order feed and keep each row once; return everything the stream passed on."""
    rows = _dedup_to_folder(spark, root, "order_feed", run_location(spark, "order_dedup"))
    return spark.read.parquet(rows)


def status_counts_stream(spark, root):
    """Continuously count distinct order feed rows per raw status; return the final counts."""
    base = run_location(spark, "status_counts")
    rows = _dedup_to_folder(spark, root, "order_feed", base)
    store = CatalogStore.create(spark, "status_counts")
    streams.await_query(streams.write_table_per_batch(
        streams.status_counts(streams.read_feed(spark, rows)), store, "status_counts", f"{base}/counts_checkpoint"))
    return store.read(spark, "status_counts")


def hourly_order_counts_stream(spark, root):
    """Count feed orders and amounts in event-time hours, late rows included; return all windows."""
    base = run_location(spark, "hourly_counts")
    rows = _dedup_to_folder(spark, root, "order_feed", base)
    store = CatalogStore.create(spark, "hourly_counts")
    streams.await_query(streams.write_table_per_batch(
        streams.hourly_order_counts(streams.read_feed(spark, rows)), store, "hourly_counts",
        f"{base}/windows_checkpoint", mode="update", upsert_key=["window"]))
    return streams.hourly_result(store.read(spark, "hourly_counts"))


def _enriched_to_folder(spark: SparkSession, root: str, base: str) -> str:
    out = f"{base}/lines"
    lines = streams.dedup_feed(streams.read_feed(spark, _feed_path(root, "detail_feed")))
    t = {n: _read(spark, root, n) for n in SHOP_TABLES}
    enriched = streams.enrich_details(lines, t["shop_users"], t["shop_orders"], t["products"], t["product_categories"])
    streams.await_query(streams.write_rows(enriched, out, f"{base}/enrich_checkpoint"))
    return out


def detail_feed_enrich_stream(spark, root):
    """Stream raw order lines into mart-shaped rows joined to the stored tables."""
    return spark.read.parquet(_enriched_to_folder(spark, root, run_location(spark, "enrich")))


def revenue_by_category_stream(spark, root):
    """Keep a running revenue per category name as order lines stream in; return the final totals."""
    base = run_location(spark, "category_stream")
    lines = _enriched_to_folder(spark, root, base)
    store = CatalogStore.create(spark, "category_stream")
    streams.await_query(streams.write_table_per_batch(
        streams.revenue_by_category(streams.read_feed(spark, lines)), store, "revenue_by_category",
        f"{base}/revenue_checkpoint"))
    return store.read(spark, "revenue_by_category")


def restartable_order_load(spark, root):
    """Run the checked order load over the order feed as a stream; return every appended order."""
    base = run_location(spark, "order_stream_load")
    store = _working_copy(spark, root, ["shop_orders"], "order_stream_load")
    streams.await_query(streams.land_orders(
        streams.read_feed(spark, _feed_path(root, "order_feed")), store, f"{base}/checkpoint"))
    streams.load_landed_orders(_read(spark, root, "shop_users"), store)
    return store.read(spark, loads.log_table("shop_orders"))


def mart_coverage_job(spark, root):
    """Stored order lines and revenue that the mart holds or leaves out, by reason."""
    return mart_coverage(*[_read(spark, root, t) for t in ("shop_users", "shop_orders", "order_details", "products", "product_categories")])


def user_drift(spark, root):
    """Customers added, removed and changed since the earlier copy of their table."""
    return replication_drift(_read(spark, root, "shop_users_before"), _read(spark, root, "shop_users"), "user_id")


def sales_cube(spark, root):
    """Revenue, units, orders and buyers by month, category, loyalty and order status, in every combination."""
    return reports.sales_cube(mart(spark, root))


def allocate_stock(spark, root):
    """Units of stock promised to each pending order line, and whether its order can ship."""
    return stock.allocate_stock(*[_read(spark, root, t) for t in ("shop_orders", "order_details", "products")])


# When the two copies of the customers in the folder were made.
CUSTOMER_COPIES = {"shop_users_before": dt.datetime(2024, 12, 18), "shop_users": AS_OF}


def customer_history(spark, root):
    """Record both copies of the customers, one after the other; return every version with its time."""
    store = CatalogStore.create(spark, "customer_history")
    for table, copied_at in CUSTOMER_COPIES.items():
        versions = history.record_copy(_read(spark, root, table), copied_at, store)
    return versions


def buyer_at_order_time(spark, root):
    """Stored and newly loaded orders with their buyers' details as of the order."""
    store = _working_copy(spark, root, ["shop_orders"], "order_buyers")
    loads.load_order_batches(_read(spark, root, "order_feed"), _read(spark, root, "shop_users"), store)
    return history.buyer_at_order_time(store.read(spark, "shop_orders"), customer_history(spark, root))


def merge_customer_accounts(spark, root):
    """Merge accounts that share an email or phone, move their orders, and return one row per customer."""
    return accounts.merge_accounts(spark, _working_copy(spark, root, ["shop_users", "shop_orders"], "accounts"))


def masked_copy(spark, root, secret: str | None = None):
    """Copy the shop and its mart without names, emails and phones; return the masked customers.

    Without a ``secret`` a random one is used, which no later copy can match.
    """
    return accounts.masked_copy(spark, _source(spark, root), CatalogStore.create(spark, "masked"), secret or secrets.token_hex())


def run_specs(spark: SparkSession, spec_folder: str, folder: str, database: str) -> dict[str, DataFrame]:
    """Make the copies and marts that the specs declare, from the tables in ``folder`` to ``database``.

    Source connections stand for the folder and target connections for the database.
    """
    copies, target = [s for s in discover(spec_folder) if s.task_type == "import"], CatalogStore(database)
    connections = {s.conn_id: FolderStore(folder) for s in copies} | {s.target_conn_id: target for s in copies}
    return marts.run_specs(spark, spec_folder, connections, target)


def category_stock(spark, root):
    """Products and the value of their stock per category, by the shipped stock specs."""
    database = CatalogStore.create(spark, "category_stock").database
    return run_specs(spark, STOCK_SPECS, root, database)["category_stock"]


# DuckDB statement of the category_stock mart.
CATEGORY_STOCK_SQL = """
SELECT c.category_id, c.name, COUNT(p.product_id) AS products, CAST(SUM(p.price * p.stock_quantity) AS DECIMAL(31,2)) AS stock_value
FROM product_categories c LEFT JOIN products p ON c.category_id = p.category_id GROUP BY c.category_id, c.name
"""


def load_checkout_batches(spark, root):
    """Append accepted batches of new orders and their lines to copies of the stored tables."""
    store = _working_copy(spark, root, ["shop_orders", "order_details"], "checkout_load")
    return checkout.load_checkout_batches(*[_read(spark, root, t) for t in ("checkout_orders", "checkout_lines", "shop_users", "products")], store)


def load_sound_rows(spark, root):
    """Load the sound rows of the five tables into an empty store; return the refused rows and why."""
    return sound.load_sound_rows(spark, {t: _read(spark, root, t) for t in SHOP_TABLES}, CatalogStore.create(spark, "sound_rows"))


def checkout_join_stream(spark, root):
    """Stream orders and their lines and put them together; return all pairs."""
    base = run_location(spark, "checkout_join")
    orders, lines = (streams.read_feed(spark, _dedup_to_folder(spark, root, feed, f"{base}/{feed}")) for feed in ("checkout_orders", "checkout_lines"))
    streams.await_query(streams.write_rows(streams.join_checkout(orders, lines), f"{base}/pairs", f"{base}/join_checkpoint"))
    return spark.read.parquet(f"{base}/pairs")


def live_stock_stream(spark, root):
    """Stream order lines against the stock; return what is left and when it ran out."""
    rows = _dedup_to_folder(spark, root, "detail_feed", run_location(spark, "live_stock"))
    return stock.live_stock(stock.sold_units(spark.read.parquet(rows)), _read(spark, root, "products"))


# The time of the forecast; the ninety days after it are known.
FORECAST_AS_OF = dt.datetime(2024, 10, 3)


def customer_return_forecast(spark, root):
    """Chance of each customer to order again within ninety days, and whether they did."""
    return retention.customer_return_forecast(_read(spark, root, "shop_orders"), _read(spark, root, "shop_users"), FORECAST_AS_OF)

"""The mart and its reports on a small invented shop, against answers worked out by hand."""


from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from martworks.plans import reports
from martworks.plans.sales import MART_COLUMNS, sales_analysis

T0 = dt.datetime(2024, 3, 5, 9, 30, 0)


@pytest.fixture(scope="module")
def shop(spark):
    # A made-up garden shop that also sells books.
    users = spark.createDataFrame([
        (7, "Ada", "Birch", "ada@example.test", "0700000007", T0, "Gold"),
        (8, "Noor", "Hill", "noor@example.test", None, T0, None),
        (9, "Sam", "Reed", "sam@example.test", "0700000009", T0, "Bronze"),
    ], "user_id bigint, first_name string, last_name string, email string, phone string, "
       "registration_date timestamp_ntz, loyalty_status string")
    categories = spark.createDataFrame([(10, "Garden", None), (11, "Seeds", 10), (12, "Tools", 10), (20, "Books", None)],
                                       "category_id int, name string, parent_category_id int")
    products = spark.createDataFrame([
        (101, "Tomato seeds", None, 11, D("3.20"), 400, T0), (102, "Spade", None, 12, D("24.50"), 9, T0),
        (103, "Rake", None, 12, D("18.00"), 6, T0), (201, "Field guide", None, 20, D("15.75"), 31, T0),
    ], "product_id bigint, name string, description string, category_id int, price decimal(10,2), "
       "stock_quantity int, creation_date timestamp_ntz")
    orders = spark.createDataFrame([
        (501, 7, T0, D("70.10"), "Completed", None), (502, 8, T0, D("18.00"), "Pending", None),
        (503, 7, T0, D("15.75"), "Canceled", None), (504, 9, T0, D("41.00"), "Completed", T0),
    ], "order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string, "
       "delivery_date timestamp_ntz")
    details = spark.createDataFrame([
        (1, 501, 101, 4, D("3.20"), D("12.80")), (2, 501, 102, 2, D("24.50"), D("49.00")),
        (3, 502, 103, 1, D("17.50"), D("17.50")), (4, 503, 201, 1, D("15.75"), D("15.75")),
        (5, 504, 201, 2, D("15.00"), D("30.00")), (6, 504, 101, 1, D("3.20"), D("3.20")),
    ], "order_detail_id bigint, order_id bigint, product_id bigint, quantity int, price_per_unit decimal(10,2), "
       "total_price decimal(10,2)")
    return users, orders, details, products, categories


@pytest.fixture(scope="module")
def mart(shop):
    return sales_analysis(*shop).cache()


def test_mart_rows_and_total(mart):
    assert mart.columns == list(MART_COLUMNS)
    assert mart.count() == 6
    assert mart.agg({"total_price_per_product": "sum"}).first()[0] == D("128.25")
    assert dict(mart.dtypes)["total_price_per_product"] == "decimal(21,2)"


def test_revenue_by_category(mart):
    got = [(r.category_name, r.total_revenue) for r in reports.revenue_by_category(mart).collect()]
    assert got == [("Tools", D("66.50")), ("Books", D("45.75")), ("Seeds", D("16.00"))]


def test_top_customers_line_and_order_grain(mart):
    line = [(r.user_id, r.total_spent) for r in reports.top_customers(mart).collect()]
    assert line == [(7, D("155.95")), (9, D("82.00")), (8, D("18.00"))]
    order = [(r.user_id, r.total_spent) for r in reports.top_customers(mart, grain="order").collect()]
    assert order == [(7, D("85.85")), (9, D("41.00")), (8, D("18.00"))]


def test_top_products(mart):
    got = [(r.product_id, r.total_sold) for r in reports.top_products(mart).collect()]
    assert got == [(101, 5), (201, 3), (102, 2), (103, 1)]


def test_order_status_share(mart):
    lines = {r.order_status: (r.order_count, r.percentage) for r in reports.order_status_share(mart).collect()}
    assert lines == {"Completed": (4, 66.66667), "Pending": (1, 16.66667), "Canceled": (1, 16.66667)}
    per_order = {r.order_status: (r.order_count, r.percentage)
                 for r in reports.order_status_share(mart, grain="order").collect()}
    assert per_order == {"Completed": (2, 50.0), "Pending": (1, 25.0), "Canceled": (1, 25.0)}


def test_revenue_by_customer(mart):
    got = [(r.user_id, r.total_revenue) for r in reports.revenue_by_customer(mart).collect()]
    assert got == [(7, D("77.55")), (9, D("33.20")), (8, D("17.50"))]


def test_dropped_and_kept_lines(spark, shop):
    users, orders, details, products, categories = shop
    # An order without a user, a product without a category, and an identical repeated line.
    extra_orders = orders.unionByName(spark.createDataFrame([(505, None, T0, D("10.00"), None, None)], orders.schema))
    extra_products = products.unionByName(spark.createDataFrame([(301, "Loose bulb", None, None, D("5.00"), 1, T0)], products.schema))
    extra_details = details.unionByName(spark.createDataFrame(
        [(7, 505, 101, 1, D("10.00"), D("10.00")), (8, 501, 301, 1, D("5.00"), D("5.00")),
         (1, 501, 101, 4, D("3.20"), D("12.80"))], details.schema))
    mart = sales_analysis(users, extra_orders, extra_details, extra_products, categories)
    assert mart.count() == 7
    assert mart.filter("order_id = 501 AND product_id = 101").count() == 2


def test_full_name_is_null_when_a_part_is(spark, shop):
    from pyspark.sql import functions as F

    users, orders, details, products, categories = shop
    # User 7 loses the last name; user 8 has an empty one, which is not NULL.
    users = users.withColumn(
        "last_name",
        F.when(F.col("user_id") == 7, F.lit(None).cast("string"))
        .when(F.col("user_id") == 8, F.lit(""))
        .otherwise(F.col("last_name")))
    mart = sales_analysis(users, orders, details, products, categories)
    names = {r.user_id: r.full_name for r in mart.select("user_id", "full_name").distinct().collect()}
    assert names[7] is None
    assert names[8] == "Noor "
    assert names[9] == "Sam Reed"


def test_empty_mart_gives_no_report_rows(spark, mart):
    empty = mart.limit(0)
    assert reports.revenue_by_category(empty).count() == 0
    assert reports.order_status_share(empty).count() == 0
    assert reports.top_customers(empty).count() == 0

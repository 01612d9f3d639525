"""Plan shape: no cartesian products, no row-at-a-time Python, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from martworks import jobs
from martworks.operators.checks import has_parent
from martworks.plans.loads import missing_rows
from martworks.plans.marts import sales_of_lines
from martworks.schema import SHOP_TABLES
from martworks.sources.stores import FolderStore

CHECKED = [jobs.mart, jobs.revenue_by_category, jobs.top_customers, jobs.top_products, jobs.order_status_share,
           jobs.customer_rfm, jobs.cohort_retention, jobs.frequent_product_pairs, jobs.check_foreign_key,
           jobs.load_violation_report, jobs.top_products_per_category, jobs.order_total_reconciliation]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CHECKED, ids=[j.__name__ for j in CHECKED])
def test_no_cartesian_or_python_rows(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_mart_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.revenue_by_category(spark, f"{data_root}/sf0.001"))
    users_scan = next(line for line in plan.split("\n") if "shop_users.parquet" in line)
    assert "registration_date" not in users_scan and "email" not in users_scan
    lines_scan = next(line for line in plan.split("\n") if "order_details.parquet" in line)
    assert "total_price" not in lines_scan and "isnotnull(order_id" in lines_scan
    assert "PartialAgg" in plan or "partial_sum" in plan


def test_top_k_is_take_ordered(spark, data_root):
    assert "TakeOrderedAndProject" in _plan(jobs.top_products(spark, f"{data_root}/sf0.001"))


def _shuffles(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


@pytest.fixture
def unbroadcast(spark):
    """Joins as between large tables, with plans fixed before they run."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_meet_products_before_names_and_addresses(spark, data_root, unbroadcast):
    plan = _plan(jobs.mart(spark, f"{data_root}/sf0.001"))
    by_order, by_product = (next(n for n, line in enumerate(plan.split("\n")) if "SortMergeJoin" in line and key in line) for key in ("order_id", "product_id"))
    assert by_order < by_product


def test_reports_by_order_need_no_shuffle_of_their_own(spark, data_root, unbroadcast):
    root = f"{data_root}/sf0.001"
    joins = _shuffles(jobs.mart(spark, root))
    assert _shuffles(jobs.top_customers_by_order(spark, root)) == joins + 1


def test_cube_does_not_repeat_buyers_for_every_combination(spark, data_root):
    plan = _plan(jobs.sales_cube(spark, f"{data_root}/sf0.001"))
    expanded = [line for line in plan.split("\n") if "Expand " in line]
    assert expanded and not any("user_id" in line for line in expanded)


def test_segments_read_the_mart_once(spark, data_root):
    assert "order_details" not in _plan(jobs.customer_segments(spark, f"{data_root}/sf0.001"))


def test_refresh_reads_and_shuffles_orders_once(spark, data_root, unbroadcast):
    tables = {name: FolderStore(f"{data_root}/sf0.001").read(spark, name) for name in SHOP_TABLES}
    plan = _plan(sales_of_lines(tables["order_details"].filter("order_detail_id > 100"), tables))
    assert sum("FileScan" in line and "shop_orders.parquet" in line for line in plan.split("\n")) == 1


def test_stored_keys_are_not_shuffled_to_find_their_range(spark, unbroadcast):
    orders = spark.range(10).withColumnRenamed("id", "order_id")
    plan = _plan(missing_rows(orders, orders.filter("order_id < 5"), "order_id"))
    by_range = [line for line in plan.split("\n") if "LeftSemi" in line]
    assert len(by_range) == 2 and all("BroadcastHashJoin" in line for line in by_range)


def test_many_rows_are_computed_once_to_find_their_parents(spark, unbroadcast):
    lines, orders = spark.range(20).selectExpr("id % 7 AS order_id"), spark.range(5).withColumnRenamed("id", "order_id")
    found = has_parent(lines, "order_id", orders, "order_id", "lost", few=False)
    assert _plan(found).count("Range (") == 2
    assert sorted(r.order_id for r in found.filter("lost").collect()) == [5, 5, 5, 6, 6]

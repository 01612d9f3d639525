"""Operators on small invented inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martworks.functions.convert import parse_int, parse_money, parse_timestamp
from martworks.operators.checks import key_violations, null_violations, orphans, shared_values
from martworks.operators.derive import apply_defaults, generated_total
from martworks.operators.hierarchy import walk_to_root
from martworks.operators.keys import assign_keys
from martworks.operators.ranking import percent_of_total, top_k
from martworks.plans import reports
from martworks.plans.categories import category_hierarchy_check, category_paths
from martworks.schema import PRODUCTS


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(s,) for s in ["2024-01-05 10:11:12", "2024-01-05", "not-a-date", "", "2024/01/05",
                                               None, "2024-02-30", "2024-1-5", " 2024-01-05"]], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5), None, None, None, None, None,
                   None, None]
    assert dict(df.select(parse_timestamp("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_parse_money_and_int(spark):
    texts = [" 12.50 ", "99999999.99", "100000000.00", "1,5", None, "1e3", "7", "-3.1", "abc"]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    money = [r[0] for r in df.select(parse_money("s")).collect()]
    assert money == [D("12.50"), D("99999999.99"), None, None, None, None, D("7.00"), D("-3.10"), None]
    ints = spark.createDataFrame([(s,) for s in ["0", "two", "99999999999", None, " 5 ", "2.0"]], "s string")
    assert [r[0] for r in ints.select(parse_int("s")).collect()] == [0, None, None, None, 5, None]


def test_generated_total_overflows_stored_type(spark):
    df = spark.createDataFrame([(2, D("99999999.99")), (3, D("1.10"))], "q int, p decimal(10,2)")
    total, overflow = generated_total("q", "p")
    got = df.select(total.alias("t"), overflow.alias("o"), (F.col("q") * F.col("p")).alias("m")).collect()
    assert (got[0].t, got[0].o, got[0].m) == (None, True, D("199999999.98"))
    assert (got[1].t, got[1].o) == (D("3.30"), False)


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, "A", D("1.00"), None)], "product_id bigint, name string, price decimal(10,2), "
                                                             "stock_quantity int")
    filled = apply_defaults(df, PRODUCTS, dt.datetime(2025, 1, 1))
    row = filled.first()
    assert row.stock_quantity is None
    assert row.creation_date == dt.datetime(2025, 1, 1)
    omitted = apply_defaults(df.drop("stock_quantity"), PRODUCTS, dt.datetime(2025, 1, 1)).first()
    assert omitted.stock_quantity == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 30)), min_size=0, max_size=60),
       st.integers(1, 5), st.integers(1, 100))
def test_keys_are_dense_ordered_and_independent_of_partitioning(spark, pairs, parts, start):
    df = spark.createDataFrame(pairs, "batch_id int, row_no int").repartition(parts)
    keyed = assign_keys(df, "k", ["batch_id", "row_no"], start=start, num_ranges=parts + 1).collect()
    keys = sorted(r.k for r in keyed)
    assert keys == list(range(start, start + len(pairs)))
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [(r.batch_id, r.row_no) for r in by_key] == sorted(pairs)


def test_checks_find_exactly_the_faults(spark):
    # Made-up users with a repeated key, a NULL key, shared emails and phones.
    users = spark.createDataFrame([
        (1, "a@x.test", None), (2, "a@x.test", None), (3, "A@x.test", "555"), (4, None, "555"), (None, "n@x.test", None),
        (5, "e@x.test", None), (5, "f@x.test", None),
    ], "user_id bigint, email string, phone string")
    keys = {(r.user_id, r.copies) for r in key_violations(users, "user_id").collect()}
    assert keys == {(None, 1), (5, 2)}
    shared = {(r.column_name, r.value, r.users, tuple(r.ids)) for r in shared_values(users, ["email", "phone"], "user_id").collect()}
    assert shared == {("email", "a@x.test", 2, (1, 2)), ("phone", "555", 2, (3, 4))}
    nulls = {(r.user_id, r.column_name) for r in null_violations(users, ["email"], ["user_id"]).collect()}
    assert nulls == {(4, "email")}
    orders = spark.createDataFrame([(10, 1), (11, None), (12, -1), (13, 99)], "order_id bigint, user_id bigint")
    assert {r.order_id for r in orphans(orders, "user_id", users, "user_id").collect()} == {12, 13}


def test_hierarchy_walk(spark):
    cats = spark.createDataFrame([
        (1, "Root", None), (2, "Kid", 1), (3, "Grandkid", 2), (4, "Lost", 9999), (5, "Below lost", 4),
        (6, "Loop a", 7), (7, "Loop b", 6), (8, "Into loop", 6), (9, "Self", 9),
    ], "category_id int, name string, parent_category_id int")
    paths = {r.category_id: (r.root_id, r.depth, r.path, r.broken) for r in category_paths(cats).collect()}
    assert paths[1] == (1, 0, "Root", False)
    assert paths[3] == (1, 2, "Root > Kid > Grandkid", False)
    assert paths[5] == (None, None, None, True)
    problems = {r.category_id: (r.problem, r.missing_id) for r in category_hierarchy_check(cats).collect()}
    assert problems == {4: ("missing_parent", 9999), 5: ("missing_parent", 9999), 6: ("cycle", None),
                        7: ("cycle", None), 8: ("cycle", None), 9: ("cycle", None)}
    visited = {r.node_id: sorted(r.visited) for r in walk_to_root(cats, "category_id", "parent_category_id", "name").collect()}
    assert visited[5] == [4, 5]


def test_top_k_ties_go_to_lowest_id(spark):
    df = spark.createDataFrame([(3, 10), (1, 10), (2, 5), (4, 10)], "id int, v int")
    assert [r.id for r in top_k(df, "v", 2, ["id"]).collect()] == [1, 3]


def test_percent_of_total_rounds_to_five_places(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    got = {r.k: r.percentage for r in percent_of_total(df, "n").collect()}
    assert got == {"a": 33.33333, "b": 66.66667}


def test_collated_revenue_merges_case_and_accents(spark):
    mart = spark.createDataFrame([
        ("Cafe", D("1.00")), ("Café", D("2.00")), ("accessories", D("3.00")), ("Accessories", D("4.00")),
        (" Cafe", D("5.00")),
    ], "category_name string, total_price_per_product decimal(21,2)")
    got = [(r.category_name, r.total_revenue) for r in reports.revenue_by_category_collated(mart).collect()]
    assert got == [("Accessories", D("7.00")), (" Cafe", D("5.00")), ("Cafe", D("3.00"))]


def test_keys_split_a_large_group_of_copies(spark):
    rows = [(1, 1)] * 3000 + [(0, 5), (2, 1)]
    df = spark.createDataFrame(rows, "batch_id int, row_no int").repartition(6)
    keyed = assign_keys(df, "k", ["batch_id", "row_no"], start=10, num_ranges=4)
    per_range = keyed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_range) < 3000
    got = sorted((r.k, r.batch_id) for r in keyed.collect())
    assert [k for k, _ in got] == list(range(10, 10 + len(rows)))
    assert got[0][1] == 0 and got[-1][1] == 2

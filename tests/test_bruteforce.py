"""Queries without an SQL statement, against plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import sequential_loads as seq
from pyspark.sql import functions as F

from martworks import jobs
from martworks.plans import feeds, reports, stock
from martworks.plans import orders as order_plans


def _pd(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def _mart_pd(folder):
    u, o, d = _pd(folder, "shop_users"), _pd(folder, "shop_orders"), _pd(folder, "order_details")
    p, c = _pd(folder, "products"), _pd(folder, "product_categories")
    m = o.merge(u, on="user_id").merge(d, on="order_id").merge(p, on="product_id", suffixes=("", "_p"))
    return m.merge(c, on="category_id", suffixes=("", "_c"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_equals_lookups_in_plain_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    held = {t: pq.read_table(f"{path}/{t}.parquet").to_pylist()
            for t in ("shop_users", "shop_orders", "order_details", "products", "product_categories")}

    def by(table, key):
        found = collections.defaultdict(list)
        for row in held[table]:
            if row[key] is not None:
                found[row[key]].append(row)
        return found

    users, orders = by("shop_users", "user_id"), by("shop_orders", "order_id")
    products, categories = by("products", "product_id"), by("product_categories", "category_id")
    expected = collections.Counter()
    for line in held["order_details"]:
        for order in orders.get(line["order_id"], ()):
            for user in users.get(order["user_id"], ()):
                for product in products.get(line["product_id"], ()):
                    for category in categories.get(product["category_id"], ()):
                        expected[order["order_id"], user["user_id"], user["email"], product["product_id"], product["name"],
                                 category["name"], line["quantity"], line["price_per_unit"], order["status"]] += 1
    got = collections.Counter(
        (r.order_id, r.user_id, r.email, r.product_id, r.product_name, r.category_name, r.quantity, r.price_per_unit, r.order_status)
        for r in jobs.sales_analysis_rows(spark, path).collect())
    assert got == expected


def test_incremental_mart_equals_a_full_rebuild(spark, data_root):
    from martworks.plans import marts
    from martworks.sources.replicate import replicate_table
    from martworks.sources.stores import CatalogStore, FolderStore

    source, store = FolderStore(f"{data_root}/sf0.001"), CatalogStore.create(spark, "grown")
    for name in ("shop_users", "shop_orders", "order_details", "products", "product_categories"):
        replicate_table(spark, source, name, store)
    marts.build_incremental_mart(spark, store)
    top = store.read(spark, "shop_orders").agg({"order_id": "max"}).first()[0]
    orders = store.read(spark, "shop_orders").where("order_id <= 20").withColumn("order_id", F.col("order_id") + top)
    lines = store.read(spark, "order_details").where("order_id <= 20").select(
        (F.col("order_detail_id") + 10**6).alias("order_detail_id"), (F.col("order_id") + top).alias("order_id"),
        "product_id", "quantity", "price_per_unit", "total_price")
    store.write(orders.checkpoint(), "shop_orders", mode="append")
    store.write(lines.checkpoint(), "order_details", mode="append")
    grown, whole = marts.refresh_incremental_mart(spark, store), marts.mart_from_store(spark, store)
    assert lines.count() > 0
    assert grown.exceptAll(whole).count() == whole.exceptAll(grown).count() == 0


def test_zero_list_price_has_no_deviation(spark):
    details = spark.createDataFrame([(1, 5, 2.0), (2, 6, 3.0)], "order_detail_id bigint, product_id bigint, price_per_unit double")
    listed = spark.createDataFrame([(5, 0.0), (6, 2.0)], "product_id bigint, price double")
    got = {r.order_detail_id: r.deviation_pct for r in order_plans.price_deviation(details, listed).collect()}
    assert got == {1: None, 2: 50.0}


def test_money_is_rounded_as_on_insert(spark):
    from martworks.functions.convert import parse_money

    texts = ["12.345", ".5", " 7. ", "-0.004", ".", "1,50", "99999999.994", "99999999.995"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_money("t").alias("v")).collect()
    assert [None if r.v is None else str(r.v) for r in rows] == ["12.35", "0.50", "7.00", "0.00", None, None, "99999999.99", None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    m = _mart_pd(path)
    baskets = [set(g) for _, g in m.groupby("order_id")["product_id"]]
    n = len(baskets)
    items, pairs = collections.Counter(), collections.Counter()
    for b in baskets:
        items.update(b)
        pairs.update(itertools.combinations(sorted(b), 2))
    expected = {}
    for (a, b), k in pairs.items():
        if k * 1000 >= n:
            s = k / n
            expected[(a, b)] = (k, round(s, 9), round(k / items[a], 9), round(s / ((items[a] / n) * (items[b] / n)), 9))
    got = {(r.product_a, r.product_b): (r.both_orders, round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
           for r in jobs.frequent_product_pairs(spark, path).collect()}
    assert got == expected


def _walk(cats):
    parent = dict(zip(cats.category_id, cats.parent_category_id))
    name = dict(zip(cats.category_id, cats.name))
    out = {}
    for cid in parent:
        chain, cur, problem, missing = [cid], cid, None, None
        while True:
            p = parent[cur]
            if p is None or (isinstance(p, float) and math.isnan(p)):
                break
            p = int(p)
            if p not in parent:
                problem, missing = "missing_parent", p
                break
            if p in chain:
                problem = "cycle"
                break
            chain.append(p)
            cur = p
        out[cid] = (chain, problem, missing, [name[c] for c in reversed(chain)])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_tree(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    cats = _pd(path, "product_categories").astype(object)
    walked = _walk(cats)
    paths = {r.category_id: (r.root_id, r.depth, r.path, r.broken) for r in jobs.category_paths(spark, path).collect()}
    assert paths == {c: ((ch[-1], len(ch) - 1, " > ".join(names), False) if prob is None else (None, None, None, True))
                     for c, (ch, prob, _, names) in walked.items()}
    checks = {r.category_id: (r.problem, r.missing_id) for r in jobs.category_hierarchy_check(spark, path).collect()}
    assert checks == {c: (prob, miss) for c, (_, prob, miss, _) in walked.items() if prob is not None}
    m = _mart_pd(path)
    own = collections.defaultdict(lambda: 0)
    for r in m.itertuples():
        own[int(r.category_id)] += r.quantity * r.price_per_unit
    subtree = collections.defaultdict(lambda: 0)
    for c, (chain, _, _, _) in walked.items():
        for a in chain:
            subtree[a] += own[c]
    got = {r.category_id: (r.own_revenue, r.subtree_revenue) for r in jobs.category_rollup_revenue(spark, path).collect()}
    assert got == {c: (own[c], subtree[c]) for c in walked}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_conversions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    feed = _pd(path, "order_feed")
    expected = []
    for r in feed.itertuples():
        od, od_bad = seq.parse_ts(r.order_date)
        ta, ta_bad = seq.parse_money(r.total_amount)
        dd, dd_bad = seq.parse_ts(r.delivery_date)
        st_bad = isinstance(r.status, str) and len(r.status) > 20
        bad = tuple(c for c, b in (("order_date", od_bad), ("total_amount", ta_bad), ("status", st_bad),
                                   ("delivery_date", dd_bad)) if b)
        expected.append((r.batch_id, r.row_no, od, ta, dd, bad))
    got = [(r.batch_id, r.row_no, r.order_date, r.total_amount, r.delivery_date, tuple(r.bad_columns))
           for r in jobs.conform_order_feed(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    details = _pd(path, "detail_feed")
    exp_gen = []
    for r in details.itertuples():
        q, _ = seq.parse_int(r.quantity)
        p, _ = seq.parse_money(r.price_per_unit)
        if q is None or p is None:
            continue
        total = q * p
        over = abs(total) > seq.MONEY_MAX
        exp_gen.append((r.batch_id, r.row_no, q, p, None if over else total, over, isinstance(r.total_price, str)))
    got_gen = [tuple(r) for r in jobs.generated_columns(spark, path).collect()]
    assert sorted(got_gen, key=repr) == sorted(exp_gen, key=repr)


def test_surrogate_keys_and_defaults(spark, data_root):
    path = f"{data_root}/odd"
    feed = _pd(path, "user_feed").sort_values(["batch_id", "row_no"], kind="stable")
    start = int(_pd(path, "shop_users").user_id.max()) + 1
    got = sorted((r.user_id, r.batch_id, r.row_no) for r in jobs.surrogate_keys(spark, path).collect())
    assert [g[0] for g in got] == list(range(start, start + len(feed)))
    assert [g[1:] for g in got] == list(zip(feed.batch_id, feed.row_no))
    filled = jobs.column_defaults(spark, path).collect()
    assert len(filled) == len(feed) and {r.registration_date for r in filled} == {dt.datetime(2025, 1, 1)}
    assert sum(r.phone is None for r in filled) == feed.phone.isna().sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_customers(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    users = _pd(path, "shop_users")
    groups = collections.defaultdict(list)
    for r in users.itertuples():
        if isinstance(r.email, str):
            groups[r.email.strip().lower()].append(r.user_id)
    expected = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) > 1}
    got = {r.normalized_email: (r.users, list(r.user_ids)) for r in jobs.duplicate_customers(spark, path).collect()}
    assert got == expected


def _exact_quantile(values, q):
    values = sorted(values)
    k = math.ceil(q * len(values))
    return values[max(k, 1) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_stated_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    orders = _pd(path, "shop_orders")
    groups = collections.defaultdict(list)
    for r in orders.itertuples():
        groups[r.status if isinstance(r.status, str) else None].append(float(r.total_amount))
    for r in jobs.order_value_quantiles(spark, path).collect():
        vals = groups[r.status]
        assert r.rows == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = _exact_quantile(vals, q)
            assert abs(est - exact) <= 0.01 * abs(exact)
    m = _mart_pd(path)
    buyers = m.groupby("name_c")["user_id"].nunique().to_dict()
    got = {r.category_name: r.buyers_estimate for r in jobs.approx_buyers_per_category(spark, path).collect()}
    assert set(got) == set(buyers)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in buyers.items())
    lines = _pd(path, "order_details")
    counts = lines.product_id.value_counts()
    hitters = {int(r.product_id): r.lines_estimate for r in jobs.heavy_hitter_products(spark, path).collect()}
    assert set(counts[counts >= 0.01 * len(lines)].index) <= set(hitters)
    assert all(counts[p] >= 0.009 * len(lines) and abs(e - counts[p]) <= 0.05 * counts[p] for p, e in hitters.items())


def test_sample_is_stratified_and_seeded(spark, data_root):
    path = f"{data_root}/sf0.01"
    from martworks.sources.stores import FolderStore

    orders = FolderStore(path).read(spark, "shop_orders")
    sizes = {r.status: r["count"] for r in orders.groupBy("status").count().collect()}
    sample = order_plans.sample_orders_by_status(orders, seed=1).collect()
    drawn = collections.Counter(r.status for r in sample)
    assert len({r.order_id for r in sample}) == len(sample)
    for status, n in sizes.items():
        assert drawn[status] >= 1
        assert abs(drawn[status] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    same = {r.order_id for r in order_plans.sample_orders_by_status(orders, seed=1).collect()}
    other = {r.order_id for r in order_plans.sample_orders_by_status(orders, seed=2).collect()}
    assert same == {r.order_id for r in sample} and other != same


def test_collated_groups_follow_unicode_folding(spark, data_root):
    path = f"{data_root}/sf0.01"
    m = _mart_pd(path)

    def fold(s):
        return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch)).casefold()

    groups = collections.defaultdict(lambda: [None, 0])
    for r in m.itertuples():
        g = groups[fold(r.name_c)]
        g[0] = r.name_c if g[0] is None or r.name_c < g[0] else g[0]
        g[1] += r.quantity * r.price_per_unit
    got = {r.category_name: r.total_revenue for r in jobs.revenue_by_category_collated(spark, path).collect()}
    assert got == {name: total for name, total in groups.values()}


def test_arrival_lags_per_day_equal_exact_quantiles(spark):
    # made-up arrivals: 40 lags on one day, one on the next, a repeated row and an order date that does not convert
    day = dt.datetime(2024, 5, 1, 12)
    lags = [7 * n * n % 997 for n in range(40)]
    data = [(1, n, day, str(day - dt.timedelta(seconds=x))) for n, x in enumerate(lags)]
    data += [data[0], (2, 0, day + dt.timedelta(days=1), str(day)), (2, 1, day, "soon"), (2, 2, day, None)]
    feed = spark.createDataFrame(data, "batch_id bigint, row_no int, received_at timestamp_ntz, order_date string")
    got = {r.day: (r.rows, r.lag_p50_s, r.lag_p95_s) for r in feeds.feed_lag_quantiles(feed).collect()}
    assert got == {
        day.date(): (40, _exact_quantile(lags, 0.5), _exact_quantile(lags, 0.95)),
        day.date() + dt.timedelta(days=1): (1, 86400, 86400),
    }


MART_ROWS = "category_name string, product_id long, order_date timestamp_ntz, quantity int, total_price_per_product decimal(21,2), order_status string"


def test_revenue_changes_add_up(spark):
    def row(product, month, units, revenue):
        return "tea", product, dt.datetime(2024, month, 5), units, Decimal(revenue), "Completed"

    # product 1 sells more at a higher price, 2 ends, 3 is new; nothing is sold in March
    mart = spark.createDataFrame([row(1, 1, 2, 20), row(2, 1, 1, 7), row(1, 2, 3, 36), row(3, 2, 1, 5), row(1, 4, 1, 10)], MART_ROWS)
    found = {r.month.month: tuple(map(float, r[2:])) for r in reports.revenue_changes(mart).collect()}
    assert found == {1: (27, 27, 0, 0, 27, 0), 2: (41, 14, 10, 6, 5, -7), 4: (10, 10, 0, 0, 10, 0)}


def test_reorder_plan_counts_whole_days(spark):
    def row(when, units, status="Completed"):
        return "tea", 1, when, units, Decimal(0), status

    last = dt.datetime(2024, 12, 31)
    mart = spark.createDataFrame([
        row(last, 1), row(last.replace(hour=23, minute=59, second=59, microsecond=500_000), 2), row(last - dt.timedelta(microseconds=1), 5),
        row(last, 90, "Canceled"), row(last + dt.timedelta(days=1), 90)], MART_ROWS)
    products = spark.createDataFrame([(1, None), (2, 4)], "product_id long, stock_quantity int")
    [plan] = stock.reorder_plan(mart, products, dt.datetime(2025, 1, 1), days=2, lead_days=4, cover_days=3, safety=1.0).collect()
    # three units on one day and five on the other: a mean of 4 and a deviation of 1
    assert tuple(plan) == (1, 0, 4.0, 1.0, 18, 30)

"""Merged accounts, masked copies, customer versions and return forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from martworks import jobs
from martworks.plans import accounts, history, retention
from martworks.schema import SHOP_TABLES
from martworks.sources.replicate import multiset_audit
from martworks.sources.stores import CatalogStore, FolderStore


def lowest_linked(users):
    """Lowest user id of each customer, by plain repeated merging."""
    stays = {u.user_id: u.user_id for u in users}
    holders: dict[tuple, list[int]] = {}
    for u in users:
        for value in (("email", (u.email or "").strip().lower()), ("phone", u.phone or "")):
            if value[1].strip():
                holders.setdefault(value, []).append(u.user_id)
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            low = min(stays[i] for i in ids)
            for i in ids:
                changed |= stays[i] != low
                stays[i] = low
    return stays


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_of_one_customer_merge(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    store = jobs._working_copy(spark, path, ["shop_users", "shop_orders"], "merge")
    users, orders = store.read(spark, "shop_users").collect(), store.read(spark, "shop_orders").collect()
    stays, want = lowest_linked(users), {}
    for low in stays.values():
        count, *rest = want.get(low, (0, 0, None))
        want[low] = (count + 1, *rest)
    for o in orders:
        if o.user_id in stays:
            count, n, billed = want[stays[o.user_id]]
            want[stays[o.user_id]] = (count, n + 1, (billed or 0) + o.total_amount)
    got = {r.user_id: (r.accounts, r.orders, r.billed) for r in accounts.merge_accounts(spark, store).collect()}
    assert got == want and len(got) < len(users)
    assert {r.order_id: r.user_id for r in store.read(spark, "shop_orders").collect()} == {o.order_id: stays.get(o.user_id, o.user_id) for o in orders}
    assert {r.user_id for r in store.read(spark, "shop_users").collect()} == set(got)
    assert {r.merged_id: r.user_id for r in store.read(spark, accounts.MERGED_TABLE).collect()} == {i: s for i, s in stays.items() if i != s}


def test_long_chains_and_blank_contacts(spark):
    # made-up contacts: each account shares its phone with the one before and its email with the next
    chain = [(n, f"m{n // 2}@x.org", f"{(n + 1) // 2:04d}") for n in range(60)]
    blank = [(100, " ", None), (101, " ", " "), (102, None, " ")]
    users = spark.createDataFrame(chain + blank, "user_id bigint, email string, phone string")
    got = {r.user_id: r.stays for r in accounts.customer_accounts(users).collect()}
    assert got == {**{n: 0 for n in range(60)}, 100: 100, 101: 101, 102: 102}


def test_masked_copy_hides_people_and_keeps_joins(spark, data_root):
    path = f"{data_root}/sf0.001"
    source, target, again = FolderStore(path), *(CatalogStore.create(spark, "masked") for _ in range(2))
    masked = {r.user_id: r for r in accounts.masked_copy(spark, source, target, "one secret").collect()}
    plain = {r.user_id: r for r in source.read(spark, "shop_users").collect()}
    assert masked.keys() == plain.keys()
    for column, limit in {"first_name": 50, "last_name": 50, "email": 100, "phone": 15}.items():
        pairs = {(plain[i][column], masked[i][column]) for i in plain if plain[i][column] is not None}
        values, masks = zip(*pairs, strict=True)
        assert len(set(values)) == len(set(masks)) == len(pairs) and not set(values) & set(masks)
        assert all(len(m) <= limit for m in masks) and all(masked[i][column] is None for i in plain if plain[i][column] is None)
    for table in set(SHOP_TABLES) - {"shop_users"}:
        assert multiset_audit(source.read(spark, table), target.read(spark, table), table).first().matches
    mart = jobs.mart(spark, path)
    assert target.read(spark, "sales_analysis").count() == mart.count()
    assert target.read(spark, "sales_analysis").select("email").distinct().count() == mart.select("email").distinct().count()
    few = source.read(spark, "shop_users").limit(5)
    assert {tuple(r) for r in few.select(accounts.mask("email", "one secret")).collect()} <= {(m.email,) for m in masked.values()}
    other = accounts.masked_copy(spark, source, again, "another secret").select("email").collect()
    assert not {m.email for m in masked.values()} & {r.email for r in other}
    with pytest.raises(ValueError):
        accounts.masked_copy(spark, target, target, "one secret")


def test_versions_follow_each_copy(spark):
    store, day = CatalogStore.create(spark, "versions"), [dt.datetime(2024, 1, d) for d in range(1, 6)]

    def record(at, *rows):
        return history.record_copy(spark.createDataFrame(rows, "user_id bigint, email string"), at, store)

    record(day[0], (1, "a"), (2, None), (3, "c"))
    record(day[1], (1, "A"), (2, None))
    got = record(day[2], (1, "A"), (2, None), (3, "c"), (4, "d"))
    want = [(1, "a", day[0], day[1]), (1, "A", day[1], None), (2, None, day[0], None), (3, "c", day[0], day[1]), (3, "c", day[2], None), (4, "d", day[2], None)]
    assert rows_of(got) == sorted(want, key=repr)
    assert rows_of(record(day[2], (1, "A"), (2, None), (3, "c"), (4, "d"))) == sorted(want, key=repr)
    with pytest.raises(ValueError):
        record(day[0], (1, "a"))
    orders = spark.createDataFrame([(n, u, d, "1.00") for n, (u, d) in enumerate([(1, dt.datetime(2023, 1, 1)), (1, day[1]), (3, day[1]), (3, day[3]), (9, day[1]), (None, day[1]), (1, None)])],
                                   "order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount string")
    people = got.selectExpr("*", "'x' AS first_name", "'y' AS last_name", "'p' AS phone", "'Gold' AS loyalty_status")
    assert {r.order_id: r.version_from for r in history.buyer_at_order_time(orders, people).collect()} == {0: day[0], 1: day[1], 2: None, 3: day[2], 4: None, 5: None, 6: None}


def test_forecast_beats_the_common_share_and_ignores_later_orders(spark, data_root):
    orders, users = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("shop_orders", "shop_users"))
    as_of = jobs.FORECAST_AS_OF
    rows = retention.customer_return_forecast(orders, users, as_of).toPandas()
    share = rows["returned"].mean()
    assert len(rows) >= 2000 and ((rows["probability"] - rows["returned"]) ** 2).mean() < share * (1 - share)
    blind = retention.customer_return_forecast(orders.filter(F.col("order_date") < as_of), users, as_of).toPandas()
    both = rows.merge(blind, on="user_id")
    assert len(both) == len(rows) == len(blind) and (both["probability_x"] - both["probability_y"]).abs().max() < 1e-6 and not blind["returned"].any()
    few = retention.customer_return_forecast(orders.filter("user_id < 5").limit(3), users, dt.datetime(2023, 2, 1))
    assert few.filter("probability IS NULL").count() == 0

"""Checked batch loads equal a plain sequential statement of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import sequential_loads as seq
from martworks import jobs
from martworks.plans import loads
from martworks.sources.stores import CatalogStore

AS_OF = dt.datetime(2025, 1, 1)


def _pd(folder: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def _keys(df, key):
    return sorted((int(r[key]), int(r["batch_id"]), int(r["row_no"])) for r in df.collect())


def _report(df, feed):
    return {int(r["batch_id"]): (int(r["rows"]), bool(r["accepted"]), list(r["rules"]))
            for r in df.filter(df.feed == feed).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_match_sequential_statement(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    users, orders = _pd(path, "shop_users"), _pd(path, "shop_orders")
    exp_u, rep_u = seq.load_users(_pd(path, "user_feed"), users)
    exp_o, rep_o = seq.load_orders(_pd(path, "order_feed"), users, orders)
    exp_d, rep_d = seq.load_details(_pd(path, "detail_feed"), orders, _pd(path, "products"), _pd(path, "order_details"))
    assert _keys(jobs.load_user_batches(spark, path), "user_id") == exp_u
    assert _keys(jobs.load_order_batches(spark, path), "order_id") == exp_o
    assert _keys(jobs.load_detail_batches(spark, path), "order_detail_id") == exp_d
    report = jobs.load_violation_report(spark, path)
    assert _report(report, "user_feed") == rep_u
    assert _report(report, "order_feed") == rep_o
    assert _report(report, "detail_feed") == rep_d


USER_COLS = "batch_id bigint, row_no int, received_at timestamp_ntz, first_name string, last_name string, " \
            "email string, phone string, loyalty_status string"


def _user_feed(spark, rows):
    t = dt.datetime(2025, 1, 2)
    return spark.createDataFrame([(b, n, t, f, l, e, p, s) for b, n, f, l, e, p, s in rows], USER_COLS)


def test_unique_clash_depends_on_earlier_decisions(spark):
    # Made-up users.  Batch 1 is rejected (NULL last name), so batch 2 may reuse
    # its email; batch 3 then clashes with accepted batch 2; batch 4 reuses a
    # phone of rejected batch 3 and is accepted.
    stored = spark.createDataFrame(
        [(10, "Ann", "Stored", "stored@example.test", "0000000001", AS_OF, "Gold")],
        "user_id bigint, first_name string, last_name string, email string, phone string, "
        "registration_date timestamp_ntz, loyalty_status string")
    feed = _user_feed(spark, [
        (1, 1, "Bo", None, "a@example.test", None, None),
        (2, 1, "Cy", "Two", "a@example.test", "0000000002", "Silver"),
        (3, 1, "Di", "Three", "a@example.test", "0000000003", None),
        (4, 1, "Ed", "Four", "e@example.test", "0000000003", "Bronze"),
        (4, 2, "Fa", "Four", "f@example.test", None, None),
        (5, 1, "Gu", "Five", "STORED@example.test", None, None),
        (6, 1, "Ha", "Six", "stored@example.test", None, None),
        (7, 1, "Io", "Seven", "i@example.test", None, "gold"),
    ])
    rows, decisions = loads.user_batches(feed, stored, AS_OF)
    got = {int(r["batch_id"]): (bool(r["accepted"]), list(r["rules"])) for r in decisions.collect()}
    assert got == {
        1: (False, ["not_null"]),
        2: (True, []),
        3: (False, ["unique"]),
        4: (True, []),
        5: (True, []),
        6: (False, ["unique"]),
        7: (False, ["domain"]),
    }
    assert _keys(rows, "user_id") == [(11, 2, 1), (12, 4, 1), (13, 4, 2), (14, 5, 1)]


def test_repeated_row_is_two_inserts(spark):
    # Made-up rows: a repeated row repeats its own email, which the batch may not hold twice.
    stored = spark.createDataFrame([], "user_id bigint, email string, phone string")
    feed = _user_feed(spark, [(1, 1, "Jo", "Rep", "r@example.test", None, None),
                              (1, 1, "Jo", "Rep", "r@example.test", None, None)])
    _, decisions = loads.user_batches(feed, stored, AS_OF)
    assert [(r["accepted"], list(r["rules"])) for r in decisions.collect()] == [(False, ["unique"])]


def test_rerun_appends_nothing_twice(spark, data_root):
    path = f"{data_root}/sf0.001"
    store = CatalogStore.create(spark, "rerun")
    from martworks.sources.replicate import replicate_table
    from martworks.sources.stores import FolderStore
    replicate_table(spark, FolderStore(path), "shop_orders", store)
    before = store.read(spark, "shop_orders").count()
    feed, users = FolderStore(path).read(spark, "order_feed"), FolderStore(path).read(spark, "shop_users")
    first = loads.load_order_batches(feed, users, store).count()
    again = loads.load_order_batches(feed, users, store).count()
    assert first == again
    assert store.read(spark, "shop_orders").count() == before + first


def test_rows_missing_from_a_table_are_found_in_any_key_range(spark, monkeypatch):
    monkeypatch.setattr(loads, "KEY_RANGE", 10)
    logged = spark.range(25, 60).selectExpr("cast(id as int) as order_id", "'new' as status")
    for gone in ([], [25], [31, 38, 59], list(range(25, 60))):
        stored = spark.range(1, 60).where(~F.col("id").isin(gone)).selectExpr("cast(id as int) as order_id")
        assert sorted(r.order_id for r in loads.missing_rows(logged, stored, "order_id").collect()) == gone
    # a repeated stored key does not hide a missing one
    stored = spark.createDataFrame([(n,) for n in [*range(25, 59), 58]], "order_id int")
    assert [r.order_id for r in loads.missing_rows(logged, stored, "order_id").collect()] == [59]

"""Stores, replication, safe replacement, spec files, SQL marts and initial loads."""

from __future__ import annotations

import sys

import pytest
from pyspark.sql import functions as F
from martworks.plans.marts import build_marts, materialize_mart_by_month, run_script
from martworks.schema import SHOP_TABLES
from martworks.sources.materialize import materialize
from martworks.sources.replicate import multiset_audit, replicate_table, replicate_tables
from martworks.sources.specs import discover
from martworks.sources.stores import CatalogStore, FolderStore, JdbcStore, Partitioning, mentions, write_table
from martworks import jobs


def test_failed_build_keeps_previous_table(spark):
    store = CatalogStore.create(spark, "keep")
    materialize(spark.range(3), store, "t")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        materialize(broken, store, "t")
    assert sorted(r.id for r in store.read(spark, "t").collect()) == [0, 1, 2]
    replaced = materialize(spark.range(2).select(F.col("id").cast("string").alias("s")), store, "t")
    assert replaced.columns == ["s"] and replaced.count() == 2


def test_partitioned_replacement_shows_only_new_rows(spark, data_root):
    store = CatalogStore.create(spark, "monthly")
    mart = jobs.mart(spark, f"{data_root}/sf0.001")
    first = materialize_mart_by_month(mart.limit(10), store)
    assert first.count() == 10
    second = materialize_mart_by_month(mart, store)
    assert second.count() == mart.count()
    months = second.select("order_month").distinct().count()
    assert months == mart.select(F.trunc(F.to_date("order_date"), "month")).distinct().count()
    one = second.filter(F.col("order_month") == F.lit("2024-06-01").cast("date"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "InMemoryFileIndex(1 paths)" in plan
    assert one.count() == mart.filter(F.trunc(F.to_date("order_date"), "month") == F.lit("2024-06-01").cast("date")).count()


def test_replication_copies_exactly_and_refuses_self_copy(spark, data_root):
    source = CatalogStore.attach(spark, f"{data_root}/odd", SHOP_TABLES, "src")
    target = CatalogStore.create(spark, "dst")
    for _ in range(2):
        res = replicate_table(spark, source, "shop_orders", target)
        assert res.row_count == source.read(spark, "shop_orders").count()
    audit = multiset_audit(source.read(spark, "shop_orders"), target.read(spark, "shop_orders"), "shop_orders").first()
    assert audit.matches and audit.source_rows == audit.target_rows
    assert target.read(spark, "shop_orders").schema == source.read(spark, "shop_orders").schema
    with pytest.raises(ValueError):
        replicate_table(spark, target, "shop_orders", target, "shop_orders")
    assert target.read(spark, "shop_orders").count() == res.row_count


def test_audit_detects_a_changed_row(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert not multiset_audit(a, b, "t").first().matches
    assert multiset_audit(a, a, "t").first().matches


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_spec_discovery(tmp_path):
    _write(tmp_path / "b.yaml", "task_type: import\ntable: b\nconn_id: s\ntarget_conn_id: t\n")
    _write(tmp_path / "nested" / "deeper" / "a.yml", "task_type: import\ntable: a\nconn_id: s\ntarget_conn_id: t\n")
    _write(tmp_path / "notes.txt", "task_type: nonsense\n")
    specs = discover(str(tmp_path))
    assert [s.table for s in specs] == ["b", "a"]
    _write(tmp_path / "c.yaml", "task_type: export\ntable: c\n")
    with pytest.raises(ValueError):
        discover(str(tmp_path))


def test_unknown_task_type_copies_nothing(spark, data_root, tmp_path):
    _write(tmp_path / "a.yaml", "task_type: import\ntable: shop_users\nconn_id: s\ntarget_conn_id: t\n")
    _write(tmp_path / "z.yaml", "task_type: exports\ntable: x\n")
    target = CatalogStore.create(spark, "none")
    with pytest.raises(ValueError):
        replicate_tables(spark, str(tmp_path), {"s": FolderStore(f"{data_root}/sf0.001"), "t": target})
    assert not target.exists(spark, "shop_users")


def test_sql_script_runs_in_order_and_stops_at_first_error(spark, tmp_path):
    store = CatalogStore.create(spark, "script")
    run_script(spark, store, "CREATE TABLE a USING parquet AS SELECT 'x;y' AS s;\n"
                             "CREATE TABLE b USING parquet AS SELECT s FROM a;")
    assert [r.s for r in store.read(spark, "b").collect()] == ["x;y"]
    with pytest.raises(Exception):
        run_script(spark, store, "CREATE TABLE c USING parquet AS SELECT 1 AS n;\nSELECT * FROM missing_table;\n"
                                 "CREATE TABLE d USING parquet AS SELECT 1 AS n;")
    assert store.exists(spark, "c") and not store.exists(spark, "d")
    _write(tmp_path / "m.yaml", "task_type: insert\ntable: never_made\nsql: m.sql\n")
    _write(tmp_path / "m.sql", "CREATE TABLE other USING parquet AS SELECT 1 AS n;")
    with pytest.raises(RuntimeError):
        build_marts(spark, str(tmp_path), store)


def test_overwrite_refuses_a_frame_that_reads_its_target(spark):
    store = CatalogStore.create(spark, "selfwrite")
    materialize(spark.range(3), store, "t")
    with pytest.raises(ValueError):
        write_table(store.read(spark, "t").filter("id > 0"), store, "t")
    assert store.read(spark, "t").count() == 3


def test_jdbc_options_keep_credentials_out_of_the_url():
    # Made-up connection details; no database is contacted.
    store = JdbcStore.for_connection("postgres", "db.internal.test", 5432, "shop", "reader", "s3cret",
                                     {"sslmode": "require"})
    assert store.url == "jdbc:postgresql://db.internal.test:5432/shop"
    opts = store.read_options("shop_users", Partitioning("user_id", 1, 1000, 8))
    assert opts["password"] == "s3cret" and "s3cret" not in opts["url"]
    assert opts["sslmode"] == "require" and opts["numPartitions"] == "8" and opts["preferTimestampNTZ"] == "true"
    assert store.write_options("t", keep_schema=True)["truncate"] == "true"
    assert "truncate" not in store.write_options("t", keep_schema=False)


def test_incremental_refresh_equals_full_rebuild(spark, data_root):
    from conftest import rows_of
    from martworks.plans import loads
    from martworks.plans.marts import build_incremental_mart, mart_from_store, refresh_incremental_mart

    folder = FolderStore(f"{data_root}/sf0.001")
    store = CatalogStore.create(spark, "incremental_test")
    for t in SHOP_TABLES:
        replicate_table(spark, folder, t, store)
    build_incremental_mart(spark, store)
    loads.load_order_batches(folder.read(spark, "order_feed"), store.read(spark, "shop_users"), store)
    loads.load_detail_batches(folder.read(spark, "detail_feed"), store.read(spark, "shop_orders"),
                              store.read(spark, "products"), store)
    refreshed = refresh_incremental_mart(spark, store)
    expected = rows_of(mart_from_store(spark, store))
    assert rows_of(refreshed) == expected
    assert rows_of(refresh_incremental_mart(spark, store)) == expected


def test_daily_chain_rerun_changes_nothing(spark, data_root):
    from conftest import rows_of
    from martworks.plans.marts import REPORT_TABLES, daily_refresh

    source = CatalogStore.attach(spark, f"{data_root}/odd", SHOP_TABLES, "daily_src")
    replica = CatalogStore.create(spark, "daily_dst")
    conns = {"shop": source, "replica": replica}
    # A first run that stopped after the copies, then two full runs.
    replicate_tables(spark, jobs.IMPORT_SPECS, conns)
    first = rows_of(daily_refresh(spark, jobs.IMPORT_SPECS, conns, replica))
    reports_first = {t: rows_of(replica.read(spark, t)) for t in REPORT_TABLES}
    second = rows_of(daily_refresh(spark, jobs.IMPORT_SPECS, conns, replica))
    assert first == second
    assert {t: rows_of(replica.read(spark, t)) for t in REPORT_TABLES} == reports_first
    for t in SHOP_TABLES:
        assert multiset_audit(source.read(spark, t), replica.read(spark, t), t).first().matches


def test_specs_may_ask_for_parallel_reads(tmp_path):
    _write(tmp_path / "t.yaml", "task_type: import\ntable: orders\nconn_id: s\ntarget_conn_id: t\n"
                                "partition_column: order_id\nnum_partitions: 32\n")
    spec = discover(str(tmp_path))[0]
    assert (spec.partition_column, spec.num_partitions) == ("order_id", 32)
    # Made-up connection details; no database is contacted.
    store = JdbcStore("jdbc:mysql://replica.internal.test:3306/shop", write_partitions=16)
    assert store.write_options("orders", keep_schema=False)["numPartitions"] == "16"


def test_folder_overwrite_refuses_its_own_reader_and_takes_similar_names(spark, tmp_path):
    store = FolderStore(str(tmp_path))
    for name in ("orders", "orders_archive"):
        write_table(spark.range(5), store, name)
    with pytest.raises(ValueError):
        write_table(store.read(spark, "orders").where("id > 2"), store, "orders")
    assert store.read(spark, "orders").count() == 5
    write_table(store.read(spark, "orders_archive").where("id > 2"), store, "orders")
    assert store.read(spark, "orders").count() == 2


def test_catalog_overwrite_takes_a_table_with_a_similar_name(spark):
    store = CatalogStore.create(spark, "similar")
    for name in ("orders", "orders_archive"):
        write_table(spark.range(5), store, name)
    write_table(store.read(spark, "orders_archive").where("id > 2"), store, "orders")
    assert store.read(spark, "orders").count() == 2


def test_jdbc_source_names_a_table_as_a_whole_word():
    assert mentions('"shop"."orders"', "shop.orders")
    assert mentions("(SELECT * FROM orders WHERE id > 1) AS q", "orders")
    assert not mentions("orders_archive", "orders")


@pytest.mark.parametrize("failing", range(1, 7))
def test_swap_restores_every_table_when_a_rename_fails(spark, monkeypatch, failing):
    store = CatalogStore.create(spark, "swap")
    names = ["a", "b", "c"]
    for name in names:
        write_table(spark.range(3), store, name)
    module = sys.modules["martworks.sources.materialize"]
    staged = {name: module.stage(spark.range(9), store, name) for name in names}
    calls, real = [], module.rename

    def rename(*args):
        calls.append(args)
        if len(calls) == failing:
            raise RuntimeError("the catalog is away")
        real(*args)

    monkeypatch.setattr(module, "rename", rename)
    with pytest.raises(RuntimeError):
        module.swap_in(spark, store, staged)
    assert [store.read(spark, name).count() for name in names] == [3, 3, 3]


@pytest.mark.parametrize("newer", ["a", "c"])
@pytest.mark.parametrize("renames", range(6))
def test_swap_cut_short_is_finished(spark, monkeypatch, renames, newer):
    store = CatalogStore.create(spark, "killed")
    names = ["a", "b", "c"]
    module = sys.modules["martworks.sources.materialize"]
    for name in names:
        materialize(spark.range(3), store, name)
    staged = {name: module.stage(spark.range(9), store, name) for name in names}
    real, left = module.rename, [renames]

    def rename(*args):
        if not left[0]:
            raise KeyboardInterrupt  # like a kill, this leaves no chance to take renames back
        left[0] -= 1
        real(*args)

    monkeypatch.setattr(module, "rename", rename)
    with pytest.raises(KeyboardInterrupt):
        module.swap_in(spark, store, staged)
    monkeypatch.setattr(module, "rename", real)
    materialize(spark.range(5), store, newer)
    finished = module.finish_swaps(spark, store)
    assert finished == [name for name in names[renames // 2:] if name != newer]
    assert [store.read(spark, name).count() for name in names] == [5 if name == newer else 9 for name in names]
    assert module.finish_swaps(spark, store) == []


def test_partitioned_table_cut_short_shows_its_rows(spark):
    store = CatalogStore.create(spark, "killed_parts")
    module = sys.modules["martworks.sources.materialize"]
    rows = spark.range(9).selectExpr("id", "id % 3 AS part")
    staging = module.stage(rows, store, "t", ["part"])
    module._note_swap(spark, store, staging, {"t": staging})
    assert module.finish_swaps(spark, store) == ["t"]
    assert store.read(spark, "t").where("part = 1").count() == 3

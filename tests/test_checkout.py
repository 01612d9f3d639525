"""Orders loaded with their lines, row-wise loads, promised stock, and runs over spec folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from martworks import jobs
from martworks.__main__ import main
from martworks.plans import checkout, sound, stock
from martworks.schema import SHOP_SPECS, SHOP_TABLES
from martworks.sources.stores import CatalogStore


def feeds_of(spark, path):
    return [spark.read.parquet(f"{path}/{t}.parquet") for t in ("checkout_orders", "checkout_lines", "shop_users", "products")]


def test_orders_and_lines_load_together_once(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    store = jobs._working_copy(spark, path, ["shop_orders", "order_details"], "checkout")
    sizes = {t: store.read(spark, t).count() for t in ("shop_orders", "order_details")}
    orders, lines, users, products = feeds_of(spark, path)
    half = F.col("batch_id") <= orders.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    append = checkout._append_missing
    monkeypatch.setattr(checkout, "_append_missing", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped right after the log was written
        checkout.load_checkout_batches(orders.filter(half), lines.filter(half), users, products, store)
    monkeypatch.setattr(checkout, "_append_missing", append)
    for _ in range(2):
        loaded = checkout.load_checkout_batches(orders, lines, users, products, store)
    assert rows_of(loaded) == sql_rows(duck(path), checkout.CHECKOUT_LOAD_SQL)
    log = store.read(spark, checkout.LOG_TABLE)
    assert store.read(spark, "order_details").count() == sizes["order_details"] + loaded.count()
    assert store.read(spark, "shop_orders").count() == sizes["shop_orders"] + log.filter("new_order IS NOT NULL").count()
    used = log.filter("new_order IS NOT NULL").select("new_order.order_id").join(loaded, "order_id", "left_anti")
    assert used.count() > 0  # orders without lines are loaded too


def refusals(tables):
    """Reasons by table and key, judged row by row."""
    out, kept = {}, {}
    for spec in SHOP_SPECS:
        rows = {r[spec.key]: r for r in tables[spec.name]}
        reasons = {k: set() for k in rows}
        for k, r in rows.items():
            if any(r[c] is None for c in spec.required):
                reasons[k].add("not_null")
            if any(r[c] is not None and len(r[c]) > n for c, n in spec.lengths.items()):
                reasons[k].add("length")
            if any(r[c] is not None and r[c] not in allowed for c, allowed in spec.domains.items()):
                reasons[k].add("domain")
            if spec.generated and r.quantity is not None and r.price_per_unit is not None and abs(r.quantity * r.price_per_unit) >= 10**8:
                reasons[k].add("generated")
        taken = set()
        for k in sorted(rows):
            values = {(c, rows[k][c]) for c in spec.unique if rows[k][c] is not None}
            if values & taken:
                reasons[k].add("unique")
            if not reasons[k]:
                taken |= values
        for ref in spec.references:
            if ref.parent_table != spec.name:
                for k, r in rows.items():
                    if r[ref.column] is not None and r[ref.column] not in kept[ref.parent_table]:
                        reasons[k].add("reference")
            else:
                refused, before = {k for k in rows if reasons[k]}, None
                while refused != before:
                    before = set(refused)
                    refused |= {k for k, r in rows.items() if r[ref.column] is not None and (r[ref.column] not in rows or r[ref.column] in before)}
                for k, r in rows.items():
                    if r[ref.column] is not None and (r[ref.column] not in rows or r[ref.column] in refused):
                        reasons[k].add("reference")
        kept[spec.name] = {k for k in rows if not reasons[k]}
        out |= {(spec.name, k): sorted(v) for k, v in reasons.items() if v}
    return out, kept


@pytest.mark.parametrize("spoilt", [False, True])
def test_sound_rows_are_kept_and_others_set_aside(spark, data_root, spoilt):
    frames = {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in SHOP_TABLES}
    if spoilt:  # rows made to break rules, so that refusals pass on over several tables
        frames["shop_users"] = frames["shop_users"].withColumn("loyalty_status", F.when(F.col("user_id") % 9 == 0, "gold").otherwise(F.col("loyalty_status"))).withColumn(
            "phone", F.when(F.col("user_id") % 4 == 0, F.concat(F.lit("0"), (F.col("user_id") % 31).cast("string"))).otherwise(F.col("phone")))
        frames["product_categories"] = frames["product_categories"].withColumn("name", F.when(F.col("category_id") % 40 == 3, F.repeat(F.lit("x"), F.lit(101))).otherwise(F.col("name"))).withColumn(
            "parent_category_id", F.when(F.col("category_id").isin(5, 6), F.lit(11) - F.col("category_id")).otherwise(F.col("parent_category_id")).cast("int"))
        frames["order_details"] = frames["order_details"].withColumn("quantity", F.when(F.col("order_detail_id") % 50 == 0, 90_000_000).otherwise(F.col("quantity")))
    want, kept = refusals({t: f.collect() for t, f in frames.items()})
    store = CatalogStore.create(spark, "sound")
    got = {(r.table_name, r.row_key): r.reasons for r in sound.load_sound_rows(spark, frames, store).collect()}
    assert got == want and len(got) > 0
    for spec in SHOP_SPECS:
        assert {r[0] for r in store.read(spark, spec.name).select(spec.key).collect()} == kept[spec.name]
        aside = store.read(spark, spec.name + sound.REFUSED_SUFFIX)
        assert aside.count() == sum(t == spec.name for t, _ in want) and aside.columns == [*spec.column_names, "reasons"]
    report = jobs.initial_load(spark, {t: store.read(spark, t) for t in SHOP_TABLES}, CatalogStore.create(spark, "reload"))
    assert {r.bad_rows for r in report.collect()} == {0}


def test_more_stock_never_lowers_a_promise(spark, data_root):
    orders, details, products = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("shop_orders", "order_details", "products"))
    products = products.withColumn("stock_quantity", F.lit(3))
    few = {r.order_detail_id: r for r in stock.allocate_stock(orders, details.repartition(5), products).collect()}
    more = stock.allocate_stock(orders, details, products.withColumn("stock_quantity", F.lit(9))).collect()
    assert len(more) == len(few) and all(r.allocated >= few[r.order_detail_id].allocated for r in more)
    assert any(not r.order_ready for r in few.values()) and any(r.order_ready for r in few.values())


def test_command_runs_a_folder_of_specs(spark, data_root, tmp_path, capsys):
    database = CatalogStore.create(spark, "own").database
    for _ in range(2):
        main(["specs", jobs.STOCK_SPECS, f"{data_root}/sf0.001", database])
    assert "category_stock: 240 rows" in capsys.readouterr().out
    (tmp_path / "a.yaml").write_text("task_type: import\ntable: products\ntarget_table: mine\nconn_id: a\ntarget_conn_id: b\n")
    (tmp_path / "b.yaml").write_text("task_type: export\ntable: products\n")
    with pytest.raises(ValueError, match="export"):
        jobs.run_specs(spark, str(tmp_path), f"{data_root}/sf0.001", database)
    assert not CatalogStore(database).exists(spark, "mine")
    (tmp_path / "b.yaml").write_text("task_type: insert\ntable: half\nsql: half.sql\n")
    (tmp_path / "half.sql").write_text("CREATE TABLE first_step AS SELECT count(*) AS n FROM mine; SELECT * FROM no_such_table; CREATE TABLE half AS SELECT 1 AS n;")
    with pytest.raises(Exception, match="no_such_table"):
        jobs.run_specs(spark, str(tmp_path), f"{data_root}/sf0.001", database)
    own = CatalogStore(database)
    assert own.exists(spark, "mine") and own.exists(spark, "first_step") and not own.exists(spark, "half")

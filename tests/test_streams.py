"""Streaming feed jobs equal their batch statements, also across stops and restarts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from martworks.functions.convert import parse_money, parse_timestamp
from martworks.plans import loads
from martworks.plans.checkout import CHECKOUT_PAIRS_SQL
from martworks.plans.feeds import FEED_ID
from martworks.plans.sales import sales_analysis
from martworks.sources.replicate import replicate_table
from martworks.sources.stores import CatalogStore, FolderStore
from martworks.streaming import feeds as streams


def _split_feed(src: str, out_dir, parts: int) -> list[str]:
    """Write the feed as several files by batch range, in arrival order; returns their paths."""
    table = pq.read_table(src)
    batches = sorted(set(table.column("batch_id").to_pylist()))
    step = max(1, -(-len(batches) // parts))
    out_dir.mkdir(parents=True, exist_ok=True)
    paths = []
    for i in range(0, len(batches), step):
        chunk = table.filter(pc.is_in(table.column("batch_id"), value_set=__import__("pyarrow").array(batches[i:i + step])))
        path = str(out_dir / f"part_{i:05d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_dedup_stream_survives_restart_and_redelivery(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001/order_feed.parquet"
    staged = _split_feed(src, tmp_path / "staged", 3)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")

    def run():
        streams.await_query(streams.write_rows(streams.dedup_feed(streams.read_feed(spark, str(feed_dir), 1)), sink, ck))

    (feed_dir / "a.parquet").write_bytes(open(staged[0], "rb").read())
    run()
    for i, p in enumerate(staged[1:]):
        (feed_dir / f"b{i}.parquet").write_bytes(open(p, "rb").read())
    # A redelivered copy of the first file arrives after the restart.
    (feed_dir / "c.parquet").write_bytes(open(staged[0], "rb").read())
    run()
    got = spark.read.parquet(sink)
    expected = spark.read.parquet(src).dropDuplicates(FEED_ID)
    assert got.count() == expected.count() == got.select(*FEED_ID).distinct().count()
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_orders_and_lines_meet_whichever_comes_first(spark, data_root, tmp_path):
    sources = {f: _split_feed(f"{data_root}/sf0.001/{f}.parquet", tmp_path / f"staged_{f}", 2) for f in ("checkout_orders", "checkout_lines")}
    for feed in sources:
        (tmp_path / feed).mkdir()

    def arrive(feed: str, part: int):
        (tmp_path / feed / f"{part}.parquet").write_bytes(open(sources[feed][part], "rb").read())

    def run():
        rows = [streams.read_feed(spark, str(tmp_path / feed)).dropDuplicates(FEED_ID) for feed in sources]
        landed = [str(tmp_path / f"rows_{feed}") for feed in sources]
        for feed, found, to in zip(sources, rows, landed, strict=True):
            streams.await_query(streams.write_rows(found, to, str(tmp_path / f"ck_{feed}")))
        streams.await_query(streams.write_rows(streams.join_checkout(*[streams.read_feed(spark, p) for p in landed]), str(tmp_path / "pairs"), str(tmp_path / "ck_join")))

    arrive("checkout_orders", 0)
    arrive("checkout_lines", 1)  # lines whose orders are still to come
    run()
    first = spark.read.parquet(str(tmp_path / "pairs")).count()
    arrive("checkout_orders", 1)
    arrive("checkout_lines", 0)
    run()
    run()
    got = spark.read.parquet(str(tmp_path / "pairs"))
    assert first == 0 < got.count()
    assert rows_of(got) == sql_rows(duck(f"{data_root}/sf0.001"), CHECKOUT_PAIRS_SQL)


def test_hourly_counts_keep_late_rows(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.01/order_feed.parquet"
    feed_dir = tmp_path / "feed"
    _split_feed(src, feed_dir, 4)
    store = CatalogStore.create(spark, "hourly_test")
    rows = streams.dedup_feed(streams.read_feed(spark, str(feed_dir), 1))
    sink, ck = str(tmp_path / "rows"), str(tmp_path / "ck_rows")
    streams.await_query(streams.write_rows(rows, sink, ck))
    streams.await_query(streams.write_table_per_batch(
        streams.hourly_order_counts(streams.read_feed(spark, sink, 1)), store, "hourly", str(tmp_path / "ck_h"),
        mode="update", upsert_key=["window"]))
    got = streams.hourly_result(store.read(spark, "hourly"))
    typed = (spark.read.parquet(src).dropDuplicates(FEED_ID)
             .select(parse_timestamp("order_date").alias("t"), parse_money("total_amount").alias("a"))
             .filter(F.col("t").isNotNull()))
    expected = typed.groupBy(F.date_trunc("hour", "t").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("a").cast("decimal(20,2)").alias("amount"))
    expected = expected.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                               "orders", "amount")
    assert rows_of(got) == rows_of(expected)


def test_enriched_lines_equal_batch_join(spark, data_root, tmp_path):
    path = f"{data_root}/odd"
    folder = FolderStore(path)
    t = {n: folder.read(spark, n) for n in ("shop_users", "shop_orders", "products", "product_categories")}
    lines = streams.dedup_feed(streams.read_feed(spark, folder.path("detail_feed")))
    enriched = streams.enrich_details(lines, t["shop_users"], t["shop_orders"], t["products"], t["product_categories"])
    sink = str(tmp_path / "lines")
    streams.await_query(streams.write_rows(enriched, sink, str(tmp_path / "ck")))
    from martworks.functions.convert import parse_int
    batch_lines = (folder.read(spark, "detail_feed").dropDuplicates(FEED_ID)
                   .select(*FEED_ID, "order_id", "product_id", parse_int("quantity").alias("quantity"),
                           parse_money("price_per_unit").alias("price_per_unit"))
                   .filter("quantity IS NOT NULL AND price_per_unit IS NOT NULL"))
    expected = sales_analysis(t["shop_users"], t["shop_orders"], batch_lines, t["products"], t["product_categories"])
    got = spark.read.parquet(sink)
    assert rows_of(got.drop(*FEED_ID)) == rows_of(expected)
    assert got.count() == got.select(*FEED_ID).distinct().count()


def test_batches_split_over_files_load_as_a_whole(spark, data_root, tmp_path):
    folder = FolderStore(f"{data_root}/sf0.001")
    feed = pq.read_table(folder.path("order_feed"))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    users = folder.read(spark, "shop_users")
    store = CatalogStore.create(spark, "stream_load")
    replicate_table(spark, folder, "shop_orders", store)
    # every file holds rows of every batch; the later rows come first, with a stop after each file
    for part in (2, 0, 1):
        rows = np.arange(feed.num_rows) % 3 == part
        pq.write_table(feed.filter(pa.array(rows)), str(feed_dir / f"part{part}.parquet"))
        streams.await_query(streams.land_orders(streams.read_feed(spark, str(feed_dir), 1), store, str(tmp_path / "ck")))
    middle = sorted(set(feed["batch_id"].to_pylist()))[len(feed["batch_id"].unique()) // 2]
    streams.load_landed_orders(users, store, through=middle)
    streams.load_landed_orders(users, store)
    got = streams.load_landed_orders(users, store)
    expected, _ = loads.order_batches(folder.read(spark, "order_feed"), users, folder.read(spark, "shop_orders"))
    assert rows_of(got) == rows_of(expected.select(*got.columns))
    stored = store.read(spark, "shop_orders")
    assert stored.count() == folder.read(spark, "shop_orders").count() + expected.count()

"""Structured Streaming over the raw insert feeds.

Feeds arrive as Parquet files in a folder.  Each job is a streaming query with
at most one stateful operator, a checkpoint location for exactly-once
progress, and a sink that is either a file sink (append-only results) or a
``foreachBatch`` that replaces a small result table per micro-batch
(idempotent, so a replayed micro-batch writes the same table again).

* :func:`dedup_feed` passes every feed row on once; copies of a row may
  arrive at any later time, so the de-duplication state keeps every key seen
  (use the RocksDB state store at scale).
* Aggregations (:func:`status_counts`, :func:`hourly_order_counts`,
  :func:`revenue_by_category`) read the de-duplicated rows as a stream of
  their own, so each query holds a single stateful operator.
* :func:`enrich_details` joins streamed order lines to the stored tables.
* :func:`join_checkout` puts streamed orders and their streamed lines together.
* :func:`land_orders` stores the rows of insert batches as they arrive, and
  :func:`load_landed_orders` runs the checked load on those that are complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martworks.functions.convert import parse_int, parse_money, parse_timestamp
from martworks.plans.feeds import FEED_ID
from martworks.plans.loads import load_order_batches
from martworks.plans.sales import buyer_columns, order_columns, project_sales, with_categories
from martworks.sources.materialize import materialize

def stream_source(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    if os.path.isdir(path) or not path.endswith(".parquet"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a feed's Parquet files with the schema of the files already there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, row_no); later copies are dropped by keyed state."""
    return feed.dropDuplicates(FEED_ID)


def write_rows(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes output exactly-once."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_table_per_batch(stream: DataFrame, store, table: str, checkpoint: str, mode: str = "complete",
                          upsert_key: list[str] | None = None) -> StreamingQuery:
    """Keep ``store.table`` equal to the stream's current result.

    In complete mode each micro-batch carries the whole result and replaces the
    table.  In update mode it carries the changed groups, which replace their
    rows by ``upsert_key``.  Both are idempotent when a micro-batch is replayed.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if mode == "complete" or not store.exists(spark, table):
            materialize(batch, store, table)
            return
        kept = store.read(spark, table).join(batch.select(*upsert_key), upsert_key, "left_anti")
        materialize(kept.unionByName(batch).checkpoint(), store, table)

    return (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(availableNow=True).start())


# --- queries --------------------------------------------------------------------------

def status_counts(rows: DataFrame) -> DataFrame:
    """Distinct feed rows per raw status text (NULL is a group)."""
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def hourly_order_counts(rows: DataFrame) -> DataFrame:
    """Orders and amounts per aligned event-time hour, however late a row arrives.

    No watermark is set on purpose.  Rows may arrive up to forty days after
    their order time, and micro-batches need not follow arrival order, so an
    event-time watermark could run ahead and drop rows that are on time by
    arrival.  The aggregation state is one row per hour of order history
    (24 a day), which stays small whatever the data volume, so keeping every
    window open costs little and loses nothing.
    """
    typed = rows.select(parse_timestamp("order_date").alias("event_time"),
                        parse_money("total_amount").alias("amount")).filter(F.col("event_time").isNotNull())
    return (typed.groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))


def hourly_result(table: DataFrame) -> DataFrame:
    """The stored hourly windows with zone-less bounds."""
    return table.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "orders", F.col("amount").cast("decimal(20,2)").alias("amount"))


def enrich_details(lines: DataFrame, users: DataFrame, orders: DataFrame, products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Streamed order lines as mart rows, joined to the stored order, buyer, product and category.

    Lines whose quantity or unit price is NULL or does not convert are left
    out; joins are inner, so a missing or NULL partner drops the line.  The
    stored side is a static DataFrame, so each micro-batch joins against it.  Lines
    meet their orders first, so that only those orders are joined to users.
    """
    typed = lines.select(
        *FEED_ID, "order_id", "product_id",
        parse_int("quantity").alias("quantity"), parse_money("price_per_unit").alias("price_per_unit"),
    ).filter(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull())
    catalog = with_categories(products, categories)
    joined = typed.join(order_columns(orders), "order_id").join(buyer_columns(users), "user_id").join(catalog, "product_id")
    return project_sales(joined, extra=tuple(FEED_ID))


def revenue_by_category(enriched: DataFrame) -> DataFrame:
    """Running revenue and line count per exact category name."""
    return enriched.groupBy("category_name").agg(
        F.sum("total_price_per_product").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def join_checkout(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of a streamed order and a streamed line of one batch with exactly the same reference.

    Either may come first.  Nothing bounds how far apart they arrive, so the join's
    state keeps all rows of both streams; a bound would lose late matches.
    """
    placed = orders.select("batch_id", F.col("row_no").alias("order_no"), "order_ref", "user_id")
    bought = lines.select(F.col("batch_id").alias("_batch"), F.col("order_ref").alias("_ref"), F.col("row_no").alias("line_no"),
                          "product_id", "quantity", "price_per_unit")
    return placed.join(bought, (F.col("batch_id") == F.col("_batch")) & (F.col("order_ref") == F.col("_ref"))).select(
        "batch_id", "order_no", "line_no", "order_ref", "user_id", "product_id", "quantity", "price_per_unit")


INBOX_SUFFIX = "__inbox"


def land_orders(feed: DataFrame, store, checkpoint: str, table: str = "shop_orders") -> StreamingQuery:
    """Append arriving order feed rows to the table's inbox, whatever batch they belong to.

    A batch may be spread over many files and micro-batches, so nothing is
    decided here.  A micro-batch replayed after a stop lands its rows again; the
    load takes rows of equal batch and position as one.
    """
    def sink(rows: DataFrame, epoch_id: int) -> None:
        store.write(rows, table + INBOX_SUFFIX, mode="append")

    return (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(availableNow=True).start())


def load_landed_orders(users: DataFrame, store, table: str = "shop_orders", through: int | None = None) -> DataFrame | None:
    """Run the checked load on the landed batches, in ascending order; return all rows loaded so far.

    ``through`` is the last batch that the sender has completed along with all
    before it; later ones wait for the next call.  None means that the feed has
    ended.  Batches loaded before are passed over, and an append that a stop cut
    short is finished first.
    """
    spark = users.sparkSession
    if not store.exists(spark, table + INBOX_SUFFIX):
        return None
    landed = store.read(spark, table + INBOX_SUFFIX)
    if through is not None:
        landed = landed.where(F.col("batch_id") <= through)
    return load_order_batches(landed, users, store, table)

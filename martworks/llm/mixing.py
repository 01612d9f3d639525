"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  As many complete epochs of the source as
fit come first; the rest of the budget is filled by a sample.  Each document
draws an exponential key, divided by its quality weight, and documents are taken
in the order of their keys until the budget is used, which is Efraimidis and
Spirakis' weighted sample.  Running sums are taken over ranges of keys whose
totals are added up separately, so a source of any size is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.storage import stored

SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
RANGE_ROWS = 2_000
BROADCAST_SOURCES = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Budget of every source, from rows (``source``, ``size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total of all sizes by weight.  No budget exceeds ``most_epochs`` times
    its source; what is cut off goes to the others by weight.  Sources are
    ordered by the level at which they reach that limit, so one pass of running
    sums finds the final level.  Columns ``source``, ``source_size``,
    ``n_documents``, ``target``.
    """
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    held = held.withColumn("weight", weight).withColumn("most", (F.col("source_size") * most_epochs).cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    held = held.withColumn("level", level)
    # past the first source below its limit, levels only fall
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    return held.select("source", "source_size", "n_documents", F.least("most", F.coalesce(final, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix(documents: DataFrame, quality: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = SOURCE_WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """How often the mix takes every document.

    ``quality`` has rows (``labelled_id``, ``weight``), one for each id at most: how
    much a document weighs in the sample (positive; null and absent: 1).
    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``taken`` (words the mix takes, repeats counted: ``size`` times the number of
    copies) and ``copies``, one row per input row.  The same input and ``seed``
    give the same mix.

    Null texts have size 0, a null source is a source.  A source without words
    has target 0.  Rows that repeat an id draw the same key.  Ids may be null.
    Other columns are not read.
    """
    # words are counted where the texts lie, so that no text is shuffled
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    if quality is not None:
        rows = rows.join(quality, F.col("doc_id") == F.col("labelled_id"), "left")
    else:
        rows = rows.withColumn("weight", F.lit(1.0))
    rows = stored(rows.select("doc_id", "source", "size", F.coalesce(F.col("weight").cast("double"), F.lit(1.0)).alias("quality")), "sizes")
    sources = stored(source_targets(rows, weights, most_epochs), "targets").withColumnRenamed("source", "of")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / F.greatest("quality", F.lit(1e-9))
    place = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n_documents") / RANGE_ROWS))
    keyed = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("key", key).withColumn("range", place)
    sums = keyed.groupBy("of", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("of").alias("of_range"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    keyed = keyed.join(sums, F.col("of").eqNullSafe(F.col("of_range")) & (F.col("range") == F.col("at")))
    order = Window.partitionBy("of", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("earlier") + F.coalesce(F.sum("size").over(order), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    copies = (epochs + (before + F.col("size") / 2 < rest).cast("int")).cast("long")
    return keyed.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed_documents(documents: DataFrame, quality: DataFrame | None = None, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as it takes them.

    Rows that repeat an id are each taken as often as the most taken of them.
    """
    taken = mix(documents, quality, id_column, **options).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    whole = documents.select(F.col(id_column).alias("taken_row"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    found = whole.join(taken.where("copies > 0"), F.col("taken_row").eqNullSafe(F.col("taken_id")))
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def label_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: 2 for good, 0.5 for poor; the best of several labels counts."""
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"))
    return known.select("labelled_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).alias("weight"))

"""Removal of repeated and nearly repeated lines across documents, in DataFrame operations only.

Each distinct line gets MinHash values of its character shingles, computed as
aggregates over exploded shingles.  Bands of these values propose cells of lines
that may be alike.  Lines of a cell are compared with the cell's most frequent
line and within small blocks, by the exact Jaccard coefficient of their shingle
sets.  Where this leaves a cell in several components, its lines are compared
across components wherever they share one of their rarest shingles, as all lines
that are alike do.  The links found are joined into components, each of which
keeps its first line in the order of documents.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.groups import components, shared_cells
from martworks.llm.storage import free_shuffles, stored

SHINGLE = 8
VALUES = 9
STEP = 4
# The twelve lines of a 3 x 3 plane: nine values give twelve bands of three, any two of which share one value at most.
BANDS = [(0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8), (0, 4, 8), (1, 5, 6), (2, 3, 7), (0, 5, 7), (1, 3, 8), (2, 4, 6)]
BLOCK = 8
MOST_WORDS = 1 << 20
OUTER = " \t\r\x0b\x0c"


def _bytes(line: Column) -> Column:
    """Two bytes per UTF-16 unit, so that a shingle is a slice at a known place."""
    return F.encode(line, "UTF-16BE")


def _shingle(units: Column, at: Column) -> Column:
    return F.xxhash64(F.substring(units, at * 2 + 1, F.lit(2 * SHINGLE)))


def _last(units: Column) -> Column:
    return F.greatest(F.shiftright(F.length(units), 1) - SHINGLE, F.lit(0))


def _places(units: Column, step: int = 1) -> Column:
    return F.sequence(F.lit(0), _last(units), F.lit(step))


def _shingle_set(line: Column) -> Column:
    units = _bytes(line)
    return F.array_distinct(F.flatten(F.transform(F.array(units), lambda u: F.transform(_places(u), lambda i: _shingle(u, i)))))


def _lines(documents: DataFrame) -> DataFrame:
    """Lines that are not blank: document, position, text without outer white space, 128-bit key."""
    split = documents.select("id", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    raw = F.col("raw")
    # trimming reads a line whole, and few lines need it
    padded = reduce(or_, [raw.startswith(c) | raw.endswith(c) for c in OUTER])
    split = split.select("id", "at", F.when(padded, F.trim(raw, F.lit(OUTER))).otherwise(raw).alias("line")).where("line != ''")
    return split.withColumn("key", F.xxhash64("line")).withColumn("check", F.xxhash64(F.lit(1), "line"))


def _signatures(lines: DataFrame) -> DataFrame:
    """Occurrences and MinHash values of each distinct line.

    Only numbers are aggregated, so that a line's shingles are folded in a hash
    table as they are made and never sorted.  Each row brings ``STEP`` shingles,
    the last one again where a line has no more, which saves look-ups in it.
    """
    units = lines.select("key", "check", _bytes(F.col("line")).alias("units"))
    units = units.select("*", _last(F.col("units")).alias("last"), F.explode(_places(F.col("units"), STEP)).alias("place"))
    hashed = units.select("key", "check", "place", *[_shingle(F.col("units"), F.least(F.col("place") + j, "last")).alias(f"h{j}") for j in range(STEP)])
    least = [F.min(F.least(*[F.xxhash64(f"h{j}", F.lit(k)) for j in range(STEP)])).alias(f"m{k}") for k in range(VALUES)]
    found = hashed.groupBy("key", "check").agg(
        F.sum((F.col("place") == 0).cast("long")).alias("copies"), *least
    )
    return found


def _cells(signatures: DataFrame) -> DataFrame:
    """One row (``id``, ``cell``) for each band of each line.

    Keys are never null; with the filter written here, which a later join by id
    would add to only one use of the cells, one shuffle serves all uses.
    """
    cells = F.array(*[F.xxhash64(F.lit(n), *[f"m{k}" for k in band]) for n, band in enumerate(BANDS)])
    return signatures.where("key is not null").select(F.col("key").alias("id"), F.explode(cells).alias("cell"))


def _pairs(cells: DataFrame) -> DataFrame:
    """Pairs of lines to compare: with the most frequent line of the cell, and within blocks of it."""
    leaders = cells.groupBy("cell").agg(F.max(F.struct("copies", "id")).getField("id").alias("other"))
    led = cells.join(leaders, "cell").select("id", "other")
    dealt = cells.withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)))
    mates = dealt.select("cell", "block", F.col("id").alias("other"))
    return led.union(dealt.join(mates, ["cell", "block"]).where("id < other").select("id", "other")).where("id != other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    ).distinct()


def _with_roots(joined: DataFrame) -> DataFrame:
    """Components with a row for the id that names each."""
    return joined.union(joined.select("component", "component").distinct())


def _alike(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose lines have a Jaccard coefficient of at least ``threshold``."""
    compared = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("left")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("line").alias("right")), "b"
    )
    sets = compared.select("a", "b", _shingle_set(F.col("left")).alias("left"), _shingle_set(F.col("right")).alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return sets.where(common >= threshold * (F.size("left") + F.size("right") - common) - 1e-9).select("a", "b")


def _pairs_across(cells: DataFrame, joined: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of lines in different components that can still be alike, among lines of cells that hold several components.

    With shingles in one order, rarest first, two sets with a coefficient of
    ``threshold`` share one among the first ``n - threshold * n + 1`` of each; at
    the first they share, what remains of both must suffice for the coefficient.
    """
    members = cells.where(F.col("size") > BLOCK).join(joined, "id", "left").select("id", "cell", F.coalesce("component", "id").alias("component"))
    divided = members.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    still = members.join(divided.select("cell"), "cell").select(F.col("id").alias("key"), "component").distinct()
    sets = stored(still.join(texts, "key").select("key", "component", _shingle_set(F.col("line")).alias("hashes")), "shingles")
    free_shuffles(sets.sparkSession)
    held = sets.where("key is not null").select("key", F.explode("hashes").alias("hash")).where("hash is not null").repartition("hash")  # one shuffle serves the counts and the join
    met_often = held.groupBy("hash").agg(F.count(F.lit(1)).alias("lines"), F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").drop("low", "high")
    ranked = held.join(met_often, "hash").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("lines", "hash"))).alias("ranked"))
    # shingles of one line only join nothing, but take the first places in the order
    n, alone = F.col("n"), F.col("n") - F.size("ranked")
    reach = F.greatest(n - F.ceil(n * threshold - 1e-9).cast("int") + 1 - alone, F.lit(0))
    sizes = sets.select("key", "component", F.size("hashes").alias("n"))
    first = sizes.join(ranked, "key").select("key", "component", "n", alone.alias("alone"), F.posexplode(F.slice("ranked", F.lit(1), reach)).alias("at", "one"))
    first = stored(first.select("key", "component", "n", (F.col("alone") + F.col("at")).alias("at"), "one.hash"), "rarest")
    free_shuffles(sets.sparkSession)
    other = first.select("hash", *[F.col(c).alias(f"other_{c}") for c in ("key", "component", "n", "at")])
    most = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    met = first.join(other, "hash").where((F.col("key") < F.col("other_key")) & (F.col("component") != F.col("other_component")))
    return met.where(most * (1 + threshold) >= threshold * (F.col("n") + F.col("other_n")) - 1e-6).select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()


def _texts(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Rows (``key``, ``line``) for the places (``key``, ``id``, ``at``), which are few among all lines.

    A small table of bits, eight or more for each place while it stays below
    ``MOST_WORDS`` rows, is sent to all tasks and drops most other lines before
    the rest is joined, so that the texts need not be shuffled whole.
    """
    words = min(places.count() // 8 + 1, MOST_WORDS)
    spot = F.xxhash64("id", "at")
    word, bit = F.pmod(spot, F.lit(words)).alias("word"), F.shiftrightunsigned(spot, 58).cast("int").alias("bit")
    bits = places.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    near = lines.select("*", word, bit).join(F.broadcast(bits), "word").where(F.getbit("bits", "bit") == 1)
    return near.select("id", "at", "line").join(places, ["id", "at"]).select("key", "line")


def repeated_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Positions of the lines to drop, as rows (``id``, ``gone``), from rows (``id``, ``text``).

    A document from which nothing goes has no row.
    """
    documents = documents.where("id is not null")
    lines = _lines(documents)
    distinct = stored(_signatures(lines), "lines")
    free_shuffles(documents.sparkSession)
    cells = stored(
        shared_cells(_cells(distinct))
        .join(distinct.select(F.col("key").alias("id"), "copies"), "id"), "cells",
    )
    free_shuffles(documents.sparkSession)
    pairs = stored(_pairs(cells), "pairs")
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select(F.col("b").alias("key"))).distinct()
    met = distinct.join(ends.select("key", F.lit(True).alias("paired")), "key", "left").where("copies > 1 or paired").select("key", "check")
    places = stored(lines.select("id", "at", "key", "check").join(met, ["key", "check"]), "places")
    free_shuffles(documents.sparkSession)
    firsts = places.join(ends, "key").groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"))
    firsts = stored(firsts.select("key", "first.id", "first.at"), "firsts")
    texts = stored(_texts(lines.select("id", "at", "line"), firsts), "texts")
    free_shuffles(documents.sparkSession)
    alike = stored(_alike(pairs, texts, threshold), "alike")
    free_shuffles(documents.sparkSession)
    across = stored(_pairs_across(cells, _with_roots(components(alike)), texts, threshold), "across")
    free_shuffles(documents.sparkSession)
    joined = _with_roots(components(alike.union(_alike(across, texts, threshold)))).withColumnRenamed("id", "key")
    own = F.when(F.col("component").isNull(), F.col("check"))
    owned = places.join(joined, "key", "left").select("id", "at", F.struct(F.coalesce("component", "key"), own).alias("owner"))
    # written, so that the join below has a plain shuffle on both sides and a very common line can be split
    kept = stored(owned.groupBy("owner").agg(F.min(F.struct("id", "at")).alias("kept")), "kept")
    return owned.join(kept, "owner").where((F.col("id") != F.col("kept.id")) | (F.col("at") != F.col("kept.at"))).groupBy("id").agg(
        F.collect_set("at").alias("gone")
    )


def _named(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))


def line_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """What line removal does to every document: ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines``.

    ``removed_lines`` holds positions from 0 in order.  Lines are compared
    without outer white space; blank lines always stay.  Of exact copies and of
    lines linked by a Jaccard coefficient of at least ``threshold`` on their
    runs of eight characters, the one first in the order of ids and positions
    stays.  A line shorter than that is one run.  A null text has no lines;
    rows without an id lose nothing; repeated rows lose the same lines.
    Other columns are not read.
    """
    held = _named(documents, id_column, text_column)
    gone = repeated_lines(held, threshold).withColumnRenamed("id", "in")
    counted = held.select("id", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    return counted.join(gone, F.col("id") == F.col("in"), "left").select(
        F.col("id").alias("doc_id"), "n_lines", F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.coalesce(F.sort_array("gone"), F.array().cast("array<int>")).alias("removed_lines"),
    )


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents with repeated lines taken out of their text; see :func:`line_report`.

    Every row stays, if with an empty text; all other columns are kept as given.
    """
    gone = repeated_lines(_named(documents, id_column, text_column), threshold).select(F.col("id").alias("gone_in"), F.col("gone").alias("gone_at"))
    # written, so that no shuffle of the search is left on the disks while whole documents are shuffled
    gone = stored(gone, "gone")
    free_shuffles(documents.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    whole = documents.select(row.alias("row"), F.col(id_column).cast("long").alias("own")).join(gone, F.col("own") == F.col("gone_in"), "left")

    def rebuilt(split: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("gone_at"))
        return F.array_join(F.transform(left, lambda i: split[i]), "\n")

    text = F.col("row").getField(text_column)
    kept = F.when(F.col("gone_at").isNull(), text).otherwise(F.transform(F.array(F.split(text, "\n")), rebuilt)[0])
    return whole.select(*[kept.alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in documents.columns])

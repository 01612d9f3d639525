"""Drawing documents that resemble a target, by importance weights and random keys.

Words and pairs of words are hashed to buckets.  How much more often a bucket
occurs in the target than in the documents is its gain, and a document's weight is
the mean gain of its features.  Adding a Gumbel-distributed number to each weight
and taking the highest sums draws without replacement in proportion to the
exponent of the weights.  The lowest sum that is still drawn is found by weighted
medians of medians, so only the documents drawn are ever sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.llm.text import Piece, pieces
from martworks.operators.keys import assign_keys

BUCKETS = 10_000
# A rest of so many keys is sorted instead of halved again.
LAST_KEYS = 4096

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class Features(NamedTuple):
    """Buckets of the features of a piece, the row of each, and the number of words by row."""

    buckets: np.ndarray
    row: np.ndarray
    words: np.ndarray


def features(piece: Piece, buckets: int) -> Features:
    """Words (ASCII letters in lower case) and pairs of neighbouring words, as the CRC-32 of their bytes modulo ``buckets``."""
    data, offsets = piece.data.tobytes().translate(_LOWER), piece.offsets.tolist()
    held = [_WORD.findall(data, a, b) for a, b in zip(offsets, offsets[1:])]
    counts = np.fromiter(map(len, held), np.int64, len(held))
    words = list(chain.from_iterable(held))
    singles = np.fromiter(map(crc32, words), np.uint32, len(words))
    # a CRC goes on from that of the bytes before, so a pair costs no joined text
    pairs = np.fromiter(map(crc32, islice(words, 1, None), map(crc32, repeat(b" "), singles.tolist())), np.uint32, max(len(words) - 1, 0))
    row = np.repeat(np.arange(len(held)), counts)
    together = row[1:] == row[:-1]
    found = np.concatenate([singles, pairs[together]]) % np.uint32(buckets)
    return Features(found.astype(np.int64), np.concatenate([row, row[1:][together]]), counts)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket that has any: ``bucket``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                total += np.bincount(features(piece, buckets).buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Thousandfold logarithm of each bucket's share in ``target`` over that in ``documents``, rounded down.

    Every bucket counts as seen once more than it was, so none is missing.
    """
    counts = bucket_counts(documents, text_column, buckets).withColumnRenamed("n", "s").join(
        bucket_counts(target, text_column, buckets).withColumnRenamed("n", "t"), "bucket", "full")
    counts = documents.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").na.fill(0, ["s", "t"])
    counts = stored(counts, "bucket_counts")
    total = counts.agg(F.sum("s").alias("s"), F.sum("t").alias("t")).first()
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    share = (t + 1) * F.lit(float(total.s + buckets)) / ((s + 1) * F.lit(float(total.t + buckets)))
    gains = counts.select("bucket", F.floor(F.log(share) * 1000).alias("gain")).toPandas()  # one row a bucket
    out = np.zeros(buckets, np.int64)
    out[gains["bucket"]] = gains["gain"]
    return out


def weights(documents: DataFrame, gains: np.ndarray, columns: list[Column], text_column: str = "text") -> DataFrame:
    """``columns``, the number of words and of features, and the mean gain of a text's features, rounded down (none: 0)."""
    rows = documents.select(*columns, F.col(text_column).alias("text_to_weigh"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts, means = [], [], []
            for piece in pieces(batch["text_to_weigh"]):
                found = features(piece, len(gains))
                count = np.bincount(found.row, minlength=piece.rows)
                total = np.bincount(found.row, gains[found.buckets], piece.rows).astype(np.int64)
                words.append(found.words), counts.append(count), means.append(total // np.maximum(count, 1))
            if words:
                held = [batch.column(k) for k in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*held, *[pa.array(np.concatenate(x)) for x in (words, counts, means)]], [*batch.schema.names[:-1], "n_words", "n_features", "weight"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, n_words long, n_features long, weight long")


def _median(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The key at which half of all ``sizes`` is reached, keys (rows of integers) taken in order."""
    order = np.lexsort(keys.T[::-1])
    return keys[order[np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)]]


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a partition: the weighted median of its batches' medians, and its size."""
    found = [(_median(keys, np.ones(len(keys))), len(keys)) for b in batches if b.num_rows for keys in [np.stack([c.to_numpy() for c in b.columns], axis=1)]]
    if found:
        sizes = np.array([n for _, n in found])
        middle = _median(np.array([m for m, _ in found]), sizes)
        yield pa.RecordBatch.from_pydict({**{f"k{i}": [int(v)] for i, v in enumerate(middle)}, "n": [int(sizes.sum())]})


def smallest(keys: DataFrame, place: int, last_keys: int = LAST_KEYS) -> tuple[int, ...] | None:
    """The key that has ``place`` - 1 smaller ones; None if there are not as many keys.

    ``keys`` has columns of long without nulls, compared from left to right; no key
    occurs twice.  Each round takes the weighted median of the partitions' medians,
    counts the keys below it and drops the side that cannot hold the answer, an
    eighth of the keys at least and half of them as a rule.  One row for each
    partition reaches the driver.
    """
    names = keys.columns
    rest, schema = keys, ", ".join([*[f"k{i} long" for i in range(len(names))], "n long"])
    while place > 0:
        medians = np.array([tuple(r) for r in rest.mapInArrow(_medians, schema).collect()], np.int64).reshape(-1, len(names) + 1)
        total = int(medians[:, -1].sum())
        if place > total:
            return None
        if total <= last_keys:
            return tuple(rest.sort(*names).offset(place - 1).first())
        pivot = _median(medians[:, :-1], medians[:, -1])
        key, middle = F.struct(*names), F.struct(*[F.lit(int(v)).alias(c) for c, v in zip(names, pivot, strict=True)])
        below = rest.where(key < middle).count()
        if below == place - 1:
            return tuple(int(v) for v in pivot)
        rest = stored(rest.where(key < middle if below >= place else key > middle), "keys")
        place -= 0 if below >= place else below + 1
    return None


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20, buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` more likely.

    Returns one row per input row: ``id_column``, ``n_features``, ``weight``,
    ``score`` (weight plus a random number that depends on ``seed`` and id alone)
    and ``rank`` (1 for the highest score; null: not drawn).  Documents of fewer
    than ``least_words`` words are scored but neither drawn nor counted.

    Ties go to the smaller id.  A null text has no words and a null id follows all
    others.  Rows that repeat an id and its text have one score, and each may be
    drawn.  An empty table gives no rows; with an empty target, all buckets are
    compared with a target in which each was seen once.  Other columns are not read.
    """
    gains = bucket_gains(documents, target, text_column, buckets)
    number = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(number, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    rows = weights(documents, gains, [F.col(id_column).cast("long").alias("id")], text_column)
    rows = rows.withColumn("score", F.col("weight") + F.floor(F.log(-F.log(draw)) * -1000))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    fit = F.col("n_words") >= least_words
    keys = rows.where(fit).select((-F.col("score")).alias("high"), F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "row")
    last = smallest(keys, keys.count() * percent // 100)
    drawn = F.lit(False)
    if last is not None:
        key = F.struct((-F.col("score")).alias("high"), F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "row")
        drawn = fit & (key <= F.struct(*[F.lit(int(v)).alias(c) for c, v in zip(("high", "id", "row"), last, strict=True)]))
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    winners = assign_keys(rows.where(drawn), "rank", [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")])
    return winners.select(*columns, "rank").union(rows.where(~drawn).select(*columns, F.lit(None).cast("long")))

"""Choosing documents near a target domain by cross-entropy difference.

Two n-gram models, one of the target corpus and one of the background, share a
vocabulary.  A document's score is the mean over its words of the loss under the
target model less the loss under the background model: the lower, the more the
text reads like the target.

Counts are taken over both corpora as a whole, and every word and pair of words
that either corpus holds twice has its own estimate, so the models grow with the
corpora.  What occurs once is known from one text only: such words count as one
unknown word, and such pairs are estimated from the word alone.

The models are one table of keys.  A text starts with the loss of as many unknown
words as it has words; the entry of a word corrects this to the word's loss, the
entry of a pair corrects the word's loss to the pair's.  Entries of the most
common keys are applied while the text is read, all others by a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.storage import free_shuffles, stored
from martworks.llm.text import Piece, pieces, words

LEAST_COUNT = 2
PAIR_WEIGHT = 0.7
# Keys from this share of the background on are applied without a join; at most twice its reciprocal can reach it.
COMMON_SHARE = 1e-6
# Pairs are counted, and rare keys joined, in so many parts, so that only one part's shuffle is on disk at a time.
PARTS = 4
# Stands before the first word of a text.
START = 0x51A7


def _tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, the one before it in its row, and the row."""
    found = words(piece)
    word = found.hashes.view(np.int64)
    before = np.full(len(word), START)
    same = found.row[1:] == found.row[:-1]
    before[1:][same] = word[:-1][same]
    return before, word, found.row


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    turned = before.view(np.uint64)
    return ((turned << np.uint64(1)) | (turned >> np.uint64(63))).view(np.int64) ^ word


def _pair_key(before: Column, word: Column) -> Column:
    """The same as :func:`_pair_keys`."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


def _counted(corpora: DataFrame, part: int | None = None) -> DataFrame:
    """Occurrences in the target and the background of one part of all pairs, or of words and (as ``START``) of texts with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = batch["target"].to_numpy(zero_copy_only=False)
            for piece in pieces(batch["text"]):
                before, word, row = _tokens(piece)
                if part is None:
                    opening = row[before == START]
                    word, row = np.concatenate([word, np.full(len(opening), START)]), np.concatenate([row, opening])
                    before = np.zeros(len(word), np.int64)
                else:
                    own = _pair_keys(before, word) % PARTS == part
                    before, word, row = before[own], word[own], row[own]
                here = target[piece.first + row]
                _, first, place = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True)
                sums = [np.bincount(place[x], minlength=len(first)) for x in (here, ~here)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (before[first], word[first], *sums)], ["before", "word", "in_target", "in_background"])

    found = corpora.mapInArrow(run, "before long, word long, in_target long, in_background long")
    keys = ["word"] if part is None else ["before", "word"]
    return found.groupBy(*keys).agg(F.sum("in_target").alias("in_target"), F.sum("in_background").alias("in_background"))


def _in_parts(step: Callable[[int], DataFrame], label: str) -> DataFrame:
    """The union of a step's results over all parts, each written before the next part begins."""
    whole = None
    for part in range(PARTS):
        found = stored(step(part), label)
        free_shuffles(found.sparkSession)
        whole = found if whole is None else whole.union(found)
    return whole


def train(target: DataFrame, background: DataFrame, text_column: str = "text", least_count: int = LEAST_COUNT) -> tuple[DataFrame, list[float], float]:
    """Matched models of two corpora, from counts over all their texts.

    Returns the entries (``key``, ``target``, ``background``, and ``count`` in the
    background), the losses of an unknown word under both models, and the number
    of words of the background.
    """
    text = F.col(text_column).cast("string").alias("text")
    corpora = target.select(text, F.lit(True).alias("target")).union(background.select(text, F.lit(False).alias("target")))
    sides = ("target", "background")
    often = (F.col("in_target") >= least_count) | (F.col("in_background") >= least_count)
    single = stored(_counted(corpora), "words")
    pairs = _in_parts(lambda part: _counted(corpora, part).where(often), "pairs")
    own = single.where(F.col("word") != START)
    known = own.where(often)
    sums = own.agg(F.count(F.when(often, 1)).alias("size"), *[F.sum(f"in_{s}").alias(s) for s in sides], *[F.sum(F.when(~often, F.col(f"in_{s}"))).alias(f"rare_{s}") for s in sides]).first()
    total = {s: (sums[s] or 0) + 0.5 * (sums["size"] + 1) for s in sides}
    rare = {s: (sums[f"rare_{s}"] or 0) + 0.5 for s in sides}

    word_entries = known.select(F.col("word").alias("key"), *[(math.log(rare[s]) - F.log(F.col(f"in_{s}") + 0.5)).alias(s) for s in sides], F.col("in_background").alias("count"))
    # a pair seen often enough has words seen often enough, so both joins keep every pair
    held = pairs.join(known.select("word", *[F.col(f"in_{s}").alias(f"word_{s}") for s in sides]), "word").join(
        single.select(F.col("word").alias("before"), *[F.col(f"in_{s}").alias(f"before_{s}") for s in sides]), "before"
    )

    def correction(side: str) -> Column:
        seen = F.col(f"in_{side}") / F.greatest(F.col(f"before_{side}"), F.lit(1))
        alone = (F.col(f"word_{side}") + 0.5) / total[side]
        return -F.log1p(PAIR_WEIGHT * seen / ((1 - PAIR_WEIGHT) * alone))

    pair_entries = held.select(_pair_key(F.col("before"), F.col("word")).alias("key"), *[correction(s).alias(s) for s in sides], F.col("in_background").alias("count"))
    unknown = [-math.log((1 - PAIR_WEIGHT) * rare[s] / total[s]) for s in sides]
    return stored(word_entries.union(pair_entries), "entries"), unknown, float(sums["background"] or 0)


def domain_scores(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_count: int = LEAST_COUNT, common_share: float = COMMON_SHARE) -> DataFrame:
    """Cross-entropy difference of every document, with ``documents`` as the background.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` (nats
    per word) and ``score`` (their difference), one row per input row.  Null and
    empty texts have no words and null losses.  An empty target leaves a model
    that knows no word.  Ids may be null or repeat; other columns are not read.
    ``common_share`` moves work between reading and joining, not the result.
    """
    entries, unknown, total = train(target, documents, text_column, least_count)
    is_common = F.col("count") >= max(1.0, total * common_share)
    common = entries.where(is_common).select("key", "target", "background").toArrow()
    order = np.argsort(common["key"].to_numpy())
    held = documents.sparkSession.sparkContext.broadcast([common[c].to_numpy()[order] for c in ("key", "target", "background")])
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys, *corrections = held.value
        for batch in batches:
            for piece in pieces(batch["text"]):
                before, word, row = _tokens(piece)
                n = np.bincount(row, minlength=piece.rows)
                keys, row = np.concatenate([word, _pair_keys(before, word)]), np.concatenate([row, row])
                at = np.minimum(np.searchsorted(common_keys, keys), max(len(common_keys) - 1, 0))
                found = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), bool)
                sums = [n * u + np.bincount(row[found], weights=c[at[found]], minlength=piece.rows) for u, c in zip(unknown, corrections, strict=True)]
                keys, row = keys[~found], row[~found]
                order = np.lexsort((keys, row))
                keys, row = keys[order], row[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                offsets = pa.array(np.searchsorted(row[first], np.arange(piece.rows + 1)).astype(np.int32))
                times = np.diff(np.append(first, len(keys))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["row"].slice(piece.first, piece.rows), batch["doc_id"].slice(piece.first, piece.rows), pa.array(n.astype(np.int64)), *map(pa.array, sums),
                    pa.ListArray.from_arrays(offsets, pa.array(keys[first])), pa.ListArray.from_arrays(offsets, pa.array(times)),
                ], ["row", "doc_id", "n_tokens", "target", "background", "keys", "times"])

    read = stored(texts.mapInArrow(run, f"row long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, target double, background double, keys array<long>, times array<int>"), "read")
    free_shuffles(read.sparkSession)
    rare = entries.where(~is_common)

    def joined(part: int) -> DataFrame:
        left = read.select("row", F.explode(F.arrays_zip("keys", "times")).alias("one")).select("row", "one.keys", "one.times").where(F.pmod("keys", F.lit(PARTS)) == part)
        return left.join(rare.where(F.pmod("key", F.lit(PARTS)) == part), F.col("keys") == F.col("key")).groupBy("row").agg(
            F.sum(F.col("times") * F.col("target")).alias("more_target"), F.sum(F.col("times") * F.col("background")).alias("more_background"))

    more = _in_parts(joined, "rare").groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more_target", "more_background")])
    mean = [F.when(F.col("n_tokens") > 0, (F.col(s) + F.coalesce(f"more_{s}", F.lit(0.0))) / F.col("n_tokens")) for s in ("target", "background")]
    return read.drop("keys", "times").join(more, "row", "left").select(
        "doc_id", "n_tokens", mean[0].alias("target_loss"), mean[1].alias("background_loss"), (mean[0] - mean[1]).alias("score")
    )

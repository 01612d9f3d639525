"""Removal of long passages that an earlier document already holds.

A passage repeats where two suffixes of the corpus, read word by word, share a
prefix of ``window`` words: in the suffix tree of all documents these suffixes
meet below an inner node at least ``window`` words deep.  The tree is never
built as a whole.

* Suffixes are grouped by a prefix that starts at an anchor: the run of
  ``ANCHOR_WORDS`` words whose hash is smallest within the window.  Equal
  windows have the same anchor at the same place, so they meet in one group,
  and neighbouring windows mostly share it.
* Groups met in a single document have no such inner node and go no further.
* The other groups get one subtree each: the suffixes of a group are ranked by
  prefixes of doubling length, and the classes of equal rank at full depth are
  the deep inner nodes.
* A group too large for one task is split by longer prefixes, of whole windows,
  at which depth one node is one aggregated row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.groups import whole_parts
from martworks.llm.storage import stored
from martworks.llm.text import Words, pieces, sequences, words

ANCHOR_WORDS = 8
GROUP_SUFFIXES = 200_000


def anchors(found: Words, rows: int, window: int, anchor_words: int = ANCHOR_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: anchor hash, first word position, number of windows."""
    prefixes = sequences(found.hashes, anchor_words)
    span = window - anchor_words + 1
    count = len(prefixes) - span + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    # sliding minimum: the smaller of the minima of two overlapping halves; ties go left
    low, reach = np.arange(len(prefixes)), 1
    while reach * 2 <= span:
        a, b = low[:-reach], low[reach:]
        low, reach = np.where(prefixes[b] < prefixes[a], b, a), reach * 2
    a, b = low[:count], low[span - reach : span - reach + count]
    low = np.where(prefixes[b] < prefixes[a], b, a)
    inside = found.row[:count] == found.row[window - 1 : window - 1 + count]
    # a run goes on over equal anchors at other places, so that one word said over and over is one run
    anchor = prefixes[low]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    start = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    return anchor[start], start, np.flatnonzero(last) + 1 - start


def deep_nodes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Class of each suffix by its first ``depth`` symbols, from ranks of doubling prefixes.

    Suffixes shorter than ``depth`` get classes too; the caller passes over them.
    """
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < depth:
        step = min(length, depth - length)
        pair = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.append(np.unique(pair, return_inverse=True)[1], np.arange(step) + len(pair))
        length += step
    return rank


def _scan(texts: DataFrame, window: int) -> DataFrame:
    """Word count, digest of the words, and anchored runs of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                found, rows = words(piece), piece.rows
                anchor, start, _ = anchors(found, rows, window)
                cuts = np.searchsorted(found.row[start], np.arange(rows + 1)).astype(np.int32)
                data = piece.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(piece.first, rows),
                    pa.array(np.bincount(found.row, minlength=rows).astype(np.int64)),
                    pa.array([_digest(data[a:b].split()) for a, b in zip(piece.offsets, piece.offsets[1:], strict=False)], pa.string()),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(anchor.view(np.int64))),
                ], ["id", "n_words", "digest", "anchors"])

    return texts.mapInArrow(run, "id long, n_words long, digest string, anchors array<long>")


def _digest(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _suffixes(suspects: DataFrame, window: int, whole: bool) -> DataFrame:
    """Suffixes of shared anchors: one row per run, or per window where the group is split."""
    columns = "part long, id long, start long, n int, symbols binary" if not whole else "part long, check long, id long, start long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shared = batch["id"].to_numpy(), batch["split" if whole else "shared"]
            for piece in pieces(batch["text"]):
                found = words(piece)
                anchor, start, n = anchors(found, piece.rows, window)
                lists = shared.slice(piece.first, piece.rows)
                counts = np.nan_to_num(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
                wanted = np.stack([np.repeat(np.arange(piece.rows), counts), lists.flatten().to_numpy()], axis=1)
                row = found.row[start]
                both = np.concatenate([wanted, np.stack([row, anchor.view(np.int64)], axis=1)])
                code = np.unique(both, axis=0, return_inverse=True)[1].ravel() if len(both) else np.zeros(0, np.int64)
                live = np.flatnonzero(np.isin(code[len(wanted) :], code[: len(wanted)]))
                origin = np.searchsorted(found.row, np.arange(piece.rows))
                if whole:
                    at = np.concatenate([np.arange(start[k], start[k] + n[k]) for k in live] or [np.zeros(0, np.int64)])
                    if len(at):
                        keys = [_windows(found.hashes ^ np.uint64(salt), at, window) for salt in (0, 0x5DEECE66D)]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(ids[piece.first + found.row[at]]), pa.array(at - origin[found.row[at]])], ["part", "check", "id", "start"])
                elif len(live):
                    held = found.hashes
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor[live].view(np.int64)), pa.array(ids[piece.first + row[live]]), pa.array(start[live] - origin[row[live]]), pa.array(n[live].astype(np.int32)),
                        pa.array([held[a : a + k + window - 1].tobytes() for a, k in zip(start[live], n[live], strict=True)], pa.binary()),
                    ], ["part", "id", "start", "n", "symbols"])

    return suspects.mapInArrow(run, columns)


def _windows(hashes: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    return sequences(hashes, window)[at].view(np.int64)


def _repeats(suffixes: DataFrame, window: int) -> DataFrame:
    """Ranges of words (``id``, ``start``, ``end``) covered by windows that a smaller id starts too."""
    def trees(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of a table, several small ones at a time."""
        part = table["part"].to_numpy()
        ends = np.append(np.flatnonzero(part[1:] != part[:-1]) + 1, len(part))
        first = 0
        while first < len(part):
            last = int(ends[min(np.searchsorted(ends, first + 1000), len(ends) - 1)])
            yield table.slice(first, last - first)
            first = last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_parts(batches):
            for table in trees(whole):
                ids, begin, n = (table[c].to_numpy() for c in ("id", "start", "n"))
                parts = [np.frombuffer(x, np.uint64) for x in table["symbols"].to_pylist()]
                lengths = np.array([len(x) for x in parts])
                node = deep_nodes(np.concatenate(parts), window)
                run_of = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(run_of)) - np.repeat(np.cumsum(n) - n, n)
                node = node[np.repeat(np.cumsum(lengths) - lengths, n) + offset]
                least = np.full(int(node.max()) + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, node, ids[run_of])
                again = np.flatnonzero(least[node] < ids[run_of])
                if len(again):
                    place = begin[run_of[again]] + offset[again]
                    fresh = np.append(True, (run_of[again][1:] != run_of[again][:-1]) | (np.diff(place) > window))
                    stop = np.append(fresh[1:], True)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[run_of[again[fresh]]]), pa.array(place[fresh]), pa.array(place[stop] + window)], ["id", "start", "end"])

    return suffixes.repartition("part").sortWithinPartitions("part").mapInArrow(run, "id long, start long, end long")


def repeated_ranges(texts: DataFrame, scanned: DataFrame, window: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Word ranges of rows (``id``, ``text``) that repeat a smaller id, and the texts they may be in."""
    met = scanned.select("id", F.explode("anchors").alias("anchor"))
    groups = met.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
    wanted = met.join(groups.select("anchor", "size"), "anchor").groupBy("id").agg(
        F.collect_set(F.when(F.col("size") <= group_suffixes, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("size") > group_suffixes, F.col("anchor"))).alias("split"),
    )
    suspects = stored(texts.join(wanted, "id"), "suspects")
    small = _repeats(_suffixes(suspects.where("size(shared) > 0"), window, whole=False), window)
    split = _suffixes(suspects.where("size(split) > 0"), window, whole=True)
    nodes = split.groupBy("part", "check").agg(F.min("id").alias("low"))
    deep = split.join(nodes, ["part", "check"]).where("low < id").select("id", "start", (F.col("start") + window).alias("end"))
    return small.unionByName(deep), suspects


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Take from every text the words of passages that a document with a smaller id holds.

    A word goes if a run of ``window`` words of its document covers it that
    starts, word for word, in a document with a smaller id as well.  Runs are
    judged on the input, not on what is left.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (SHA-256 of the kept words joined by one
    space) and ``text`` (the same words; null where nothing was removed, as the
    input then holds them).

    A null text has no words.  Texts shorter than the window lose nothing.
    Repeated rows of one id lose nothing to each other; of several texts under
    one id each gets its row, and ranges found in one apply to all.  Rows
    without an id are compared with nothing.  Other columns are not read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    scanned = stored(_scan(texts, window), "words")
    known = scanned.where("id is not null")
    ranges, suspects = repeated_ranges(texts.where("id is not null"), known, window, group_suffixes)
    held = stored(ranges.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["ranges"], strict=True):
                split = (text.as_py() or "").encode().split()
                gone = np.zeros(len(split) + 1, np.int64)
                for r in found.as_py():
                    gone[min(r["start"], len(split))] += 1
                    gone[min(r["end"], len(split))] -= 1
                covered = np.cumsum(gone[:-1]) > 0
                kept = [split[k] for k in np.flatnonzero(~covered)]
                out.append((len(split), int(covered.sum()), _digest(kept), b" ".join(kept).decode()))
            n, removed, digest, text = zip(*out, strict=True) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string()), pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    changed = suspects.join(held, "id").select("id", "text", "ranges").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
    untouched = scanned.join(held.select("id"), "id", "left_anti").select(
        F.col("id").alias("doc_id"), "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("digest").alias("kept_sha256"), F.lit(None).cast("string").alias("text")
    )
    return untouched.unionByName(changed)

"""Similarity join of texts on word shingles, with Bayesian pruning of candidates.

Texts are collapsed to distinct word sequences.  MinHash bands propose groups;
within a group, signatures are compared a few values at a time, and a pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance.  What is left forms small components, and
inside each of these every pair that the same test does not drop is verified on
its exact shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.groups import blocks, components, linked, shared_cells
from martworks.llm.storage import stored
from martworks.llm.text import mixed, pieces, shingles, words

BANDS, BAND_ROWS = 24, 4
STEP = 16
TOLERANCE = 1e-4
_HASHES = BANDS * BAND_ROWS
_FACTORS = np.random.default_rng(6).integers(1, 1 << 63, _HASHES, dtype=np.uint64) | np.uint64(1)


def least_matches(threshold: float, tolerance: float = TOLERANCE, hashes: int = _HASHES, step: int = STEP) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    Under a uniform prior, ``m`` matches among ``n`` values leave the similarity
    Beta(m + 1, n - m + 1); the pair stays while this gives similarities from
    ``threshold`` on at least ``tolerance``.
    """
    grid = np.linspace(0, 1, 4001)[1:-1]
    out = {}
    for n in range(step, hashes + 1, step):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() / weight.sum() >= tolerance:
                out[n] = m
                break
    return out


def _signatures(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """MinHash values (rows x hashes, 32 bits) of shingle hashes in row order."""
    out = np.full((rows, _HASHES), np.iinfo(np.uint32).max, np.uint32)
    if len(hashes):
        at = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        for k in range(_HASHES):
            out[row[at], k] = np.minimum.reduceat(hashes * _FACTORS[k] >> np.uint64(32), at)
    return out


def _sketches(texts: DataFrame, length: int) -> DataFrame:
    """Signature, band cells and a 128-bit key of the word sequence of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                found, rows = words(piece), piece.rows
                hashes, row = shingles(found, length, rows)
                signature = _signatures(hashes, row, rows)
                place = np.arange(len(found.row)) - np.searchsorted(found.row, found.row)
                keys = [_sums(mixed(found.hashes + mixed(place.astype(np.uint64) + np.uint64(salt))), found.row, rows) for salt in (1, 1 << 40)]
                bands = signature.reshape(rows, BANDS, BAND_ROWS).astype(np.uint64) @ _FACTORS[:BAND_ROWS]
                bands = mixed(bands + _FACTORS[:BANDS])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(piece.first, rows),
                    pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.array(np.bincount(found.row, minlength=rows).astype(np.int64)),
                    pa.array([x.tobytes() for x in signature], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, np.int32), pa.array(bands.ravel().view(np.int64))),
                ], ["id", "key", "check", "n_words", "signature", "cells"])

    return texts.mapInArrow(run, "id long, key long, check long, n_words long, signature binary, cells array<long>")


def _sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.searchsorted(row, np.arange(rows + 1))
    return total[ends[1:]] - total[ends[:-1]]


def _plausible(threshold: float):
    """Pairs whose signatures leave the threshold plausible, compared step by step."""
    least = least_matches(threshold)

    def compare(values: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows = np.union1d(left, right)
        held = np.frombuffer(b"".join(values["signature"][rows]), np.uint32).reshape(len(rows), _HASHES)
        a, b = np.searchsorted(rows, left), np.searchsorted(rows, right)
        i, j = np.triu_indices(len(a), 1) if left is right else (x.ravel() for x in np.indices((len(a), len(b))))
        matches = np.zeros(len(i), np.int16)
        for n, fewest in least.items():
            for k in range(n - STEP, n):
                column = held[:, k]
                matches += column[a[i]] == column[b[j]]
            stay = matches >= fewest
            i, j, matches = i[stay], j[stay], matches[stay]
        found = np.zeros((len(a), len(b)), bool)
        found[i, j] = True
        if left is right:
            found |= found.T
        return found

    return compare


def _similar(threshold: float, length: int):
    """Pairs that pass the signature test and whose exact shingle sets reach the threshold."""
    plausible = _plausible(threshold)

    def compare(values: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = plausible(values, left, right)
        rows = np.union1d(left, right)
        hashes, owner = [], []
        for piece in pieces(pa.array(values["text"][rows], pa.large_string())):
            part, row = shingles(words(piece), length, piece.rows)
            hashes.append(part)
            owner.append(row + piece.first)
        hashes, owner = np.concatenate(hashes), np.concatenate(owner)
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        hashes, owner = hashes[fresh], owner[fresh]
        sizes = np.bincount(owner, minlength=len(rows))
        column = np.cumsum(np.append(False, hashes[1:] != hashes[:-1])[: len(hashes)])
        held_by = np.bincount(column)
        everywhere = int((held_by == len(rows)).sum())
        use = (held_by[column] > 1) & (held_by[column] < len(rows))
        column, owner = np.unique(column[use], return_inverse=True)[1], owner[use]
        a, b = np.searchsorted(rows, left), np.searchsorted(rows, right)
        common = np.full((len(a), len(b)), everywhere, np.float32)
        for first in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
            here = (column >= first) & (column < first + 4096)
            matrix = np.zeros((len(rows), 4096), np.float32)
            matrix[owner[here], column[here] - first] = 1
            common += matrix[a] @ matrix[b].T
        union = sizes[a][:, None] + sizes[b][None, :] - common
        return found & (common >= threshold * union - 1e-9)

    return compare


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Class and number of similar texts for every document.

    Similarity is the Jaccard coefficient of the sets of runs of
    ``shingle_words`` words; a text with fewer words is one run.  Returns
    ``doc_id``, ``class_id`` (smallest id reachable over pairs of at least
    ``threshold``), ``n_links`` (other documents at least that similar, exact
    copies included) and ``n_words``, one row per input row.

    Null and empty texts, and those of white space only, are copies of each
    other.  Ids name texts: of different texts under one id all links count as
    that id's.  Rows without an id take no part and get null and 0.  Other
    columns are not read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(_sketches(texts, shingle_words), "sketches")
    known = sketches.where("id is not null")
    classes = stored(
        known.groupBy("key", "check", "n_words").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "texts"
    )
    firsts = known.join(classes.select(F.col("first").alias("id"), "key", "check", "copies"), ["id", "key", "check"]).where("n_words > 0")
    firsts = firsts.dropDuplicates(["id"])
    cells = stored(shared_cells(firsts.select("id", F.explode("cells").alias("cell"))), "cells")
    proposed = cells.join(firsts.select("id", "copies", "signature"), "id")
    candidates = components(linked(blocks(proposed, "cell"), ["signature"], _plausible(threshold)).select("id", "root"))
    groups = candidates.union(candidates.select("component", "component")).distinct()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = stored(groups.join(sizes, "component").join(firsts.select("id", "copies", "signature"), "id"), "members")
    held = members.join(texts, "id").dropDuplicates(["id"])
    links = stored(linked(blocks(held, "component"), ["signature", "text"], _similar(threshold, shingle_words), count=True), "links")
    joined = components(links.select("id", "root")).withColumnRenamed("id", "first")
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    told = classes.join(joined, "first", "left").join(counts, "first", "left")
    told = told.select("key", "check", F.coalesce("component", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = sketches.select("id", "n_words", *[F.when(F.col("id").isNotNull(), F.col(c)).alias(c) for c in ("key", "check")])
    return rows.join(told, ["key", "check"], "left").select(
        F.col("id").alias("doc_id"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_words"
    )


def one_per_class(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without those similar to one with a smaller id, with all their columns.

    Of repeated rows of one id one stays; rows without an id all stay.
    """
    classes = near_duplicates(documents, id_column, text_column, **options)
    others = classes.where("doc_id != class_id").select(F.col("doc_id").alias("left_out")).distinct()
    kept = documents.join(others, documents[id_column].cast("long") == F.col("left_out"), "left_anti")
    repeated = classes.groupBy("doc_id").count().where("count > 1 and doc_id is not null").limit(1).count()
    if not repeated:
        return kept
    return kept.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).unionByName(kept.where(F.col(id_column).isNull()))

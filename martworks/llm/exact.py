"""Exact copies of texts, found with compressed radix tries (Patricia tries).

Every task files the texts it reads in a trie of its own, so a text said a
million times leaves a task once.  Those that remain are dealt by length and
content hash, and the texts of one length and hash meet in a second trie, which
compares them byte by byte.  Its terminal nodes hold the smallest row that has their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.storage import stored

# Bytes of text that a task's first trie may hold before it gives up its largest subtree.
TRIE_BYTES = 64 << 20
LAST = (1 << 63) - 1


def _shared(a: bytes, b: bytes) -> int:
    """Number of leading bytes that ``a`` and ``b`` have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings with a value each.

    A node is a list of its label (the bytes that lead to it) and its children by
    their labels' first byte; a terminal node has a value in place of children.
    A string that ends where others go on has a terminal with an empty label.
    """

    def __init__(self, most_bytes: int | None = None) -> None:
        self.children: dict[bytes, list] = {}
        self.held: dict[bytes, int] = {}
        self.most_bytes = most_bytes

    def setdefault(self, text: bytes, value: object) -> object:
        """The value of ``text``, which becomes ``value`` if the trie lacks the text."""
        children, at = self.children, 0
        while True:
            first = text[at : at + 1]
            node = children.get(first)
            if node is None:
                children[first] = [text[at:], value]
                self._added(text[:1], len(text) - at)
                return value
            label, below = node
            if isinstance(below, dict):
                if text.startswith(label, at):
                    at += len(label)
                    children = below
                    continue
            elif len(label) == len(text) - at and text.endswith(label):
                return below
            same = _shared(label, text[at : at + len(label)])
            node[:] = [label[:same], {label[same : same + 1]: [label[same:], below]}]

    def _added(self, branch: bytes, size: int) -> None:
        self.held[branch] = self.held.get(branch, 0) + size
        if self.most_bytes is not None and sum(self.held.values()) > self.most_bytes:
            largest = max(self.held, key=self.held.__getitem__)
            del self.children[largest], self.held[largest]


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each row (``row``, ``text``) to the first of its text, which alone keeps the text.

    A text met again after its subtree was given up is a first one once more; the
    second trie joins the two.
    """
    trie = Trie(TRIE_BYTES)
    for batch in batches:
        rows = batch["row"].to_numpy()
        first = np.fromiter((trie.setdefault(t.as_py(), r) for t, r in zip(batch["text"], rows.tolist(), strict=True)), np.int64, len(rows))
        text = pc.if_else(pa.array(first == rows), batch["text"], pa.scalar(None, batch["text"].type))
        columns = {**{c: batch[c] for c in batch.schema.names}, "text": text, "first": pa.array(first)}
        yield pa.RecordBatch.from_pydict(columns)


def _terminals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terminal of each text, named by its smallest row, for rows sorted by length, hash and row."""
    cell, trie = None, Trie()
    for batch in batches:
        found = []
        for size, content, text, first in zip(batch["size"].to_pylist(), batch["hash"].to_pylist(), batch["text"], batch["first"].to_pylist(), strict=True):
            if cell != (size, content):
                cell, trie = (size, content), Trie()
            found.append(trie.setdefault(text.as_py(), first))
        yield pa.RecordBatch.from_pydict({"first": batch["first"], "terminal": pa.array(found, pa.int64())})


def copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """Which row stands for each text, among rows whose texts are the same byte for byte.

    Returns one row per input row: ``id_column``, ``keep_id`` (the smallest or, by
    ``keep``, largest id of the rows with this text), ``group_size`` (their
    number), ``kept`` (whether this row is the one that stays) and
    ``text_sha256``.

    A null text is an empty one.  Ids are integers; a null id is kept only where no
    other row has the text.  Of rows that repeat id and text, one is kept.  An empty
    table gives no rows.  Other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    sign = 1 if keep == "smallest" else -1
    text = F.coalesce(F.col(text_column), F.lit(""))
    rank = F.coalesce(F.col(id_column).cast("long") * sign, F.lit(LAST))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), rank.alias("rank"), F.octet_length(text).cast("long").alias("size"), F.xxhash64(text).alias("hash"),
        F.sha2(text, 256).alias("text_sha256"), text.cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(_first_copies, "row long, rank long, size long, hash long, text_sha256 string, text binary, first long"), "texts")
    firsts = rows.where("row = first").select("size", "hash", "text", "first")
    terminals = firsts.repartition("size", "hash").sortWithinPartitions("size", "hash", "first").mapInArrow(_terminals, "first long, terminal long")
    best = rows.groupBy("first").agg(F.min(F.struct("rank", "row")).alias("best"), F.count(F.lit(1)).alias("rows"))
    # a terminal has one row here for every task that met its text
    same = Window.partitionBy("terminal")
    owners = best.join(terminals, "first").select("first", F.min("best").over(same).alias("best"), F.sum("rows").over(same).alias("copies"))
    held = rows.select("row", "rank", "first", "text_sha256").join(owners, "first")
    return held.select(
        F.when(F.col("rank") < LAST, F.col("rank") * sign).alias(id_column), F.when(F.col("best.rank") < LAST, F.col("best.rank") * sign).alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents with all their columns, one for each text: the row that :func:`copies` keeps."""
    kept = copies(documents, id_column, text_column, keep).where("kept").select(F.col(id_column).alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col(id_column).alias("id"), F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("digest"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_text")), "left_semi")
    return rows.dropDuplicates(["id", "digest"]).select("document.*")


# DuckDB statement of the copies among the documents, of which the largest id is kept.
LATEST_COPIES_SQL = """
SELECT doc_id, MAX(doc_id) OVER same AS keep_id, COUNT(*) OVER same AS group_size, doc_id = MAX(doc_id) OVER same AS kept,
       sha256(COALESCE(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY COALESCE(text, ''))
"""

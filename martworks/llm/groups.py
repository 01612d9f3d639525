"""Comparing rows within groups, and joining what is linked, without listing all pairs.

Near-duplicate search puts each item into several cells.  Only cells that hold
two items or more matter, and only one of those that hold the same items.  A
cell's rows are compared in blocks: a cell of ``n`` rows becomes about
``(n / block)^2 / 2`` independent tasks' worth of block pairs, each of bounded
size, so that the largest cell neither lands in one task nor emits its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.storage import stored

BLOCK_ROWS = 1024


def shared_cells(cells: DataFrame) -> DataFrame:
    """Rows (``id``, ``cell``) whose cell holds several items, with the cell's ``size``.

    Of cells that hold exactly the same items, one is kept.
    """
    cells = cells.repartition("cell")  # one shuffle serves the counts and the join
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min("id").alias("first"))
    live = sizes.where("size > 1").groupBy("size", "members", "first").agg(F.min("cell").alias("cell"))
    return cells.join(live.select("cell", "size"), "cell")


def blocks(rows: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each ``key`` (of ``size`` rows) to pairs of blocks, sorted by ``part``.

    Every pair of rows of a key meets in exactly one part: among the rows of
    side 0, or between those of side 1 and those of side 2.
    """
    pieces = F.ceil(F.col("size") / block_rows)
    own = F.when(F.col("size") <= block_rows, F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), pieces)).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), (pieces - 1).cast("int"))))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    part = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(part.alias("part"), side.alias("side"), *[c for c in rows.columns if c not in (key, "size")])
    return dealt.repartition("part").sortWithinPartitions("part", "side")


def whole_parts(batches: Iterator[pa.RecordBatch], key: str = "part") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if held and keys[0] != last:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def lowest_linked(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, the smallest id it reaches in a symmetric matrix of links."""
    order = np.argsort(ids, kind="stable")
    near = near[np.ix_(order, order)] | np.eye(len(ids), dtype=bool)
    lowest = np.arange(len(ids))
    while True:
        reached = np.where(near, lowest[None, :], len(ids)).min(axis=1)
        reached = reached[reached]
        if (reached == lowest).all():
            out = np.empty_like(ids)
            out[order] = ids[order][lowest]
            return out
        lowest = reached


Compare = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]


def linked(dealt: DataFrame, columns: list[str], compare: Compare, count: bool = False) -> DataFrame:
    """Compare the rows of each part and return what links them.

    ``dealt`` comes from :func:`blocks` and has ``id`` and ``copies``.
    ``compare(values, left, right)`` gets the named columns of a part as arrays
    and positions of its rows; it returns a boolean matrix, True where a left
    row is linked to a right one.  Rows (``id``, ``root``, ``links``): ``root``
    is linked to ``id`` directly or over others, ``links`` counts the copies of
    the rows linked to ``id`` in this part (0 unless ``count``).
    """
    used = dealt.select("part", "side", "id", "copies", *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_parts(batches):
            part = table["part"].to_numpy()
            values = {c: table[c].to_numpy() for c in ("id", "copies", "side", *columns)}
            cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                side, ids, copies = (values[c][a:b] for c in ("side", "id", "copies"))
                rows = np.arange(a, b)
                left, right = (rows, rows) if side[0] == 0 else (rows[side == 1], rows[side == 2])
                if len(left) < 1 or len(right) < 1 or b - a < 2:
                    continue
                found = compare(values, left, right)
                near = np.zeros((b - a, b - a), bool)
                near[np.ix_(left - a, right - a)] = found
                near |= near.T
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
                links = near.astype(np.float64) @ copies if count else np.zeros(b - a)
                some = near.any(axis=1)
                out.append((ids[some], lowest_linked(near, ids)[some], links[some].astype(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["id", "root", "links"])

    return used.mapInArrow(run, "id long, root long, links long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest ``id`` that each id reaches, as rows (``id``, ``component``).

    ``edges`` has two columns of long, in any direction and number; ids without
    an edge to another id are absent from the result.  Each round hangs the
    larger neighbours of every id, then its smaller ones, on its smallest
    neighbour; the number of rounds grows with the logarithm of the longest
    chain.  Only a count and a checksum reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("low"))
        larger = both.join(lowest, "id").where("root > id and root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        larger = larger.union(lowest.where("id != low")).distinct()
        lowest = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "id").where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        links = stored(smaller.union(lowest).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("id", F.col("root").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first())

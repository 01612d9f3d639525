"""Near-duplicate embeddings by hashing to E8 lattice points.

Several random projections take each unit vector to eight dimensions, where it
is decoded to the nearest point of the E8 lattice.  The point, and the lattice
points next nearest to the projection, are the vector's cells in that table.
Vectors that share a cell are compared by their cosine; inside each connected
group that this gives, all pairs are verified, so that link counts are exact
within the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.groups import blocks, components, linked, shared_cells
from martworks.llm.storage import stored
from martworks.llm.text import mixed

TABLES = 14
PROBES = 3
CELL_WIDTH = 1.0


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or all +-1/2 with an even number of minus signs."""
    out = []
    for i in range(8):
        for j in range(i + 1, 8):
            for a in (-1.0, 1.0):
                for b in (-1.0, 1.0):
                    out.append(np.zeros(8))
                    out[-1][[i, j]] = a, b
    for bits in range(256):
        signs = np.array([1.0 - 2.0 * (bits >> k & 1) for k in range(8)])
        if signs.prod() > 0:
            out.append(signs / 2)
    return np.array(out)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: the better of the nearest in D8 and in D8 + 1/2."""
    best = None
    for shift in (0.0, 0.5):
        whole = np.rint(x - shift)
        off = x - shift - whole
        odd = np.flatnonzero(whole.sum(axis=1) % 2 != 0)
        worst = np.abs(off[odd]).argmax(axis=1)
        whole[odd, worst] += np.where(off[odd, worst] >= 0, 1.0, -1.0)
        point = whole + shift
        best = point if best is None else np.where((((x - point) ** 2).sum(1) < ((x - best) ** 2).sum(1))[:, None], point, best)
    return best


def lattice_cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, width: float = CELL_WIDTH) -> np.ndarray:
    """Hashes of the cells (rows x tables * (1 + probes)) of unit vectors."""
    shape = np.random.default_rng(8).standard_normal((tables, unit.shape[1], 8)) / width
    code = np.random.default_rng(9).integers(1, 1 << 63, 9, dtype=np.uint64) | np.uint64(1)
    around = minimal_vectors()
    out = []
    for table in range(tables):
        x = unit @ shape[table]
        point = nearest_point(x)
        closest = np.argsort(-(x - point) @ around.T, axis=1, kind="stable")[:, :probes]
        for cell in (point, *(point + around[closest[:, k]] for k in range(probes))):
            halves = np.rint(2 * cell).astype(np.int64).view(np.uint64)
            out.append(mixed(halves @ code[:8] + np.uint64(table) * code[8]))
    return np.stack(out, axis=1).view(np.int64)


def vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, as doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (``id``, ``vector``) whose vector is set, not zero, and finite throughout."""
    held = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return held.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def near_embeddings(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links and component of every vector, by a cosine of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (the component's smallest id), one row per input row.  Null and zero
    vectors, and those with null or non-finite components, have no links, nor
    do vectors of different lengths.  Rows without an id get nulls and no link.
    Other columns are not read.
    """
    found = usable(embeddings, id_column, vector_column)
    copies = stored(found.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                held = vectors(part.column(1))
                where = lattice_cells(held / np.linalg.norm(held, axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.repeat(np.arange(len(where)), where.shape[1]))), pa.array(where.ravel())], ["id", "cell"])

    def alike(values: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.array([len(v) for v in values["vector"][np.r_[left, right]]])
        if len(np.unique(lengths)) > 1:
            width = lengths.max()
            held = [np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in values["vector"][np.r_[left, right]]]
        else:
            held = list(values["vector"][np.r_[left, right]])
        unit = np.array(held, np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        same = lengths[: len(left), None] == lengths[None, len(left) :]
        return (unit[: len(left)] @ unit[len(left) :].T >= threshold) & same

    places = stored(shared_cells(copies.select("id", "vector").mapInArrow(cells, "id long, cell long").distinct()), "cells")
    first = linked(blocks(places.join(copies, "id"), "cell"), ["vector"], alike)
    groups = components(first.select("id", "root"))
    groups = groups.union(groups.select("component", "component")).distinct()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = groups.join(sizes, "component").join(copies, "id")
    links = stored(linked(blocks(members, "component"), ["vector"], alike, count=True), "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    told = copies.join(components(links.select("id", "root")), "id", "left").join(counts, "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    placed = found.join(told, "vector").select(F.col("id").alias("placed"), "component_id", "n_links").dropDuplicates(["placed"])
    ids = embeddings.select(F.col(id_column).cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(placed, F.col("vec_id") == F.col("placed"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )

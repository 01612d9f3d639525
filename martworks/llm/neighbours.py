"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under a leaf.
A query walks the tree best bin first: a priority queue holds the branches passed
over, nearest centre on top, and gives the order in which leaves are visited.
How many leaves a query visits is widened until queries from the sample find the
wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.groups import whole_parts
from martworks.llm.lattice import usable, vectors
from martworks.llm.storage import stored

SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 120
RECALL = 0.97
BLOCK_ROWS = 2048


class Tree:
    """Centres of a hierarchical k-means tree; nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 3) -> None:
        self.centres: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.leaves = 0
        rng = np.random.default_rng(seed)
        waiting = [(self._node(), sample)]
        while waiting:
            node, held = waiting.pop()
            centres = self._means(held, rng) if len(held) > LEAF_SAMPLE else held[:0]
            if len(centres) < 2:
                self.children[node] = np.array([-1 - self.leaves])
                self.leaves += 1
                continue
            near = _squares(held, centres).argmin(1)
            self.centres[node] = centres
            self.children[node] = np.array([self._node() for _ in centres])
            waiting += [(child, held[near == k]) for k, child in enumerate(self.children[node])]

    def _node(self) -> int:
        self.centres.append(np.zeros((0, 0)))
        self.children.append(np.zeros(0, np.int64))
        return len(self.children) - 1

    @staticmethod
    def _means(held: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        centres = np.unique(held[rng.choice(len(held), BRANCHES, replace=False)], axis=0)
        for _ in range(10):
            near = _squares(held, centres).argmin(1)
            used = np.unique(near)
            centres = np.stack([held[near == k].mean(0) for k in used])
        return centres if (np.bincount(_squares(held, centres).argmin(1)) < len(held)).all() else centres[:1]

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row is filed under."""
        out = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, held = waiting.pop()
            if self.children[node][0] < 0:
                out[held] = -1 - self.children[node][0]
            elif len(held):
                near = _squares(rows[held], self.centres[node]).argmin(1)
                waiting += [(child, held[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        queue, out = [(0.0, 0)], []
        while queue and len(out) < most:
            _, node = heapq.heappop(queue)
            while self.children[node][0] >= 0:
                far = _squares(query[None], self.centres[node])[0]
                best = int(far.argmin())
                for k, child in enumerate(self.children[node]):
                    if k != best:
                        heapq.heappush(queue, (float(far[k]), int(child)))
                node = self.children[node][best]
            out.append(int(-1 - self.children[node][0]))
        return out


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, recall: float = RECALL, queries: int = 200) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their ``k`` nearest in the sample."""
    filed = tree.leaf(sample)
    chosen = sample[np.random.default_rng(4).permutation(len(sample))[:queries]]
    nearest = np.argsort(_squares(chosen, sample), axis=1)[:, : k + 1]
    needed = []
    for query, near in zip(chosen, nearest, strict=True):
        place = {leaf: n for n, leaf in enumerate(tree.visits(query, tree.leaves), 1)}
        needed += [place[x] for x in filed[near[1:]]]
    return int(np.quantile(needed, recall, method="higher")) if needed else tree.leaves


def nearest(embeddings: DataFrame, queries: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", sample_rows: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds.

    Distances are Euclidean, in double precision.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (the distance); equal distances go
    to the smaller id.  With few vectors all are returned.

    Null and zero vectors, those with null or non-finite components, and rows
    without an id take no part.  Vectors of another length than the sample's
    first take no part either.  Equal vectors are searched once; a row that
    repeats an id is one candidate.  ``queries`` may use any column.
    """
    spark = embeddings.sparkSession
    held = usable(embeddings, id_column, vector_column)
    drawn = held.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    answer = "query_id long, rank int, vec_id long, score double"
    if not drawn.num_rows:
        return spark.createDataFrame([], answer)
    width = len(drawn["vector"][0])
    rows = drawn["vector"].combine_chunks()
    sample = vectors(rows.filter(pa.array(rows.value_lengths().to_numpy() == width)))
    tree = Tree(sample)
    most = calibrated_visits(tree, sample, k, recall)
    held = held.where(F.size("vector") == width)
    # of equal vectors only the smallest ids can be among the nearest
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = held.dropDuplicates(["id"]).withColumn("n", order).where(F.col("n") <= k + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = embeddings.where(queries).select(F.col(id_column).cast("long").alias("id")).join(held, "id").dropDuplicates(["id"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["ids"], batch["vector"], pa.array(tree.leaf(vectors(batch["vector"])))], ["ids", "vector", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, query in enumerate(vectors(batch["vector"]) if batch.num_rows else []):
                leaves = tree.visits(query, most)
                at = pa.array(np.full(len(leaves), n))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.arange(len(leaves) + 1, dtype=np.int32), batch["id"].take(at)), batch["vector"].take(at), pa.array(leaves, pa.int64())], ["ids", "vector", "leaf"])

    kind = held.schema["vector"].dataType.simpleString()
    filed = stored(distinct.mapInArrow(file, f"ids array<long>, vector {kind}, leaf long"), "filed")
    visits = stored(asked.select("id", "vector").mapInArrow(visit, f"ids array<long>, vector {kind}, leaf long"), "visits")
    count = lambda frame, name: frame.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    sizes = count(filed, "blocks").join(count(visits, "query_blocks"), "leaf")

    def dealt(frame: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("ids"), F.col(own)).cast("int")
        spread = frame.join(sizes, "leaf").withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        place = ("theirs", "mine") if query else ("mine", "theirs")
        return spread.select(F.xxhash64("leaf", *place).alias("part"), F.lit(query).alias("query"), "ids", "vector")

    met = dealt(filed, "blocks", "query_blocks", False).union(dealt(visits, "query_blocks", "blocks", True))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_parts(batches):
            table = table.combine_chunks()
            part, query = table["part"].to_numpy(), table["query"].to_numpy(zero_copy_only=False)
            values, ids = vectors(table["vector"].combine_chunks()), table["ids"].combine_chunks()
            cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                left, right = a + np.flatnonzero(query[a:b]), a + np.flatnonzero(~query[a:b])
                if not len(left) or not len(right):
                    continue
                rough = _squares(values[left], values[right])
                limit = np.partition(rough, min(k, len(right) - 1), axis=1)[:, min(k, len(right) - 1)]
                i, j = np.nonzero(rough <= limit[:, None] + 1e-6 * (1 + limit[:, None]))
                exact = np.sqrt(((values[left[i]] - values[right[j]]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(left[i])).flatten(), ids.take(pa.array(right[j])), pa.array(exact)], ["query_id", "ids", "score"])

    found = met.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "query_id long, ids array<long>, score double")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

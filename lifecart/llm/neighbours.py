"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits all vectors into leaves.  A query walks the
tree best bin first: a priority queue holds the branches seen so far, and the nearest is opened
next.  How many leaves a query visits is calibrated against exact neighbours in the sample; it
goes on where they hold too few rows.  Leaves are visited in waves, each a few times wider than the
last.  A wave takes along how far a query's worst answer is by then: leaves that lie beyond it are
passed over, and only nearer rows come back.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifecart.llm.storage import stored

#: Each wave reaches so many times as many leaves as the ones before it.
WIDER = 4


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector exists, is not zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0))


class Tree:
    """Centres of a hierarchical k-means tree; a node's children have consecutive numbers."""

    def __init__(self, sample: np.ndarray, leaf: int, branches: int = 8, rounds: int = 8):
        self.centres, self.children, self.sizes = [sample.mean(0)], [()], [len(sample)]
        open_nodes = [(0, sample)]
        while open_nodes:
            node, points = open_nodes.pop()
            if len(points) <= leaf:
                continue
            centres = points[np.linspace(0, len(points) - 1, branches).astype(int)]
            for _ in range(rounds):
                nearest = squared(points, centres).argmin(1)
                centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(branches)])
            nearest = squared(points, centres).argmin(1)
            held = [i for i in range(branches) if (nearest == i).any()]
            if len(held) < 2:
                continue
            self.children[node] = tuple(range(len(self.centres), len(self.centres) + len(held)))
            for i in held:
                open_nodes.append((len(self.centres), points[nearest == i]))
                self.centres.append(centres[i])
                self.children.append(())
                self.sizes.append(int((nearest == i).sum()))
        self.table = np.array(self.centres)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: down from the root to the nearest child."""
        at, found = [(0, np.arange(len(points)))], np.zeros(len(points), np.int64)
        while at:
            node, rows = at.pop()
            if not self.children[node] or not len(rows):
                found[rows] = node
                continue
            names = np.array(self.children[node])
            nearest = squared(points[rows], self.table[names]).argmin(1)
            at += [(int(name), rows[nearest == i]) for i, name in enumerate(names)]
        return found

    def leaves_near(self, point: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first walk opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            names = self.children[node]
            if not names:
                yield node
            for name, far in zip(names, ((self.table[list(names)] - point) ** 2).sum(1) if names else ()):
                heapq.heappush(queue, (float(far), name))

    def calibrate(self, sample: np.ndarray, nearest: int, recall: float, probes: int = 300) -> int:
        """Leaves to visit so that ``recall`` of the sample's exact neighbours are found."""
        leaf, needed = self.leaf_of(sample), []
        for row in np.unique(np.linspace(0, len(sample) - 1, probes).astype(int)):
            far = ((sample - sample[row]) ** 2).sum(1)
            far[row] = np.inf
            order = {name: i + 1 for i, name in enumerate(self.leaves_near(sample[row]))}
            needed += [order[int(leaf[i])] for i in np.argsort(far)[:min(nearest, len(sample) - 1)]]
        return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 10, recall: float = 0.99,
                       key: str = "vec_id", vector: str = "embedding", sample: int = 20_000,
                       leaf_rows: int = 500) -> DataFrame:
    """(query_id, rank, key, score): for each query the ``nearest`` rows by Euclidean distance.

    Candidates are all rows but the query's own; ties go to the smaller key; ``score`` is the
    exact distance of the original vectors in double precision.  Rows whose vector is null,
    zero, not finite somewhere or of another length than most take no part.  The tree is fitted
    on at most ``sample`` rows chosen by hash; every row is indexed.  Of rows with equal vectors
    only the ``nearest`` + 1 smallest keys can be among the answers, so the others are left out
    before the search, and equal queries are searched once.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    rows = usable(vectors.select(key, vector), vector)
    copies = Window.partitionBy(vector).orderBy(key)
    kept = stored(rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= nearest + 1)
                  .select(F.col(key).alias("id"), F.col(vector).alias("v")), "vectors")
    chosen = kept.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toPandas()["v"]
    if not len(chosen):
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")
    size = int(chosen.map(len).mode()[0])
    points = np.array([v for v in chosen if len(v) == size], np.float64)
    total = kept.count()
    tree = Tree(points, max(16, leaf_rows * len(points) // total))
    visits = tree.calibrate(points, nearest, recall)
    blocks = [max(1, -(-share * total // (len(points) * 20_000))) for share in tree.sizes]

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch.column("v")))
            block = np.arange(len(leaf)) % np.array(blocks)[leaf]
            far = np.sqrt(((matrix(batch.column("v")) - tree.table[leaf]) ** 2).sum(1))
            yield pa.record_batch([pa.array(leaf), pa.array(block), *batch.columns, pa.array(far)], names=["leaf", "block", "id", "v", "far"])

    right = F.size("v") == size
    shape = f"leaf bigint, block bigint, id {kind}, v {vectors.schema[vector].dataType.simpleString()}"
    placed = stored(kept.where(right).mapInArrow(place, f"{shape}, far double"), "leaves")
    held, radius = {}, {}
    for leaf, rows, far in placed.groupBy("leaf").agg(F.count("id"), F.max("far")).collect():
        held[leaf], radius[leaf] = rows, far * (1 + 1e-9)

    def leaves_for(point: np.ndarray) -> Iterator[int]:
        """The calibrated number of leaves, and more until they hold enough rows."""
        rows = 0
        for number, leaf in enumerate(tree.leaves_near(point)):
            if number >= visits and rows > nearest:
                return
            rows += held.get(leaf, 0)
            yield leaf

    def visit(first: int, last: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Send each query to its leaves number ``first`` to ``last`` that may hold something near enough."""
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stops = [(row, leaf, block) for row, (point, bound) in enumerate(zip(matrix(batch.column("v")), batch.column("bound").to_numpy()))
                         for leaf in islice(leaves_for(point), first, last)
                         if leaf in held and np.sqrt(((point - tree.table[leaf]) ** 2).sum()) - radius[leaf] <= bound
                         for block in range(blocks[leaf])]
                row, leaf, block = (pa.array(x, pa.int64()) for x in zip(*stops)) if stops else [pa.array([], pa.int64())] * 3
                yield pa.record_batch([leaf, block, *batch.take(row).columns], names=["leaf", "block", "id", "v", "bound"])
        return send

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        ids, points = there.column("id").combine_chunks(), matrix(there.column("v").combine_chunks())
        order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
        found = []
        for query, point, bound in zip(asked.column("id").to_pylist(), matrix(asked.column("v").combine_chunks()), asked.column("bound").to_pylist()):
            far = np.sqrt(((points - point) ** 2).sum(1))
            near = order[far[order] <= bound]
            best = near[np.argsort(far[near], kind="stable")[:nearest + 1]]
            found.append(pa.table({"query": pa.array([query] * len(best), ids.type), "id": ids.take(pa.array(best)), "score": far[best]}))
        return pa.concat_tables(found) if found else pa.table({"query": ids[:0], "id": ids[:0], "score": pa.array([], pa.float64())})

    asked = usable(queries.select(F.col(key).alias("query_id"), F.col(vector).alias("v")), "v").where(right)
    distinct = stored(asked.groupBy("v").agg(F.min("query_id").alias("id")), "queries")
    there, best = placed.drop("far").groupBy("leaf", "block"), Window.partitionBy("query").orderBy("score", "id")
    bounded, found, first, last = distinct.withColumn("bound", F.lit(float("inf"))), None, 0, 1
    while first < max(visits, 1):
        stops = bounded.select("id", "v", "bound").mapInArrow(visit(first, last if last < visits else None), f"{shape}, bound double")
        wave = stops.groupBy("leaf", "block").cogroup(there).applyInArrow(search, f"query {kind}, id {kind}, score double")
        wave = wave.union(found) if found else wave
        found = stored(wave.withColumn("at", F.row_number().over(best)).where(F.col("at") <= nearest + 1).drop("at"), "answers")
        worst = found.groupBy(F.col("query").alias("id")).agg(F.when(F.count("id") > nearest, F.max("score")).alias("worst"))
        bounded = distinct.join(worst, "id", "left").withColumn("bound", F.coalesce("worst", F.lit(float("inf"))))
        first, last = last, last * WIDER
    answers = (asked.join(distinct, "v").select("query_id", F.col("id").alias("query"))
               .join(found, "query").where(F.col("id") != F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= nearest)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

"""Nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is put into the leaf that
it reaches. A query walks the tree best bin first: a priority queue holds the
nodes seen so far by their distance, so leaves come in the order in which they
are likely to hold neighbours. How many of them to visit is calibrated: for some
queries the true neighbours are found by comparing all rows, and visits are
widened until the leaves visited hold the wanted share of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from claimguard.llm.vectors import finite, matrix, meet
from claimguard.session import shared_dir

_NEAREST = "query_id long, vec_id long, score double, leaf int"


@dataclass
class KMeansTree:
    """Nodes by number, the root first: centres, children (none: a leaf) and leaf numbers."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    @staticmethod
    def fit(sample: np.ndarray, branches: int, leaf_rows: int, seed: int) -> KMeansTree:
        """Splits the unit vectors of ``sample`` again and again into ``branches``
        groups by k-means, until a group has at most ``leaf_rows``."""
        rng, tree, centres = np.random.default_rng(seed), KMeansTree(np.zeros((0, 0))), [sample.mean(axis=0)]
        todo, leaves = [sample], 0
        for rows in todo:
            groups = _k_means(rows, branches, rng) if len(rows) > leaf_rows else []
            split = len(groups) > 1
            tree.children.append(list(range(len(todo), len(todo) + len(groups))) if split else [])
            tree.leaf.append(-1 if split else leaves)
            if split:
                todo += groups
                centres += [g.mean(axis=0) for g in groups]
            else:
                leaves += 1
        tree.centres = np.stack(centres)
        return tree

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every centre, less the vector's own length."""
        return (self.centres ** 2).sum(axis=1) - 2 * vectors @ self.centres.T

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the nearest centre at every node."""
        distance, node = self.distances(vectors), np.zeros(len(vectors), int)
        for n, children in enumerate(self.children):  # children come after their parent
            here = np.flatnonzero(node == n)
            if children and len(here):
                node[here] = np.array(children)[np.argmin(distance[here][:, children], axis=1)]
        return np.array(self.leaf)[node]

    def best_first(self, vectors: np.ndarray, visits: int) -> list[list[int]]:
        """The first ``visits`` leaves of each vector, best bin first."""
        out = []
        for distance in self.distances(vectors):
            queue, found = [(0.0, 0)], []
            while queue and len(found) < visits:
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (distance[child], child))
                else:
                    found.append(self.leaf[node])
            out.append(found)
        return out


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> list[np.ndarray]:
    """Groups of rows around at most ``k`` centres; equal rows stay together."""
    centres = np.unique(rows[rng.choice(len(rows), min(k, len(rows)), replace=False)], axis=0)
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        centres = np.stack([rows[near == i].mean(axis=0) for i in np.unique(near)])
    near = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
    return [rows[near == i] for i in np.unique(near)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of some rows to each query, nearest first, ties to the smaller id."""
    q, x = matrix(queries["embedding"]), matrix(rows["embedding"])
    found: list[tuple] = []
    if len(q) and len(x):
        ids, leaf, asked = (np.asarray(c) for c in (rows["vec_id"], rows["leaf"], queries["query_id"]))
        near = _unit(q) @ _unit(x).T
        near[asked[:, None] == ids] = -np.inf
        worst = np.partition(near, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
        for i, query in enumerate(asked):
            # Products of matrices differ in the last digits from block to block; equal vectors must score alike.
            close = np.flatnonzero((near[i] >= worst[i] - 1e-9) & np.isfinite(near[i]))
            score = (x[close] * q[i]).sum(axis=1) / (np.sqrt((x[close] ** 2).sum(axis=1)) * np.sqrt((q[i] ** 2).sum()))
            for j in np.lexsort((ids[close], -score))[:k]:
                found.append((int(query), int(ids[close[j]]), float(score[j]), int(leaf[close[j]])))
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int32()]
    return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], ["query_id", "vec_id", "score", "leaf"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(rows: DataFrame, is_query, k: int = 5, recall: float = 0.95, sample: int = 20_000, branches: int = 8, leaf_rows: int = 100,
            calibration: int = 200, seed: int = 42) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest rows
    found for every row where ``is_query`` holds, its own id excepted.

    ``rows`` have ``vec_id`` and ``embedding``, all of one length. Rows without an
    id, and vectors that are null, zero or hold null or non-finite components,
    take no part. Rows that share an id are each found, and repeated rows of a query ask once.
    The tree is fitted on ``sample`` rows and the number of leaves
    to visit on ``calibration`` queries, chosen by a hash; every row is indexed
    and every query asked. With fewer than ``k`` rows all are given; an empty
    table gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    vector = F.col("embedding").cast("array<double>")
    valid = rows.select(F.col("vec_id").cast("bigint"), vector.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(
        F.col("vec_id").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    drawn = valid.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    if not drawn.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = KMeansTree.fit(_unit(matrix(drawn["embedding"])), branches, leaf_rows, seed)

    def placed(batches):
        for b in batches:
            if b.num_rows:
                leaves = tree.leaves_of(_unit(matrix(b["embedding"])))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaves, pa.int32())], [*b.schema.names, "leaf"])

    indexed = valid.mapInArrow(placed, "vec_id long, embedding array<double>, asks boolean, leaf int").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    queries = indexed.filter("asks").select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"])

    some = queries.orderBy(F.xxhash64(F.lit(seed + 1), "query_id"), "query_id").limit(calibration).toArrow()
    if not some.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def compared(batches):
        for b in batches:
            yield from _nearest(some, pa.Table.from_batches([b]), k).to_batches()

    true = _top(indexed.select("vec_id", "embedding", "leaf").mapInArrow(compared, _NEAREST), k).select("query_id", "leaf").collect()
    order = dict(zip(some["query_id"].to_pylist(), tree.best_first(_unit(matrix(some["embedding"])), len(tree.leaf))))
    places = sorted(order[r.query_id].index(r.leaf) + 1 for r in true)
    visits = places[min(len(places) - 1, int(recall * len(places)))] if places else 1

    def walked(batches):
        for b in batches:
            if b.num_rows:
                leaves = tree.best_first(_unit(matrix(b["embedding"])), visits)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaves, pa.list_(pa.int32()))], [*b.schema.names, "leaves"])

    asked = queries.mapInArrow(walked, "query_id long, embedding array<double>, leaves array<int>").checkpoint()
    found = meet(indexed.select("vec_id", "embedding", "leaf", "row"), asked, asked.count(), lambda q, x: _nearest(q, x, k), _NEAREST)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")

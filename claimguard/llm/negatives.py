"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

Every node of the tree (a GNAT: Brin, "Near Neighbor Search in Large Metric
Spaces", 1995) has several split points, and a row goes to the nearest one. Each
split point keeps the range of its distances to the rows below itself and below
each of its siblings. A search for rows between two distances from an anchor
drops every sibling whose range such a row cannot reach, and compares the rows
of the leaves that are left. So results are exact, and only the work saved
depends on the data.

Scores are inner products of vectors rounded down to whole numbers, which
doubles hold exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from claimguard.llm.vectors import best_pairs, finite, matrix, meet
from claimguard.session import shared_dir

_SLACK = 1e-6  # of a distance: far above the rounding of square roots


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0))


@dataclass
class SplitTree:
    """Nodes by number, the root first: split points, children and, in leaves, the leaf's number.

    ``near`` and ``far`` bound the distances from split point i to all rows below child j."""

    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    near: dict[int, np.ndarray] = field(default_factory=dict)
    far: dict[int, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fit(sample: np.ndarray, branches: int, leaf_rows: int) -> SplitTree:
        """Split points lie far from each other: each is the row farthest from those before."""
        tree, todo, leaves = SplitTree(), [sample], 0
        for rows in todo:
            points = rows[:1]
            while len(rows) > leaf_rows and len(points) < branches:
                gap = _distances(rows, points).min(axis=1)
                if gap.max() == 0:
                    break
                points = np.vstack([points, rows[np.argmax(gap)]])
            split = len(points) > 1
            tree.points.append(points)
            tree.leaf.append(-1 if split else leaves)
            tree.children.append(list(range(len(todo), len(todo) + len(points))) if split else [])
            if split:
                side = np.argmin(_distances(rows, points), axis=1)
                todo += [rows[side == i] for i in range(len(points))]
            else:
                leaves += 1
        return tree

    def walk(self, vectors: np.ndarray):
        """The leaf of every vector, and at every inner node passed: its number, the
        distances to its split points and the child taken."""
        node, passed = np.zeros(len(vectors), int), []
        for n, children in enumerate(self.children):  # children come after their parent
            here = np.flatnonzero(node == n)
            if children and len(here):
                distance = _distances(vectors[here], self.points[n])
                side = np.argmin(distance, axis=1)
                node[here] = np.array(children)[side]
                passed.append((n, distance, side))
        return np.array(self.leaf)[node], passed

    def between(self, vector: np.ndarray, low: float, high: float) -> list[int]:
        """The leaves that may hold rows at a distance from ``low`` to ``high``."""
        found, todo = [], [0] if low <= high else []
        for n in todo:
            if not self.children[n]:
                found.append(self.leaf[n])
            elif n in self.near:
                d = _distances(vector[None, :], self.points[n])[0][:, None]
                slack = _SLACK * (1 + d)
                reached = (self.far[n] >= np.maximum(d - high, low - d) - slack) & (self.near[n] <= d + high + slack)
                todo += [c for c, ok in zip(self.children[n], reached.all(axis=0)) if ok]
        return found


def _learn_ranges(tree: SplitTree, indexed: DataFrame) -> None:
    """Ranges over all rows: one row for each node and pair of siblings reaches the driver."""
    def run(batches):
        for b in batches:
            out = []
            for n, distance, side in tree.walk(matrix(b["vector"]))[1] if b.num_rows else []:
                for j in np.unique(side):
                    d = distance[side == j]
                    out += [(n, i, int(j), float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(d.min(axis=0), d.max(axis=0)))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["node", "i", "j", "near", "far"])

    found = indexed.select("vector").mapInArrow(run, "node long, i long, j long, near double, far double")
    for r in found.groupBy("node", "i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        k = len(tree.children[r.node])
        tree.near.setdefault(r.node, np.full((k, k), np.inf))[r.i, r.j] = r.near
        tree.far.setdefault(r.node, np.full((k, k), -np.inf))[r.i, r.j] = r.far


def _scored(queries: pa.Table, rows: pa.Table, allowed, k: int) -> pa.Table:
    """The ``k`` best of the ``allowed`` rows for each query: the query's own
    columns but for its vector, then ``vec_id`` and ``score``."""
    kept = [c for c in queries.column_names if c in ("query_id", "positive_id", "positive_score")]
    if queries.num_rows and rows.num_rows:
        score, ids = matrix(queries["vector"]) @ matrix(rows["vector"]).T, np.asarray(rows["vec_id"])
        column = lambda name: np.asarray(queries[name])[:, None]
        same = column("label") == np.asarray(rows["label"])
        query, row = best_pairs(np.where(allowed(score, same, column) & (column("query_id") != ids), score, -np.inf), ids, k)
    else:
        score, ids, query, row = np.zeros((1, 1)), np.zeros(1, int), np.zeros(0, int), np.zeros(0, int)
    return pa.table([*(queries[c].take(pa.array(query)) for c in kept), pa.array(ids[row], pa.int64()), pa.array(score[query, row].astype(np.int64))],
                    [*kept, "vec_id", "score"])


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
                   sample: int = 20_000, branches: int = 8, leaf_rows: int = 200, seed: int = 42) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are its best-scoring other rows of the same label; for each, its
    first ``negatives`` rows of another label that score from ``low`` to ``high``
    percent of the positive. Components are multiplied by ``scale`` and rounded
    down; the score is the inner product; ties go to the smaller ``vec_id``.

    ``rows`` have ``vec_id``, ``embedding`` (all of one length) and ``label``. Rows without
    an id or label, and vectors that are null or hold null or non-finite
    components, take no part; a zero vector does. Repeated rows are found as often as they
    occur, but ask once. Too few rows give what there is; an empty table gives no rows. The tree is
    fitted on ``sample`` rows, its ranges are those of all rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    valid = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("int"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    drawn = valid.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not drawn.num_rows:
        return spark.createDataFrame([], result)
    tree = SplitTree.fit(matrix(drawn["vector"]), branches, leaf_rows)

    def placed(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(tree.walk(matrix(b["vector"]))[0], pa.int32())], [*b.schema.names, "leaf"])

    indexed = valid.mapInArrow(placed, "vec_id long, label int, vector array<double>, asks boolean, leaf int").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    _learn_ranges(tree, indexed)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    shortest, longest = indexed.agg(F.min(length), F.max(length)).first()
    data = indexed.select("vec_id", "label", "vector", "leaf", "row")
    anchors = indexed.filter("asks").select(F.col("vec_id").alias("query_id"), "label", "vector", F.array("leaf").alias("leaves")).dropDuplicates(["query_id", "label", "vector"])
    n = anchors.count()

    def reach(asking: DataFrame, least, most) -> DataFrame:
        """Adds the leaves that may hold rows scoring from ``least`` to ``most``."""
        def run(batches):
            for b in batches:
                vectors = matrix(b["vector"])
                leaves = []
                for q, s, t in zip(vectors, np.asarray(b["_least"]), np.asarray(b["_most"])):
                    size = (q ** 2).sum()  # the distance of a row: its and the anchor's lengths squared, less twice the score
                    leaves.append(tree.between(q, np.sqrt(max(size + shortest - 2 * t, 0)), np.sqrt(max(size + longest - 2 * s, 0))) if s <= t else [])
                yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array(leaves, pa.list_(pa.int32()))], [*b.schema.names[:-2], "leaves"])

        ready = asking.withColumns({"_least": least.cast("double"), "_most": most.cast("double")})
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asking.schema)
        return ready.mapInArrow(run, f"{schema}, leaves array<int>")

    # The anchor's own leaf gives a score that its last positive reaches at least.
    alike = lambda q, x: _scored(q, x, lambda score, same, column: same, positives)
    scored = "query_id long, vec_id long, score long"
    own = _first(meet(data, anchors, n, alike, scored), ["query_id"], positives).filter(F.col("rank") == positives).select("query_id", F.col("score").alias("_known"))
    everything = float(np.finfo(np.float32).max)
    asking = anchors.drop("leaves").join(own, "query_id", "left")
    bounded = reach(asking, F.coalesce(F.col("_known").cast("double"), F.lit(-everything)), F.lit(everything)).drop("_known")
    best = _first(meet(data, bounded, n, alike, scored), ["query_id"], positives).select(
        "query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    pairs = anchors.drop("leaves").join(best, "query_id")
    within = reach(pairs, F.col("positive_score") * low / 100, F.col("positive_score") * high / 100)
    hard = lambda q, x: _scored(q, x, lambda score, same, column: ~same & (low * column("positive_score") <= 100 * score) & (
        100 * score <= high * column("positive_score")), negatives)
    found = meet(data, within, n * positives, hard, "query_id long, positive_id long, positive_score long, vec_id long, score long")
    return _first(found, ["query_id", "positive_id"], negatives).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

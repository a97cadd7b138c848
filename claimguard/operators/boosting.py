"""Boosts many tree models over one table at the same time.

A search for good settings fits the same rows over and over. Up to
``ROWS_PER_TASK`` rows, a single Spark job deals the models over the tasks, and
each task fits its models to the end. With more rows the tasks share the rows,
and all models grow together: one Spark job for each tree level adds up, for every
model and open node, the residuals of the rows by feature and value bin, and
picks each node's best split. So the number of jobs is that of one model, the
driver sees one row for each node, and no task holds more than a batch of rows
and the sums of ``MAX_NODES`` nodes. Both ways give the same models.

The models are those of ``GBTClassifier``: trees of least squared error on the
residuals of the logistic loss, the first one on the labels -1 and 1 (Friedman,
"Greedy Function Approximation", 2001). Rows are sampled for each tree and
features for each node, by hashes. Residuals are rounded to 2^-20, so their sums are
exact and a model comes out the same however the rows are laid out, and
whichever models are fitted beside it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from claimguard.functions.workers import ship_by_value
from claimguard.operators.training import TreeParams
from claimguard.sources.parquet import is_complete, write_table

# Nodes whose sums are added up in one job; a level with more takes several jobs.
MAX_NODES = 4096
# Rows that one task may hold to fit a model by itself; some 25 MB for 100 features.
ROWS_PER_TASK = 100_000
# Rounds between two written copies of the models' margins. A stopped fit goes on from the last one.
KEEP_EVERY = 25
_GRID = float(1 << 20)


@dataclass(frozen=True)
class Candidate:
    """One model: its settings, and the fold that it must not learn from."""

    params: TreeParams
    held_fold: int


@dataclass
class Trees:
    """One tree of every model, as arrays (model, node); node 0 is the root.

    ``left`` is the left child, the right one follows it, and a leaf has 0."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @staticmethod
    def roots(models: int) -> Trees:
        return Trees(*(np.zeros((models, 1), kind) for kind in (np.int32, np.int32, np.int32, np.float64)))

    def widen(self, nodes: int) -> None:
        """Makes room for ``nodes`` nodes in every tree."""
        more = nodes - self.left.shape[1]
        if more > 0:
            for name, a in vars(self).items():
                setattr(self, name, np.pad(a, ((0, 0), (0, more))))

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row has reached in each model's tree."""
        model, row = np.arange(len(self.left))[:, None], np.arange(len(bins))[None, :]
        node = np.zeros((len(self.left), len(bins)), np.int32)
        while True:
            left = self.left[model, node]
            if not left.any():
                return node
            node = np.where(left > 0, left + (bins[row, self.feature[model, node]] > self.cut[model, node]), node)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _seed(*parts: int) -> np.uint64:
    out = np.array([0], np.uint64)
    for p in parts:
        out = _mixed(out ^ np.uint64(p + 0x9E3779B9))
    return out[0]


def value_cuts(rows: DataFrame, cols: list[str], bins: int = 32) -> list[np.ndarray]:
    """Per feature, at most ``bins - 1`` cuts halfway between neighbouring quantiles."""
    at = ", ".join(str(i / bins) for i in range(bins + 1))
    found = rows.agg(*[F.expr(f"percentile_approx(CAST(`{c}` AS DOUBLE), array({at}), 10000)") for c in cols]).first()
    cuts = []
    for quantiles in found:
        values = np.unique(np.array(quantiles or [], float))
        middle = (values[1:] + values[:-1]) / 2
        cuts.append(middle[:: max(1, -(-len(middle) // (bins - 1)))])
    return cuts


def _binned(rows: DataFrame, cols: list[str], cuts: list[np.ndarray], key: str, label: str, fold: str, models: int) -> DataFrame:
    """Rows with the bin of each value and a margin of 0 for each model.
    Missing values share the highest bin."""
    def run(frames):
        for pdf in frames:
            x = pdf[cols].to_numpy(float)
            out = pdf[["key", "hash", "label", "fold"]].copy()
            out["bins"] = list(np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.int16))
            out["margins"] = [np.zeros(models)] * len(pdf)
            yield out

    named = rows.select(F.col(key).alias("key"), F.xxhash64(key).alias("hash"), F.col(label).cast("int").alias("label"),
                        F.col(fold).cast("int").alias("fold"), *cols)
    return named.repartition("key").mapInPandas(run, "key string, hash long, label int, fold int, bins array<short>, margins array<double>")


@dataclass
class _Rounds:
    """What a task needs to bring rows up to date: all models' settings and the
    trees grown since the margins were last written."""

    models: list[Candidate]
    first: int
    grown: list[Trees]

    def margins(self, bins: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Margins (model, row) after the grown trees."""
        rate = np.array([m.params.learning_rate for m in self.models])
        out = margins.T.copy()
        for i, trees in enumerate(self.grown):
            value = trees.value[np.arange(len(rate))[:, None], trees.nodes_of(bins)]
            out += value if self.first + i == 0 else rate[:, None] * value
        return out


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.asarray(batch[c].flatten()).reshape(batch.num_rows, -1) for c in ("bins", "margins"))


def _residuals(done: _Rounds, batch: pa.RecordBatch | pa.Table, bins: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and residuals (model, row) for the next trees; a row that a model
    does not learn from weighs 0."""
    sign = 2.0 * np.asarray(batch["label"]) - 1
    round_ = done.first + len(done.grown)
    if round_ == 0:
        target = np.broadcast_to(sign, (len(done.models), len(sign)))
    else:
        target = 4 * sign / (1 + np.exp(np.minimum(2 * sign * done.margins(bins, margins), 700)))
    fold, hashes = np.asarray(batch["fold"]), np.asarray(batch["hash"]).view(np.uint64)
    weight = np.empty(target.shape)
    for i, m in enumerate(done.models):
        drawn = _mixed(hashes ^ _seed(m.params.seed, round_)) / 2.0 ** 64 < m.params.row_sample
        weight[i] = np.where(sign > 0, m.params.pos_weight or 1.0, 1.0) * (drawn & (fold != m.held_fold))
    return weight, np.round(target * _GRID) / _GRID


def _bin_sums(bins: np.ndarray, slot: np.ndarray, weight: np.ndarray, target: np.ndarray, slots: int, places: int) -> np.ndarray:
    """Weights, residuals and squared residuals of a model's rows by the slot of
    their node (-1: none) and the place of each of their bins."""
    rows = np.flatnonzero((slot >= 0) & (weight > 0))
    at = (slot[rows, None] * places + bins[rows]).ravel()
    w, t = weight[rows], target[rows]
    return np.stack([np.bincount(at, np.repeat(v, bins.shape[1]), slots * places) for v in (w, w * t, w * t * t)])


def _node_sums(done: _Rounds, trees: Trees, nodes: list[tuple[int, int]], offsets: np.ndarray):
    """A function of a task's rows that gives, per open node, the weights, residuals and
    squared residuals in each bin: the places ``at`` of filled bins and their ``sums``."""
    places = int(offsets[-1])
    slots = np.full(trees.left.shape, -1)
    of_model: dict[int, list[int]] = {}
    for model, node in nodes:
        slots[model, node] = len(of_model.setdefault(model, []))
        of_model[model].append(node)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {m: np.zeros((3, len(n) * places)) for m, n in of_model.items()}
        for batch in batches:
            if not batch.num_rows:
                continue
            bins, margins = _columns(batch)
            weight, target = _residuals(done, batch, bins, margins)
            reached = trees.nodes_of(bins)
            bins = bins + offsets[:-1]
            for m, sums in total.items():
                sums += _bin_sums(bins, slots[m][reached[m]], weight[m], target[m], len(of_model[m]), places)
        out = []
        for m, sums in total.items():
            for node, s in zip(of_model[m], sums.reshape(3, -1, places).swapaxes(0, 1)):
                filled = np.flatnonzero(s[0])
                if len(filled):
                    out.append((m, node, filled.astype(np.int32).tobytes(), s[:, filled].tobytes()))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["model", "node", "at", "sums"])

    return run


def _best_split(sums: np.ndarray, offsets: np.ndarray, allowed: np.ndarray) -> tuple:
    """Total weight, sum and squares of a node, and its best split: feature
    (-1: none helps), cut, and the same three figures of the left side."""
    at = np.flatnonzero(sums[0])
    feature = np.searchsorted(offsets, at, "right") - 1
    upto = np.cumsum(sums[:, at], axis=1)
    first = np.searchsorted(feature, feature)  # where each place's feature begins
    left = upto - np.where(first > 0, upto[:, first - 1], 0.0)
    total = upto[:, np.searchsorted(feature, feature[0], "right") - 1]
    right = total[:, None] - left
    usable = (right[0] > 0) & allowed[feature]
    gain = np.where(usable, left[1] ** 2 / left[0] + right[1] ** 2 / np.where(usable, right[0], 1.0), -np.inf) - total[1] ** 2 / total[0]
    best = int(np.argmax(gain))
    if not gain[best] > 1e-9 * total[0]:
        return (*total.tolist(), -1, 0, 0.0, 0.0, 0.0)
    return (*total.tolist(), int(feature[best]), int(at[best] - offsets[feature[best]]), *left[:, best].tolist())


class _Split(NamedTuple):
    """A node's total weight, sum and squares, and its best split (``_best_split``)."""

    model: int
    node: int
    w: float
    s: float
    q: float
    feature: int
    cut: int
    left_w: float
    left_s: float
    left_q: float


def _allowed(params: TreeParams, round_: int, node: int, features: int) -> np.ndarray:
    """The features drawn for a node."""
    rank = np.argsort(_mixed(np.arange(features, dtype=np.uint64) ^ _seed(params.seed, round_, node)))
    allowed = np.zeros(features, bool)
    allowed[rank[:int(np.ceil(params.feature_sample * features))]] = True
    return allowed


_SPLIT = "model long, node long, w double, s double, q double, feature long, cut long, left_w double, left_s double, left_q double"


def _best_splits(done: _Rounds, offsets: np.ndarray):
    """A function of all rows of ``_node_sums`` for some nodes that gives each one's best split."""
    round_, features = done.first + len(done.grown), len(offsets) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for m, node, at, part in zip(*(c.to_pylist() for c in batch.columns)):
                whole = total.setdefault((m, node), np.zeros((3, int(offsets[-1]))))
                whole[:, np.frombuffer(at, np.int32)] += np.frombuffer(part).reshape(3, -1)
        out = []
        for (m, node), whole in total.items():
            out.append((m, node, *_best_split(whole, offsets, _allowed(done.models[m].params, round_, node, features))))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], list(_Split._fields))

    return run


def _splits(state: DataFrame, tasks: int, done: _Rounds, trees: Trees, nodes: list[tuple[int, int]], offsets: np.ndarray) -> DataFrame:
    """The best split of every node. The sums of several tasks meet in a
    shuffle by node; those of a single one are whole already."""
    sums, best = _node_sums(done, trees, nodes, offsets), _best_splits(done, offsets)
    if tasks == 1:
        return state.mapInArrow(lambda batches: best(sums(batches)), _SPLIT)
    parts = state.mapInArrow(sums, "model long, node long, at binary, sums binary")
    return parts.repartition("model", "node").mapInArrow(best, _SPLIT)


def _grow(models: list[Candidate], splits_of: Callable[[Trees, list[tuple[int, int]]], list[_Split]]) -> Trees:
    """The next tree of every model, level by level; ``splits_of`` finds the best
    splits of some (model, node) pairs."""
    trees, used = Trees.roots(len(models)), [1] * len(models)
    open_nodes = [(m, 0) for m in range(len(models))]
    level = 0
    while open_nodes:
        found = []
        for i in range(0, len(open_nodes), MAX_NODES):
            found += splits_of(trees, open_nodes[i:i + MAX_NODES])
        level += 1
        splits = Counter(r.model for r in found if r.feature >= 0)
        trees.widen(max(n + 2 * splits[m] for m, n in enumerate(used)))
        open_nodes = []
        for r in sorted(found):
            trees.value[r.model, r.node] = r.s / r.w
            if r.feature < 0:
                continue
            left, used[r.model] = used[r.model], used[r.model] + 2
            trees.feature[r.model, r.node], trees.cut[r.model, r.node], trees.left[r.model, r.node] = r.feature, r.cut, left
            for child, w, s, q in ((left, r.left_w, r.left_s, r.left_q), (left + 1, r.w - r.left_w, r.s - r.left_s, r.q - r.left_q)):
                trees.value[r.model, child] = s / w
                # A node whose residuals are all alike needs no further look.
                if level < models[r.model].params.max_depth and q / w - (s / w) ** 2 > 1e-9:
                    open_nodes.append((r.model, child))
    return trees


def _moved_on(state: DataFrame, done: _Rounds) -> DataFrame:
    """The rows with their margins after the grown trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                now = done.margins(*_columns(batch))
                flat = pa.ListArray.from_arrays(np.arange(0, now.size + 1, len(now), dtype=np.int32), now.T.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], flat], batch.schema.names)

    return state.mapInArrow(run, state.schema)


def _fit(model: Candidate, rows: pa.Table, offsets: np.ndarray, rounds: list[int], deadline: float | None) -> Iterator[tuple[int, np.ndarray]]:
    """Fits one model on all of its rows and gives their margins after each of ``rounds``."""
    bins = np.asarray(rows["bins"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
    places, margins = bins + offsets[:-1], np.zeros((rows.num_rows, 1))
    for round_ in range(max(rounds)):
        if deadline is not None and time.time() > deadline:
            return
        weight, target = _residuals(_Rounds([model], round_, []), rows, bins, margins)

        def splits_of(trees: Trees, nodes: list[tuple[int, int]]) -> list[_Split]:
            slots = np.full(trees.left.shape[1], -1)
            slots[[n for _, n in nodes]] = np.arange(len(nodes))
            sums = _bin_sums(places, slots[trees.nodes_of(bins)[0]], weight[0], target[0], len(nodes), int(offsets[-1]))
            return [_Split(0, node, *_best_split(s, offsets, _allowed(model.params, round_, node, bins.shape[1])))
                    for (_, node), s in zip(nodes, sums.reshape(3, len(nodes), -1).swapaxes(0, 1)) if s[0].any()]

        margins = _Rounds([model], round_, [_grow([model], splits_of)]).margins(bins, margins).T
        if round_ + 1 in rounds:
            yield round_ + 1, margins[:, 0]


def _fit_apart(state: DataFrame, models: list[Candidate], offsets: np.ndarray, rounds: list[int], deadline: float | None) -> DataFrame:
    """``row``, its ``key``, ``label`` and ``fold``, and its ``margin`` under every
    ``model`` after each ``round``. A model that the deadline stops gives no rows."""
    def run(table: pa.Table) -> pa.Table:
        model = table["model"][0].as_py()
        fitted = list(_fit(models[model], table, offsets, rounds, deadline))
        parts = [table.select(["row", "key", "label", "fold", "model"]).append_column("round", pa.array(np.full(table.num_rows, r, np.int32)))
                 .append_column("margin", pa.array(m)) for r, m in (fitted if len(fitted) == len(rounds) else [])]
        return pa.concat_tables(parts) if parts else schema.empty_table()

    schema = pa.schema([("row", pa.int64()), ("key", pa.string()), ("label", pa.int32()), ("fold", pa.int32()), ("model", pa.int32()),
                        ("round", pa.int32()), ("margin", pa.float64())])
    copies = state.drop("margins").withColumn("row", F.monotonically_increasing_id()).withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(len(models) - 1))))
    return copies.repartitionByRange(len(models), "model").groupBy("model").applyInArrow(
        run, "row long, key string, label int, fold int, model int, round int, margin double")


def boost_together(rows: DataFrame, cols: list[str], models: list[Candidate], rounds: list[int], folder: str, key: str = "Provider",
                   label: str = "PotentialFraud", fold: str = "fold", deadline: float | None = None,
                   rows_per_task: int = ROWS_PER_TASK) -> dict[int, DataFrame] | None:
    """Fits all ``models`` and gives, for each number of ``rounds``, a table of
    ``key``, ``label``, ``fold`` and ``margins``: each row's log-odds over two
    under every model, in their order.

    A model learns from the rows outside its held fold; rows of the fold get
    margins all the same. Above ``rows_per_task`` rows, margins are written below ``folder``
    every ``KEEP_EVERY`` rounds, and a fit that was stopped goes on from there. After
    ``deadline`` (seconds since 1970) the fit stops and gives None. All models
    have the same bins, by the largest ``max_bins``. Without rows there are no
    margins.
    """
    ship_by_value(__name__)
    kept = lambda r: f"{folder}/round={r}"
    stops = sorted({*rounds, *range(0, max(rounds), KEEP_EVERY)})
    spark = rows.sparkSession
    cuts_at = f"{folder}/cuts"
    if not is_complete(spark, cuts_at):
        found = value_cuts(rows, cols, max(m.params.max_bins for m in models))
        spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(found)], "feature int, cuts array<double>").coalesce(1).write.mode("overwrite").parquet(cuts_at)
    cuts = [np.array(r.cuts) for r in spark.read.parquet(cuts_at).orderBy("feature").collect()]
    offsets = np.cumsum([0, *(len(c) + 1 for c in cuts)])
    if not is_complete(spark, kept(0)):
        write_table(_binned(rows, cols, cuts, key, label, fold, len(models)), kept(0))
    named = lambda table: table.select(F.col("key").alias(key), F.col("label").alias(label), "fold", "margins")
    n = spark.read.parquet(kept(0)).count()
    if 0 < n <= rows_per_task:
        apart = f"{folder}/apart"
        whole = lambda: is_complete(spark, apart) and spark.read.parquet(apart).count() == n * len(models) * len(set(rounds))
        if not whole():
            _fit_apart(spark.read.parquet(kept(0)), models, offsets, sorted(set(rounds)), deadline).write.mode("overwrite").parquet(apart)
            if not whole():
                return None
        in_order = F.sort_array(F.collect_list(F.struct("model", "margin")))["margin"].alias("margins")
        return {r: named(spark.read.parquet(apart).filter(F.col("round") == r).groupBy("row", "key", "label", "fold").agg(in_order)) for r in rounds}
    for start, stop in zip(stops, stops[1:]):
        if is_complete(spark, kept(stop)):
            continue
        state = spark.read.parquet(kept(start)).cache()
        tasks, done = state.rdd.getNumPartitions(), _Rounds(models, start, [])
        while start + len(done.grown) < stop:
            if deadline is not None and time.time() > deadline:
                state.unpersist()
                return None
            done.grown.append(_grow(models, lambda trees, nodes: _splits(state, tasks, done, trees, nodes, offsets).collect()))
        write_table(_moved_on(state, done), kept(stop))
        state.unpersist()
    return {r: named(spark.read.parquet(kept(r))) for r in rounds}

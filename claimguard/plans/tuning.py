"""Hyper-parameter search for the boosted-tree classifier.

The models of a search are fitted on the prepared provider table many at a time
(``boost_together``), so a search takes about as many Spark jobs as a few single
fits. The trials that were fitted together are appended to a trials table in the
shared folder when they finish, so a stopped search resumes without repeating
them; the best settings are then refitted as the model to keep.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import time
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.functions.numeric import zero_if_undefined
from claimguard.operators import training
from claimguard.operators.boosting import Candidate, boost_together
from claimguard.plans.claims import MERGE_INPUTS, input_dir
from claimguard.plans.modeling import KEY, LABEL, ensure_model, grouped_auc, stratified_folds
from claimguard.sources.parquet import is_complete, path_exists

TRAIN, TEST = 0, 1  # folds of a search that holds out the rows marked 'test'


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The prepared providers, held-out ones in fold 1, and the model's columns."""
    prepared = spark.read.parquet(ensure_model(spark, root, train=False).prepared)
    cols = [c for c in prepared.columns if c not in (KEY, LABEL, "split")]
    return prepared.withColumn("fold", F.when(F.col("split") == "test", TEST).otherwise(TRAIN)), cols


def _held_scores(table: DataFrame, models: list[Candidate]) -> DataFrame:
    """``model`` (its place), ``label`` and ``margin`` of the rows held out from each model."""
    held = F.array(*[F.lit(m.held_fold) for m in models])
    scores = table.select(F.col(LABEL).alias("label"), "fold", F.posexplode("margins").alias("model", "margin"))
    return scores.filter(F.get(held, F.col("model")) == F.col("fold")).select("model", "label", "margin")


def f1_by_model(scores: DataFrame) -> DataFrame:
    """F1 of the fraud class at probability > 0.5; 0 when undefined."""
    fraud, found = F.col("label") == 1, F.col("margin") > 0
    tp, other = F.count_if(fraud & found), F.count_if(fraud != found)
    return scores.groupBy("model").agg(zero_if_undefined(2 * tp, 2 * tp + other).alias("metric"))


def recall_by_model(scores: DataFrame) -> DataFrame:
    """Recall of the fraud class at probability > 0.5; 0 when there is none."""
    fraud = F.col("label") == 1
    return scores.groupBy("model").agg(zero_if_undefined(F.count_if(fraud & (F.col("margin") > 0)), F.count_if(fraud)).alias("metric"))


def auc_by_model(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve."""
    return grouped_auc(scores, "model", "label", "margin").withColumnRenamed("auc", "metric")


def _run_trials(rows: DataFrame, cols: list[str], trials: list[tuple[dict, Candidate]], schema: str, metric: str,
                measure: Callable[[DataFrame], DataFrame], path: str, together: int, deadline: float | None = None) -> DataFrame:
    """Fits and scores the trials that the table at ``path`` lacks, ``together``
    at a time, until the deadline. A trial is its row (``rounds`` among it or in
    its candidate) and its model; trials that differ only in ``rounds`` share one fit."""
    spark = rows.sparkSession
    finished = lambda: spark.read.schema(f"{schema}, {metric} double").parquet(f"{path}/trials/*") if path_exists(spark, f"{path}/trials") else None
    key = lambda row: json.dumps({k: v for k, v in row.items()}, sort_keys=True)
    names = [c.split()[0] for c in schema.split(", ")]
    before = finished()
    done = {key(r.asDict()) for r in before.select(*names).collect()} if before is not None else set()
    alike: dict[Candidate, list[dict]] = {}
    for row, model in trials:
        if key(row) not in done:
            alike.setdefault(model, []).append(row)
    left = list(alike)
    for i in range(0, len(left), together):
        models = left[i:i + together]
        tag = hashlib.sha1("".join(key(r) for m in models for r in alike[m]).encode()).hexdigest()[:12]
        wanted = {r: [(n, row) for n, m in enumerate(models) for row in alike[m] if row.get("rounds", m.params.rounds) == r]
                  for r in sorted({row.get("rounds", m.params.rounds) for m in models for row in alike[m]})}
        tables = boost_together(rows, cols, models, list(wanted), f"{path}/fits/{tag}", KEY, LABEL, deadline=deadline)
        if tables is None:
            break
        scored = None
        for r, of_round in wanted.items():
            settings = spark.createDataFrame([{"model": n, **row} for n, row in of_round], f"model int, {schema}")
            part = settings.join(measure(_held_scores(tables[r], models)), "model", "left").withColumnRenamed("metric", metric).drop("model")
            scored = part if scored is None else scored.unionByName(part)
        scored.coalesce(1).write.mode("overwrite").parquet(f"{path}/trials/{tag}")
    after = finished()
    return after if after is not None else spark.createDataFrame([], f"{schema}, {metric} double")


def _best_flag(trials: DataFrame, order_col: str, metric: str) -> DataFrame:
    """``best`` is true only for the first trial (in ``order_col``) with the highest metric."""
    top = trials.orderBy(F.col(metric).desc_nulls_last(), F.col(order_col).asc()).limit(1).select(
        F.col(order_col).alias("_best"))
    return trials.join(F.broadcast(top), F.col(order_col) == F.col("_best"), "left").withColumn(
        "best", F.col("_best").isNotNull()).drop("_best")


def _keep_best(result: DataFrame, path: str, rows: DataFrame, cols: list[str], params: Callable) -> DataFrame:
    """Refits the best trial's settings on ``rows`` and saves the model, once."""
    best = result.filter("best").first()
    if best is not None and not is_complete(rows.sparkSession, f"{path}/best_model/metadata"):
        training.train_classifier(rows, cols, params(best), LABEL).write().overwrite().save(f"{path}/best_model")
    return result


HOLDOUT_GRID = dict(max_depth=[4, 6, 8], learning_rate=[0.01, 0.1], row_sample=[0.6, 0.8], feature_sample=[0.6, 0.8])


def grid_search_holdout(spark: SparkSession, root: str, grid: dict | None = None, rounds: int = 100,
                        pos_weight: float = 8.5, parallelism: int = 24) -> DataFrame:
    """Hold-out AUC of every grid combination (trial 1.. in nesting order),
    with ``best`` for the first highest; refits the best on all labelled rows.
    ``parallelism`` models are fitted together."""
    grid = grid or HOLDOUT_GRID
    rows, cols = _prepared(spark, root)
    path = input_dir(spark, "grid_search_holdout", root, MERGE_INPUTS, json.dumps(grid, sort_keys=True), str(rounds))
    fit = lambda t: training.TreeParams(rounds, t["max_depth"], t["learning_rate"], t["row_sample"], t["feature_sample"], pos_weight)
    names = ["max_depth", "learning_rate", "row_sample", "feature_sample"]
    trials = [dict(trial=i, **dict(zip(names, c))) for i, c in enumerate(itertools.product(*[grid[n] for n in names]), start=1)]
    found = _run_trials(rows, cols, [(t, Candidate(fit(t), TEST)) for t in trials],
                        "trial int, max_depth int, learning_rate double, row_sample double, feature_sample double",
                        "auc", auc_by_model, path, parallelism)
    return _keep_best(_best_flag(found, "trial", "auc").orderBy("trial"), path, rows, cols, fit)


CV_GRID = dict(rounds=[100, 200], max_depth=[3, 5, 7], learning_rate=[0.01, 0.1, 0.3],
               row_sample=[0.8, 1.0], feature_sample=[0.8, 1.0])


def grid_search_cv(spark: SparkSession, root: str, grid: dict | None = None, k: int = 5,
                   parallelism: int = 180) -> DataFrame:
    """Mean five-fold recall of the fraud class (probability > 0.5) per grid
    combination on the training split; refits the best on all training rows.

    Boosting adds one tree after another, so the longest fit also holds the
    shorter ones. ``parallelism`` models are fitted together."""
    grid = grid or CV_GRID
    rows, cols = _prepared(spark, root)
    train = rows.filter(F.col("split") == "train").drop("fold").join(stratified_folds(spark, root).select(KEY, "fold"), KEY)
    path = input_dir(spark, "grid_search_cv", root, MERGE_INPUTS, json.dumps(grid, sort_keys=True), str(k))
    fit = lambda t, rounds=None: training.TreeParams(rounds or t["rounds"], t["max_depth"], t["learning_rate"], t["row_sample"], t["feature_sample"], None)
    names = ["rounds", "max_depth", "learning_rate", "row_sample", "feature_sample"]
    combos = [dict(combo=i, **dict(zip(names, c))) for i, c in enumerate(itertools.product(*[grid[n] for n in names]), start=1)]
    per_fold = _run_trials(train, cols, [({**t, "fold": f}, Candidate(fit(t, max(grid["rounds"])), f)) for t in combos for f in range(k)],
                           "combo int, rounds int, max_depth int, learning_rate double, row_sample double, feature_sample double, fold int",
                           "recall", recall_by_model, path, parallelism)
    mean = per_fold.groupBy("combo", *names).agg(F.avg("recall").alias("mean_recall"))
    result = _keep_best(_best_flag(mean, "combo", "mean_recall"), path, train, cols, fit)
    return result.orderBy("combo").select(*names, "mean_recall", "best")


SEARCH_SPACE = dict(max_depth=(3, 10), learning_rate=(0.01, 0.3), row_sample=(0.5, 1.0), feature_sample=(0.5, 1.0),
                    pos_weight=[5.0, 10.0, 15.0, 20.0])


def draw_trials(n: int, seed: int = 42, space: dict | None = None) -> list[dict]:
    """The first n settings of the seeded random search; trial i is always
    the i-th draw, whatever ran before."""
    s = space or SEARCH_SPACE
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        out.append(dict(
            trial=i,
            max_depth=int(rng.integers(s["max_depth"][0], s["max_depth"][1] + 1)),
            learning_rate=float(rng.uniform(*s["learning_rate"])),
            row_sample=float(rng.uniform(*s["row_sample"])),
            feature_sample=float(rng.uniform(*s["feature_sample"])),
            pos_weight=float(s["pos_weight"][int(rng.integers(len(s["pos_weight"])))]),
        ))
    return out


def budgeted_search(spark: SparkSession, root: str, n_trials: int = 50, timeout: float = 3600.0,
                    rounds: int = 100, seed: int = 42, parallelism: int = 50) -> DataFrame:
    """Random search for the best hold-out F1 (probability > 0.5), stopping
    at ``n_trials`` or ``timeout`` seconds; resumes from the trials table and
    refits the best settings. ``parallelism`` trials are fitted together; those
    still growing at the end of the time do not count."""
    rows, cols = _prepared(spark, root)
    path = input_dir(spark, "budgeted_search", root, MERGE_INPUTS, str(seed), str(rounds))
    began = f"{path}/began"  # the limit counts from the first start, however often the search is resumed
    if not is_complete(spark, began):
        spark.createDataFrame([(time.time(),)], "at double").write.mode("overwrite").parquet(began)
    deadline = spark.read.parquet(began).first().at + timeout
    fit = lambda t: training.TreeParams(rounds, t["max_depth"], t["learning_rate"], t["row_sample"], t["feature_sample"], t["pos_weight"])
    found = _run_trials(rows, cols, [(t, Candidate(fit(t), TEST)) for t in draw_trials(n_trials, seed)],
                        "trial int, max_depth int, learning_rate double, row_sample double, feature_sample double, pos_weight double",
                        "f1", f1_by_model, path, parallelism, deadline)
    result = _best_flag(found, "trial", "f1").orderBy("trial")
    return _keep_best(result, path, rows.filter(F.col("split") == "train"), cols, fit)

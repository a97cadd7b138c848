"""Models boosted together: equal to separate fits, whatever the layout, and as good as Spark's own."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimguard.operators import training
from claimguard.operators.boosting import Candidate, Trees, _best_split, boost_together
from claimguard.plans import tuning

COLS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    """600 made-up rows whose label follows from two columns, with some noise; fold 1 is held out."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 4))
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(600) < 0.05)).astype(int)
    data = [(f"P{i:04d}", int(y[i]), i % 3 // 2, *map(float, x[i])) for i in range(600)]
    return spark.createDataFrame(data, "Provider string, PotentialFraud int, fold int, a double, b double, c double, d double").cache()


def settings(rounds=6, depth=3, **kw):
    return training.TreeParams(rounds, depth, kw.get("rate", 0.3), kw.get("rows", 0.8), kw.get("features", 0.75), kw.get("weight", 2.0))


def margins(spark, rows, models, rounds, **options):
    folder = f"{spark.sparkContext.getCheckpointDir()}/boost-{uuid.uuid4().hex}"
    return {r: {x.Provider: x.margins for x in t.collect()} for r, t in boost_together(rows, COLS, models, rounds, folder, **options).items()}


def test_together_equals_apart_in_any_layout(spark, rows):
    models = [Candidate(settings(), 1), Candidate(settings(depth=5, features=1.0), 0), Candidate(settings(rate=0.1, weight=None), 7)]
    together = margins(spark, rows, models, [2, 6])
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "20000"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        spread = margins(spark, rows, models, [6])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert spread[6] == together[6]
    apart = margins(spark, rows, models[1:2], [2])
    assert {k: v[1] for k, v in together[2].items()} == {k: v[0] for k, v in apart[2].items()}


def test_models_dealt_over_tasks_equal_shared_rows(spark, rows):
    """A table that fits a task takes one job for all models, rounds and levels, and gives the same margins."""
    models = [Candidate(settings(), 1), Candidate(settings(depth=5, features=1.0), 0)]
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "20000"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        shared = margins(spark, rows, models, [2, 6], rows_per_task=0)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    spark.sparkContext.setJobGroup("dealt", "models dealt over tasks")
    dealt = margins(spark, rows, models, [2, 6])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("dealt")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert dealt == shared and len(jobs) < 30


def test_as_good_as_the_single_classifier(spark, rows):
    p = settings(rounds=15, depth=4, rows=1.0, features=1.0, weight=1.0)
    ours = sum((m[0] > 0) == (y == 1) for m, y in ((margins_[k], y) for margins_ in [margins(spark, rows, [Candidate(p, 1)], [15])[15]]
                                                   for k, y in rows.filter("fold = 1").select("Provider", "PotentialFraud").collect()))
    model = training.train_classifier(rows.filter("fold = 0"), COLS, p)
    theirs = training.predict_probability(model, rows.filter("fold = 1")).filter((F.col("Fraud_Probability") > 0.5) == (F.col("PotentialFraud") == 1)).count()
    assert ours > 0.8 * 200 and abs(ours - theirs) <= 0.04 * 200


def test_best_split_against_every_split():
    rng = np.random.default_rng(1)
    bins, target = rng.integers(0, 4, size=(30, 3)), rng.integers(-4, 5, size=30).astype(float)
    offsets = np.array([0, 4, 8, 12])
    sums = np.stack([[np.sum((bins[:, f] == b) * v) for f in range(3) for b in range(4)] for v in (np.ones(30), target, target ** 2)])
    w, s, q, feature, cut, *left = _best_split(sums, offsets, np.array([True, False, True]))
    error = {(f, c): sum(part.var() * len(part) for part in (target[bins[:, f] <= c], target[bins[:, f] > c]) if len(part)) for f in (0, 2) for c in range(3)}
    assert (w, s, q) == (30, target.sum(), (target ** 2).sum())
    assert error[feature, cut] == pytest.approx(min(error.values())) and left[0] == (bins[:, feature] <= cut).sum()


def test_rows_follow_their_splits():
    trees = Trees.roots(1)
    trees.widen(3)
    trees.feature[0, 0], trees.cut[0, 0], trees.left[0, 0] = 1, 2, 1
    assert trees.nodes_of(np.array([[9, 2], [0, 3]])).tolist() == [[1, 2]]


def test_metrics_of_models_match_single_ones(spark):
    data = [(0, 1, 0.5), (0, 1, -0.1), (0, 0, 0.2), (0, 0, -3.0), (1, 0, 1.0), (1, 0, -1.0)]  # made-up margins of two models
    scores = spark.createDataFrame(data, "model int, label int, margin double")
    of = lambda f: {r.model: r.metric for r in f(scores).collect()}
    assert of(tuning.f1_by_model) == {0: 0.5, 1: 0.0}
    assert of(tuning.recall_by_model) == {0: 0.5, 1: 0.0}
    assert of(tuning.auc_by_model) == {0: 0.75, 1: None}


def test_stops_at_the_deadline(spark, rows):
    folder = f"{spark.sparkContext.getCheckpointDir()}/boost-{uuid.uuid4().hex}"
    assert boost_together(rows, COLS, [Candidate(settings(), 1)], [6], folder, deadline=0.0) is None

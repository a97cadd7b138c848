"""Properties of the trained classifier and its explanations on a real folder."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimguard.plans import modeling


@pytest.fixture(scope="module")
def store(spark, sf001):
    return modeling.ensure_model(spark, sf001)


def test_run_row_metrics_in_range(spark, sf001, store):
    run = modeling.train_fraud_model(spark, sf001).first()
    for k in ("accuracy", "precision", "recall", "f1"):
        assert 0.0 <= run[k] <= 1.0
    assert run.n_train + run.n_test == modeling.labelled_features(spark, sf001).count()
    assert run.threshold == 0.05


def test_probabilities_and_save_load(spark, sf001, store):
    p = modeling.predict_probability(spark, sf001).collect()
    assert all(0.0 <= r.Fraud_Probability <= 1.0 for r in p)
    assert all(math.isclose(r.Fraud_Probability_Percent, 100 * r.Fraud_Probability) for r in p)
    model = PipelineModel.load(store.model)
    prepared = spark.read.parquet(store.prepared)
    again = {r.Provider: r.Fraud_Probability for r in
             modeling.training.predict_probability(model, prepared.repartition(3)).collect()}
    assert all(math.isclose(again[r.Provider], r.Fraud_Probability, abs_tol=1e-12) for r in p)


def test_shap_adds_up_to_log_odds(spark, sf001, store):
    contrib = modeling.tree_shap(spark, sf001)
    sums = contrib.groupBy("Provider").agg(F.sum("contribution").alias("s"), F.first("base_value").alias("b"))
    probs = modeling.predict_probability(spark, sf001).select("Provider", "Fraud_Probability")
    for r in sums.join(probs, "Provider").collect():
        p = min(max(r.Fraud_Probability, 1e-15), 1 - 1e-15)
        assert abs(r.b + r.s - math.log(p / (1 - p))) < 1e-6


def test_scored_row_does_not_depend_on_batch(spark, sf001, store):
    fitted = modeling.preprocessing.FittedPreprocessor.load(spark, store.preprocessor)
    feats = modeling.scoring_features(spark, sf001)
    whole = {r.Provider: r for r in fitted.transform(feats).collect()}
    first = feats.orderBy("Provider").limit(1)
    alone = fitted.transform(first).collect()
    assert alone and all(whole[r.Provider].asDict() == r.asDict() for r in alone), [
        {k: (v, whole[r.Provider][k]) for k, v in r.asDict().items() if v != whole[r.Provider][k]} for r in alone]


def test_history_last_round_matches_model(spark, sf001, store):
    h = modeling.training_history(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in h] == list(range(1, 101))
    hold = spark.read.parquet(store.holdout)
    y = [(r.PotentialFraud, r.Fraud_Probability) for r in hold.collect()]
    ll = -sum(math.log(p) if t == 1 else math.log(1 - p) for t, p in y) / len(y)
    assert math.isclose(h[-1].logloss, ll, rel_tol=1e-6)

"""Explanation and result operators: known answers with ties, nulls and unknown ids."""

from __future__ import annotations

import pytest

from claimguard.operators import explain
from claimguard.operators.preprocessing import clip_outliers, merged_sketches, value_sketches


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [("PRV1", 0.75, [1.0, -2.0, 2.0, 0.5]), ("PRV2", 0.4, [0.0, 0.0, 0.0, -3.0])]
    return spark.createDataFrame(rows, "Provider string, Fraud_Probability double, shap array<double>")


@pytest.fixture(scope="module")
def top(predictions):
    return explain.top_contributors(predictions, ["a", "b", "c", "d"]).cache()


def by_provider(df):
    return {r.Provider: tuple(r)[1:] for r in df.collect()}


def test_top_contributors_keep_sign_and_break_ties_by_name(top):
    names = by_provider(top.select("Provider", "Top1_Feature", "Top2_Feature", "Top3_Feature", "Top1_SHAP", "Fraud_Probability_Percent"))
    assert names == {"PRV1": ("b", "c", "a", -2.0, 75.0), "PRV2": ("d", "a", "b", -3.0, 40.0)}


def test_importance_ranks_mean_size(predictions):
    got = [tuple(r) for r in explain.shap_importance(predictions, ["a", "b", "c", "d"], k=3).orderBy("rank").collect()]
    assert got == [(1, "d", 1.75), (2, "b", 1.0), (3, "c", 1.0)]


def test_distinct_top_features(top):
    got = {r.rank_name: (r.features, r.n_features) for r in explain.distinct_top_features(top).collect()}
    assert got == {"1": (["b", "d"], 2), "2": (["a", "c"], 2), "3": (["a", "b"], 2), "all": (["a", "b", "c", "d"], 4)}


def test_values_and_descriptions(spark, top):
    own = spark.createDataFrame([("PRV1", 7, None, "text")], "Provider string, b int, c double, a string")
    glossary = spark.createDataFrame([("b", "About b"), ("d", "About d")], "feature_name string, description string")
    values = explain.attach_actual_values(top, own).select("Provider", "Top1_ActualValue", "Top2_ActualValue", "Top3_ActualValue")
    assert by_provider(values) == {"PRV1": (7.0, None, None), "PRV2": (None, None, None)}
    texts = by_provider(explain.describe_top_features(top, glossary).select("Provider", "Top_Descriptions"))
    missing = explain.NO_DESCRIPTION
    assert texts == {"PRV1": (["About b", missing, missing],), "PRV2": (["About d", missing, "About b"],)}


@pytest.fixture(scope="module")
def results(spark):
    rows = [("PRV1", 0.75, 75.0, "x_Reimbursement_Amt", "n", None, [1234.5, 2.0, None], ["one", "two", "three"], 1000.0, 0.25, 4, 1234.5, 300, "D1"),
            ("PRV2", 0.70, 70.0, "n", "n", "n", [None, None, None], ["one", "two", "three"], None, None, 0, 0.0, 0, None),
            ("PRV3", 0.405, 40.5, "n", "n", "n", [1.0, 1.0, 1.0], ["one", "two", "three"], 1.0, 1.0, 1, 5.0, 80, "D2")]
    flat = [(*r[:6], *r[6], *r[7:]) for r in rows]
    return spark.createDataFrame(flat, (
        "Provider string, Fraud_Probability double, Fraud_Probability_Percent double, Top1_Feature string, Top2_Feature string, Top3_Feature string, "
        "Top1_ActualValue double, Top2_ActualValue double, Top3_ActualValue double, Top_Descriptions array<string>, "
        "Avg_allocated_Amount_Per_Provider double, perc_allocated_used double, TotalClaims int, Provider_Insurance_Claim_Reimbursement_Amt double, "
        "Bene_Age_Sum long, ClmDiagnosisCode_1_Most_Frequent string")).selectExpr(
        "*", "Avg_allocated_Amount_Per_Provider AS Avg_InscClaimAmtReimbursed_Per_Provider", "Avg_allocated_Amount_Per_Provider AS Avg_Deductible_Amt_Paid_Per_Provider").cache()


def test_clipping_moves_outliers_to_the_bounds(spark):
    values = spark.createDataFrame([(float(i),) for i in range(101)] + [(None,)], "x double")
    got = [r.x for r in clip_outliers(values, ["x"], 0.1, 0.9).collect()]
    assert (min(x for x in got if x is not None), max(x for x in got if x is not None), got.count(None)) == (10.0, 90.0, 1)


def test_clipping_bounds_come_from_the_fitted_rows(spark):
    n = 20_000
    halves = [spark.range(i * n // 2, (i + 1) * n // 2).selectExpr("double(id) AS x", "double(NULL) AS y") for i in range(2)]
    fitted = merged_sketches(*[value_sketches(h, ["x", "y"]) for h in halves])
    new = spark.createDataFrame([(-5.0, 1.0), (1e9, 2.0), (n / 2, None), (None, 4.0)], "x double, y double")
    got = clip_outliers(new, ["x", "y"], fitted=fitted).collect()
    low, high = got[0].x, got[1].x
    assert abs(low - 0.01 * n) < 0.005 * n and abs(high - 0.99 * n) < 0.005 * n  # ranks within half a percent
    assert [r.x for r in got[2:]] == [n / 2, None] and [r.y for r in got] == [1.0, 2.0, None, 4.0]

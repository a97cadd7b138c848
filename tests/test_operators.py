"""Known answers for code checks, preparation, metrics and ordering."""

from __future__ import annotations

import math

from pyspark.sql import functions as F, types as T

from claimguard.operators import metrics, ordering, preprocessing, quality, sampling


def test_code_validation_counts(spark):
    dx = spark.createDataFrame([("038.9",), ("0389",), ("V58.69",)], "diagnosis_code string")
    pr = spark.createDataFrame([("01.23",)], "procedure_code string")
    claims = spark.createDataFrame(
        [("C1", "0389", " V58.69 ", "v5869", "XXXX", None, "0123")],
        "ClaimID string, d1 string, d2 string, d3 string, d4 string, d5 string, p1 string",
    )
    r = quality.code_validation_report(claims, dx, pr, ["d1", "d2", "d3", "d4", "d5"], ["p1"]).first()
    assert (r.valid_diagnoses, r.invalid_diagnoses, r.diagnosis_catalog_codes) == (2, 3, 2)
    assert (r.valid_procedures, r.invalid_procedures, r.procedure_catalog_codes) == (1, 0, 1)
    s = quality.code_validation_report(claims, dx, pr, ["d1", "d2", "d3", "d4", "d5"], ["p1"], skip_blank=True).first()
    assert s.invalid_diagnoses == 2


def test_normalize_keeps_case_and_strips_tabs(spark):
    from claimguard.functions.codes import normalize_code

    df = spark.createDataFrame([("\tV58.69\n",), ("v58.69",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_code("c")).collect()] == ["V5869", "v5869", ""]


def test_validation_does_not_multiply_on_duplicate_catalogue_codes(spark):
    cat = spark.createDataFrame([("038.9", "a"), ("038.9", "b")], "diagnosis_code string, long_description string")
    occ = spark.createDataFrame([("C1", 1, "0389")], "ClaimID string, slot int, code string")
    out = quality.validate_codes(occ, cat, "diagnosis_code").collect()
    assert len(out) == 1 and out[0].status == "both"


def test_impute_and_scale(spark):
    df = spark.createDataFrame([("P1", 1.0, 10, 0), ("P2", None, 2, 0), ("P3", 3.0, None, 1)],
                               "Provider string, x double, Race_mode int, PotentialFraud int")
    fitted = preprocessing.fit_preprocessor(df, prune="none", categorical=["Race_mode"], add_ratios=False)
    assert fitted.means["x"] == 2.0
    out = {r.Provider: r for r in fitted.transform(df).collect()}
    assert math.isclose(out["P1"].x, -1.224745, rel_tol=1e-6) and out["P2"].x == 0.0
    assert math.isclose(out["P3"].x, 1.224745, rel_tol=1e-6)
    assert (out["P1"].Race_mode, out["P2"].Race_mode, out["P3"].Race_mode) == (1, 0, 2)
    unseen = spark.createDataFrame([("P9", 1.0, 7, 0)], df.schema)
    assert fitted.transform(unseen).first().Race_mode == 2


def test_preprocessor_save_and_load(spark, tmp_path):
    df = spark.createDataFrame([("P1", 1.0, "a", 0), ("P2", None, "b", 1)],
                               "Provider string, x double, State_mode string, PotentialFraud int")
    fitted = preprocessing.fit_preprocessor(df, prune="none", categorical=["State_mode"], add_ratios=False)
    fitted.save(spark, str(tmp_path / "state"))
    loaded = preprocessing.FittedPreprocessor.load(spark, str(tmp_path / "state"))
    assert sorted(map(tuple, loaded.transform(df).collect())) == sorted(map(tuple, fitted.transform(df).collect()))


PAIRS = [(1, 0.9), (0, 0.7), (1, 0.5), (0, 0.5), (1, 0.05), (0, 0.04), (0, 0.01)]


def _scores(spark):
    return spark.createDataFrame(PAIRS, "label int, score double")


def test_auc_exact(spark):
    r = metrics.roc_auc(_scores(spark)).first()
    assert math.isclose(r.auc, 17 / 24) and (r.positives, r.negatives) == (3, 4)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc(df).first().auc is None


def test_confusion_inclusive_and_strict(spark):
    c = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(_scores(spark), 0.05, True).collect()}
    assert (c[(1, 1)], c[(0, 1)], c[(1, 0)], c[(0, 0)]) == (3, 2, 0, 2)
    s = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(_scores(spark), 0.05, False).collect()}
    assert (s[(1, 1)], s[(0, 1)], s[(1, 0)], s[(0, 0)]) == (2, 2, 1, 2)


def test_best_threshold(spark):
    r = metrics.best_threshold(_scores(spark)).first()
    assert math.isclose(r.threshold, 0.1) and math.isclose(r.f1, 4 / 7)
    assert math.isclose(r.auc, 17 / 24)


def test_precision_recall_curve_ends_and_monotone(spark):
    rows = metrics.precision_recall_curve(_scores(spark)).collect()
    end = [r for r in rows if r.threshold is None]
    assert len(end) == 1 and (end[0].precision, end[0].recall) == (1.0, 0.0)
    pts = sorted([r for r in rows if r.threshold is not None], key=lambda r: r.threshold)
    assert all(a.recall >= b.recall for a, b in zip(pts, pts[1:]))
    assert len(pts) == 6


def test_with_rank_matches_sorted_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("v"), F.col("id"))
    ranked = ordering.with_rank(df, [F.col("v").desc(), F.col("id").asc()], "r", partitions=5).collect()
    expect = sorted(((r.v, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    got = [(r.v, r.id) for r in sorted(ranked, key=lambda r: r.r)]
    assert got == expect and sorted(r.r for r in ranked) == list(range(1, 501))


def test_running_totals(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(50)], "s double, n int")
    out = ordering.with_running_totals(df, [F.col("s").asc()], ["n"], partitions=4).collect()
    assert all(r.cum_n == int(r.s) + 1 for r in out)


def test_stratified_split_is_exact_and_stable(spark):
    df = spark.createDataFrame([(f"PRV{i:05d}", int(i % 10 == 0)) for i in range(100)],
                               T.StructType([T.StructField("Provider", T.StringType()), T.StructField("PotentialFraud", T.IntegerType())]))
    a = {r.Provider: r.split for r in sampling.stratified_split(df).collect()}
    b = {r.Provider: r.split for r in sampling.stratified_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    test = [p for p, s in a.items() if s == "test"]
    assert len(test) == 20 and sum(1 for p in test if int(p[3:]) % 10 == 0) == 2


def test_random_split_depends_only_on_key(spark):
    df = spark.createDataFrame([(f"PRV{i:05d}", 0) for i in range(2000)], "Provider string, PotentialFraud int")
    a = {r.Provider: r.split for r in sampling.random_split(df).collect()}
    b = {r.Provider: r.split for r in sampling.random_split(df.filter("Provider < 'PRV01000'")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.2) < 3 * math.sqrt(0.2 * 0.8 / len(a))


def test_folds_balanced(spark):
    df = spark.createDataFrame([(f"PRV{i:05d}", int(i % 4 == 0)) for i in range(103)], "Provider string, PotentialFraud int")
    rows = sampling.stratified_folds(df).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in rows if r.PotentialFraud == cls and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_codebook_orders_and_formats_values(spark):
    df = spark.createDataFrame([(36000.0, 1, "b"), (12345678.0, 2, "B"), (-3.0, None, "a"), (0.5, 10, "b")],
                               "amt double, n int, t string")
    rows = {r.column_name: r for r in quality.codebook(df).collect()}
    assert rows["amt"].examples == ["-3.0", "0.5", "36000.0", "12345678.0"]
    assert rows["n"].examples == ["1", "2", "10"] and rows["n"].distinct_values == 3
    assert rows["t"].examples == ["B", "a", "b"] and [r.position for r in sorted(rows.values(), key=lambda r: r.position)] == [1, 2, 3]

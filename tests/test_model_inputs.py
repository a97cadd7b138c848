"""The model follows its inputs, and only them."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from claimguard import session
from claimguard.operators import cleaning, features, training
from claimguard.plans import claims, modeling
from claimguard.sources.tables import table_path


def test_changed_labels_give_new_prepared_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "data")
    shutil.copytree(sf001, root)
    first = modeling.preprocess_provider_features(spark, root)
    assert modeling.preprocess_provider_features(spark, root).inputFiles() == first.inputFiles()
    kept = first.limit(20).select("Provider")
    fewer = spark.read.parquet(table_path(sf001, "provider_labels")).join(kept, "Provider", "left_semi").toPandas()
    (tmp_path / "data" / "provider_labels.parquet").chmod(0o644)
    fewer.to_parquet(table_path(root, "provider_labels"))
    assert {r.Provider for r in modeling.preprocess_provider_features(spark, root).collect()} == {r.Provider for r in kept.collect()}


def test_a_provider_scores_the_same_alone(spark, sf001):
    with_patients = claims.claims_with_patients_table(spark, sf001)
    ids = with_patients.select("Provider").filter("Provider IS NOT NULL").distinct()
    one = ids.agg(F.min("Provider").alias("Provider"))
    every = modeling.scoring_frame(with_patients, ids, F.lit(5.0)).join(one, "Provider", "left_semi").first()
    alone = modeling.scoring_frame(with_patients, one, F.lit(5.0)).collect()
    assert alone == [every]


def test_wide_claims_are_written_once(spark, sf001, tmp_path):
    """Labelled claims are read from the table that also serves other providers, and features are kept."""
    root = str(tmp_path / "data")
    shutil.copytree(sf001, root)
    merged = claims.merged_claims_table(spark, root)
    assert merged.inputFiles() and set(merged.inputFiles()) == set(claims.claims_with_patients_table(spark, root).inputFiles())
    first, again = (set(claims.provider_feature_frame(spark, root).inputFiles()) for _ in range(2))
    assert first == again and not first & set(merged.inputFiles())


def test_partitions_follow_the_size_of_the_inputs(spark, sf001, monkeypatch):
    """A larger input gives more tasks, not larger ones; the session's own settings come back."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 10_000)
    seen = []

    def build():
        seen.append(int(spark.conf.get(name)))
        return spark.range(1)

    claims.cached_table(spark, "partitions_of_a_test", sf001, ["outpatient"], build)
    assert seen == [-(-os.path.getsize(table_path(sf001, "outpatient")) // 10_000)] and seen[0] > int(before)
    assert spark.conf.get(name) == before


def test_features_come_from_slim_claims(spark, sf001):
    """The claims that features are made of lack unused columns, but no row and no value."""
    slim, whole = claims.feature_claims_table(spark, sf001), claims.merged_claims_table(spark, sf001)
    assert set(slim.columns) == {"kind", *features.INPUT_COLUMNS}
    same = whole.select(slim.columns)
    assert slim.count() == whole.count() and not slim.exceptAll(same).count()
    everyone = claims.feature_claims_table(spark, sf001, labelled=False)
    assert not everyone.exceptAll(claims.claims_with_patients_table(spark, sf001).select(everyone.columns)).count()


def test_scored_providers_have_the_features_of_whole_claims(spark, sf001):
    mean = claims.provider_feature_frame(spark, sf001).select(F.avg("Provider_Insurance_Claim_Reimbursement_Amt")).scalar()
    whole = modeling.scoring_frame(claims.claims_with_patients_table(spark, sf001), modeling.valid_scoring_ids(spark, sf001), mean)
    got = modeling.scoring_features(spark, sf001)
    assert got.count() and sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))


def test_row_order_does_not_change_the_model(spark):
    rows = spark.range(300).select(F.format_string("P%03d", "id").alias("Provider"), (F.col("id") % 7).cast("double").alias("x"),
                                   F.pmod(F.xxhash64("id"), F.lit(100)).cast("double").alias("y"), (F.col("id") % 3 == 0).cast("int").alias("PotentialFraud"))
    params = training.TreeParams(rounds=5)
    scored = []
    for df in (rows, rows.orderBy(F.desc("y")).repartition(5)):
        model = training.train_classifier(df, ["x", "y"], params)
        scored.append({r.Provider: r.Fraud_Probability for r in training.predict_probability(model, rows).collect()})
    assert scored[0] == scored[1]


def test_auc_per_group(spark):
    rows = [(g, y, s) for g in (1, 2, 3) for y, s in ((1, 0.9), (0, 0.4), (1, 0.4), (0, 0.1 * g), (0, 0.95))]
    got = {r.g: round(r.auc, 9) for r in modeling.grouped_auc(spark.createDataFrame(rows, "g int, y int, s double"), "g", "y", "s").collect()}
    pairs = lambda g: [(p > n) + 0.5 * (p == n) for h, y, p in rows if h == g and y for k, z, n in rows if k == g and not z]
    assert got == {g: round(sum(pairs(g)) / 6, 9) for g in (1, 2, 3)}


def test_most_frequent_codes(spark):
    df = spark.createDataFrame([(1, 5), (1, 4), (2, 4), (3, 5), (3, 6)], "a int, b int")
    assert modeling.most_frequent(df, ["a", "b"], 2) == {"a": [1, 3], "b": [4, 5]}


def test_stages_join_without_sorting_the_claims(spark, sf001):
    """Patients that fit a task's memory are looked up there; before, both sides were sorted."""
    no_broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(no_broadcast)
    spark.conf.set(no_broadcast, "-1")
    try:
        with session.partitions_for(spark, [table_path(sf001, "outpatient")]):
            joined = spark.range(1000).join(spark.range(100), "id")
            assert len(joined.collect()) == 100
            plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(no_broadcast, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_physicians_are_counted_by_role_and_overall(spark):
    """A missing physician and one written as '0' are the same filled value (made-up claims)."""
    rows = [("P", "A", None, "0"), ("P", "A", "0", None), ("P", "B", "A", None)]
    made = spark.createDataFrame(rows, "Provider string, AttendingPhysician string, OperatingPhysician string, OtherPhysician string")
    others = {c for c, _ in features._VALUE_KEYS}
    counts = features.value_counts(made.withColumns({c: F.lit(None).cast("string") for c in others}))
    assert {(r.feature, r.sval): r.n for r in counts.collect()} == {
        ("AttendingPhysician", "A"): 2, ("AttendingPhysician", "B"): 1, ("OperatingPhysician", "0"): 1, ("OperatingPhysician", "A"): 1,
        ("OtherPhysician", "0"): 1, ("AttendingPhysician_filled", "A"): 2, ("AttendingPhysician_filled", "B"): 1,
        ("OperatingPhysician_filled", "0"): 2, ("OperatingPhysician_filled", "A"): 1, ("OtherPhysician_filled", "0"): 3,
        ("AnyPhysician", "A"): 3, ("AnyPhysician", "B"): 1, ("AnyPhysician", "0"): 5}


def test_newest_records_by_patient(spark):
    """Made-up records: claim B moves to another patient and back, C moves for good, D comes twice."""
    rows = [("A", "p1", 1, "x"), ("A", "p1", 2, "y"), ("B", "p1", 1, "x"), ("B", "p2", 2, "y"), ("B", "p1", 3, "z"),
            ("C", "p1", 1, "x"), ("C", None, 2, "y"), ("C", "p3", 4, None), ("C", "p1", 3, "y"), ("D", "p2", 5, "x"), ("D", "p2", 5, "x")]
    raw = spark.createDataFrame(rows, "ClaimID string, BeneID string, received_at int, code string")
    several = cleaning.several_owners(raw, "BeneID")
    assert {r.ClaimID for r in several.collect()} == {"B", "C"}
    newest = cleaning.latest_version_by_owner(raw, "BeneID", several)
    assert newest.columns == raw.columns
    assert sorted(newest.collect()) == sorted(cleaning.latest_version(raw).collect())


def test_claims_are_shuffled_once_to_meet_their_patients(spark, sf001, tmp_path):
    raw = cleaning.working_columns(spark.read.parquet(table_path(sf001, "outpatient")), ["BeneID", "ClaimID", "Provider"])
    cleaning.several_owners(raw, "BeneID").write.parquet(str(tmp_path / "several"))
    newest = cleaning.latest_version_by_owner(raw, "BeneID", spark.read.parquet(str(tmp_path / "several")))
    patients = spark.read.parquet(table_path(sf001, "beneficiary")).select("BeneID").repartition("BeneID").hint("merge")
    plan = newest.join(patients, "BeneID")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(BeneID") == 2  # one for each side

"""End-to-end jobs: stage hand-over as CSV, and raw tables to results."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.operators import cleaning, explain, features, merging, preprocessing, quality, sampling, shap, training
from claimguard.plans.claims import MERGE_INPUTS, clean_outpatient_frame, input_dir
from claimguard.plans.modeling import RUN_COLUMNS, SCORING_INPUTS, evaluate_run, scoring_frame
from claimguard.schemas import DIAGNOSIS_SLOTS, PROCEDURE_SLOTS
from claimguard.session import partitions_for
from claimguard.sources.csv import csv_sink, read_csv_text
from claimguard.sources.parquet import is_complete, path_exists
from claimguard.sources.tables import read_raw, table_path


def export_clean_claims_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes clean outpatient claims as headed CSV parts and reads them back as text."""
    folder = out or input_dir(spark, "clean_outpatient_csv", root, ["outpatient"])
    csv_sink(clean_outpatient_frame(spark, root), folder, "csv")
    return read_csv_text(spark, folder)


STAGES = [
    "clean_inpatient_claims", "clean_outpatient_claims", "clean_beneficiaries", "clean_provider_labels",
    "merge_claims", "provider_feature_table", "preprocess_provider_features", "train_fraud_model",
    "score_unlabelled_providers", "explain_provider_scores", "provider_results_table", "code_validation_report",
]


INPUTS = [*SCORING_INPUTS, "diagnosis_catalog", "procedure_catalog", "feature_glossary"]


class Run:
    """One run's folder: every stage writes ``<run>/<stage>``; a stage whose
    folder is committed is skipped when the run is resumed."""

    def __init__(self, spark: SparkSession, base: str, run_id: str):
        self.spark, self.base, self.run_id = spark, base, run_id
        self.folder = f"{base}/run={run_id}"

    def path(self, stage: str) -> str:
        return f"{self.folder}/{stage}"

    def stage(self, name: str, build) -> DataFrame:
        p = self.path(name)
        if not is_complete(self.spark, p):
            build().withColumn("run_id", F.lit(self.run_id)).write.mode("overwrite").parquet(p)
        return self.spark.read.parquet(p).drop("run_id")


def _current_run(spark: SparkSession, base: str) -> str:
    """Resumes the last unfinished run, or starts a new one."""
    marker = f"{base}/current"
    if path_exists(spark, marker):
        row = spark.read.parquet(marker).first()
        if row is not None and not is_complete(spark, f"{base}/run={row.run_id}/summary"):
            return row.run_id
    run_id = uuid.uuid4().hex[:16]
    spark.createDataFrame([(run_id,)], "run_id string").write.mode("overwrite").parquet(marker)
    return run_id


def raw_to_results(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Runs every stage from raw tables to the results table and code report;
    one row per stage with the row count of its written table."""
    base = base or input_dir(spark, "raw_to_results", root, INPUTS)
    if path_exists(spark, f"{base}/current"):
        last = spark.read.parquet(f"{base}/current").first()
        if last is not None and is_complete(spark, f"{base}/run={last.run_id}/summary"):
            return spark.read.parquet(f"{base}/run={last.run_id}/summary").select("stage", "rows")
    run = Run(spark, base, _current_run(spark, base))
    key, label = "Provider", "PotentialFraud"

    claim_tables = [table_path(root, t) for t in MERGE_INPUTS]
    with partitions_for(spark, claim_tables):
        inp = run.stage("clean_inpatient_claims", lambda: cleaning.clean_inpatient(read_raw(spark, root, "inpatient")))
        outp = run.stage("clean_outpatient_claims", lambda: cleaning.clean_outpatient(read_raw(spark, root, "outpatient")))
        bene = run.stage("clean_beneficiaries", lambda: cleaning.clean_beneficiary(read_raw(spark, root, "beneficiary")))
        labels = run.stage("clean_provider_labels", lambda: cleaning.clean_labels(read_raw(spark, root, "provider_labels")))
        merged = run.stage("merge_claims", lambda: merging.merge_claims(inp, outp, bene, labels))
        feats = run.stage("provider_feature_table", lambda: features.provider_features(merged))

    def prepare():
        labelled = feats.filter(F.col(label).isNotNull())
        split = sampling.stratified_split(labelled.select(key, label), 0.2, 42).select(key, "split")
        f = labelled.join(split, key)
        fitted = preprocessing.fit_preprocessor(f.filter(F.col("split") == "train"), prune="default")
        fitted.save(spark, f"{run.folder}/preprocessor")
        return fitted.transform(f)

    prepared = run.stage("preprocess_provider_features", prepare)
    cols = [c for c in prepared.columns if c not in (key, label, "split")]
    model_path = f"{run.folder}/model"

    def train():
        model = training.train_classifier(prepared.filter(F.col("split") == "train"), cols, training.FINAL, label)
        model.write().overwrite().save(model_path)
        holdout = training.predict_probability(PipelineModel.load(model_path),
                                               prepared.filter(F.col("split") == "test"))
        return evaluate_run(prepared, holdout).select(*RUN_COLUMNS)

    run.stage("train_fraud_model", train)
    fitted = preprocessing.FittedPreprocessor.load(spark, f"{run.folder}/preprocessor")
    model = PipelineModel.load(model_path)

    def scoring_features():
        ids = quality.validate_provider_ids(read_raw(spark, root, "scoring_providers"))
        ids = ids.filter("valid").select(F.col("trimmed").alias(key)).distinct()
        with_patients = merging.join_beneficiary(merging.combine_claims(inp, outp, disjoint=True), bene)
        mean = feats.select(F.avg("Provider_Insurance_Claim_Reimbursement_Amt")).scalar()
        return scoring_frame(with_patients, ids, mean)

    with partitions_for(spark, claim_tables):
        scoring = run.stage("scoring_features", scoring_features)

    def score():
        scored = training.predict_probability(model, fitted.transform(scoring))
        return scored.select(key, "Fraud_Probability", "Fraud_Probability_Percent",
                             (F.col("Fraud_Probability") > 0.05).cast("int").alias("predicted"))

    run.stage("score_unlabelled_providers", score)

    def explain_scores():
        ens = shap.ensemble_from_model(spark, training.gbt_stage(model))
        s = shap.shap_frame(fitted.transform(scoring), ens, cols, [key])
        s = s.withColumn("Fraud_Probability", 1 / (1 + F.exp(-F.col("log_odds"))))
        return explain.top_contributors(s, cols, "shap", key, 3)

    predictions = run.stage("explain_provider_scores", explain_scores)

    def results():
        with_values = explain.attach_actual_values(predictions, features.ratio_features(scoring))
        described = explain.describe_top_features(with_values, read_raw(spark, root, "feature_glossary"))
        return described.join(scoring, key, "left")

    run.stage("provider_results_table", results)
    run.stage("code_validation_report", lambda: quality.code_validation_report(
        merged, read_raw(spark, root, "diagnosis_catalog"), read_raw(spark, root, "procedure_catalog"),
        DIAGNOSIS_SLOTS, PROCEDURE_SLOTS))

    rows = [(s, spark.read.parquet(run.path(s)).count()) for s in STAGES]
    summary = spark.createDataFrame(rows, "stage string, rows bigint").withColumn("run_id", F.lit(run.run_id))
    summary.coalesce(1).write.mode("overwrite").parquet(f"{run.folder}/summary")
    return spark.read.parquet(f"{run.folder}/summary").select("stage", "rows")

"""Jobs for those who follow up the scores: case files, how early the model would
have recognised fraud, and providers tied to known fraud by their physicians."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.functions.numeric import sum_or_zero
from claimguard.operators import cleaning, features, merging, preprocessing, training
from claimguard.operators.history import known_at, with_replacement
from claimguard.operators.network import linked_risk
from claimguard.plans.audit import claim_audit_findings
from claimguard.plans.claims import MERGE_INPUTS, cached_table, clean_beneficiary_frame, clean_labels_frame, combine_claims, input_dir
from claimguard.plans.modeling import KEY, LABEL, SCORING_INPUTS, ensure_model, explain_provider_scores, score_unlabelled_providers, stratified_split
from claimguard.plans.timeline import claims_during_stay
from claimguard.schemas import PHYSICIAN_ROLES
from claimguard.sources.parquet import is_complete, write_table
from claimguard.sources.tables import read_raw

QUARTERS = ["2009-04-01", "2009-07-01", "2009-10-01", "2010-01-01"]
_CASE = ("Provider string, Fraud_Probability double, reasons array<struct<feature:string,contribution:double>>, "
         "findings array<struct<ClaimID:string,finding:string,amount:double>>, finding_claims bigint, finding_amount double")


def case_files(scores: DataFrame, reasons: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per scored provider with the model's reasons and the provider's
    suspicious claims. ``findings`` has Provider, ClaimID, finding and the claim's amount."""
    by_claim = findings.groupBy("Provider", "ClaimID", "amount").agg(F.collect_set("finding").alias("kinds"))
    named = F.transform("kinds", lambda k: F.struct(F.col("ClaimID"), k.alias("finding"), F.col("amount")))
    per_provider = by_claim.groupBy("Provider").agg(
        F.array_sort(F.flatten(F.collect_list(named))).alias("findings"), F.count(F.lit(1)).alias("finding_claims"), F.sum("amount").alias("finding_amount"))
    nothing = F.array().cast("array<struct<ClaimID:string,finding:string,amount:double>>")
    return scores.join(reasons, "Provider", "left").join(per_provider, "Provider", "left").select(
        "Provider", "Fraud_Probability", "reasons", F.coalesce("findings", nothing).alias("findings"),
        F.coalesce("finding_claims", F.lit(0)).cast("bigint").alias("finding_claims"), F.coalesce("finding_amount", F.lit(0.0)).alias("finding_amount"))


def investigation_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes one JSON document for each scored provider (``Provider=<id>/``) and
    reads them back: probability, reasons, and suspicious claims."""
    scores = score_unlabelled_providers(spark, root).select("Provider", "Fraud_Probability")
    top = [F.struct(F.col(f"Top{i}_Feature").alias("feature"), F.col(f"Top{i}_SHAP").alias("contribution")) for i in (1, 2, 3)]
    reasons = explain_provider_scores(spark, root).select("Provider", F.array(*top).alias("reasons"))
    during = claims_during_stay(spark, root).select("Provider", "ClaimID", F.lit("during_stay").alias("finding")).distinct()
    found = claim_audit_findings(spark, root).select("Provider", "ClaimID", "finding").unionByName(during).join(scores.select("Provider"), "Provider", "left_semi")
    amounts = combine_claims(spark, root, ["ClaimID", "InscClaimAmtReimbursed"]).select("ClaimID", F.col("InscClaimAmtReimbursed").alias("amount"))
    folder = out or input_dir(spark, "investigation_files", root, SCORING_INPUTS)
    cases = case_files(scores, reasons, found.join(amounts, "ClaimID", "left"))
    cases.repartition("Provider").write.mode("overwrite").partitionBy("Provider").json(folder)
    return spark.read.schema(_CASE).json(folder).select(
        "Provider", "Fraud_Probability", "reasons", "findings", "finding_claims", "finding_amount")


def claim_versions_table(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every labelled provider's claims with its patient, cached:
    the columns that features need, and when a newer version took its place."""
    def build():
        versions = lambda table: with_replacement(read_raw(spark, root, table))
        claims = cleaning.typed_inpatient(versions("inpatient"), "replaced_at").unionByName(
            cleaning.typed_outpatient(versions("outpatient"), "replaced_at"), allowMissingColumns=True)
        merged = merging.join_beneficiary(claims, clean_beneficiary_frame(spark, root)).join(clean_labels_frame(spark, root), KEY)
        return merged.select(*features.INPUT_COLUMNS, "received_at", "replaced_at")

    return cached_table(spark, "claim_versions", root, MERGE_INPUTS, build)


def features_at(versions: DataFrame, date: str, providers: DataFrame) -> DataFrame:
    """The rows of ``providers`` in the provider feature table from the claim
    records that had arrived before a date."""
    known = known_at(versions, date)
    total = "Provider_Insurance_Claim_Reimbursement_Amt"
    mean = known.groupBy(KEY).agg(sum_or_zero("InscClaimAmtReimbursed").cast("double").alias(total)).select(F.avg(total)).scalar()
    return features.provider_features(known.join(providers, KEY, "left_semi"), mean_reimbursement=mean, all_claims=known)


def score_history(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """Each hold-out provider's probability under the saved model from the claims
    known at past dates, and at last from all of them.

    The claims are put together with their patients once for all dates. Each date is kept
    in its own folder, so a stopped job goes on with the dates that are left."""
    store = ensure_model(spark, root)
    fitted, model = preprocessing.FittedPreprocessor.load(spark, store.preprocessor), PipelineModel.load(store.model)
    arrivals = [read_raw(spark, root, t).select(F.max(F.unix_micros("received_at"))).first()[0] for t in ("inpatient", "outpatient")]
    newest = max((a for a in arrivals if a is not None), default=None)
    end = [] if newest is None else [str(dt.date(1970, 1, 1) + dt.timedelta(days=newest // 86_400_000_000 + 1))]
    as_of = sorted({*(QUARTERS if dates is None else dates), *end})
    held = stratified_split(spark, root).filter("split = 'test'").select(KEY)
    folder = input_dir(spark, "score_history", root, MERGE_INPUTS, store.model)
    for date in as_of:
        if not is_complete(spark, f"{folder}/{date}"):
            known = write_table(features_at(claim_versions_table(spark, root), date, held), f"{folder}/features/{date}")
            scored = training.predict_probability(model, fitted.transform(known)).select(KEY, LABEL, "Fraud_Probability")
            scored.join(known.select(KEY, F.col("TotalClaims").cast("bigint")), KEY).select(
                F.lit(date).cast("date").alias("as_of"), KEY, F.col(LABEL).cast("int"), "TotalClaims", "Fraud_Probability").write.mode("overwrite").parquet(f"{folder}/{date}")
    return spark.read.parquet(*[f"{folder}/{date}" for date in as_of])


def linked_provider_risk(spark: SparkSession, root: str) -> DataFrame:
    """How closely shared physicians tie each provider to known fraudulent ones,
    labelled or not. A seed without any physician keeps its start."""
    claims = combine_claims(spark, root).filter("Provider IS NOT NULL").select("Provider", *PHYSICIAN_ROLES)
    named = claims.select(F.col("Provider").alias("a"), F.explode(F.array_distinct(F.array(*PHYSICIAN_ROLES))).alias("b")).filter("b IS NOT NULL")
    providers = claims.select("Provider").distinct().join(clean_labels_frame(spark, root).select("Provider", LABEL), "Provider", "left").checkpoint()
    seeds = providers.filter(F.col(LABEL) == 1).select(F.col("Provider").alias("a"))
    scores = linked_risk(named.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")), seeds)
    alone = F.when(F.col(LABEL) == 1, 0.15 / F.greatest(providers.filter(F.col(LABEL) == 1).select(F.count(F.lit(1))).scalar(), F.lit(1))).otherwise(0.0)
    return providers.join(scores.withColumnRenamed("a", "Provider"), "Provider", "left").select("Provider", LABEL, F.coalesce("score", alone).alias("score"))

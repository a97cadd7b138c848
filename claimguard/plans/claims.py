"""Jobs from raw claim tables to clean, merged claims and provider features.

Each ``*_frame`` function returns a lazy DataFrame over a data folder
``root`` holding the raw tables as ``<name>.parquet``; jobs that hand a stage
over write it as Parquet (to ``out``, or to a stable folder under the
session's shared folder) and return the written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.operators import cleaning, features, merging
from claimguard.schemas import CLEAN_INPATIENT_COLUMNS, CLEAN_OUTPATIENT_COLUMNS, MERGED_COLUMNS
from claimguard.session import input_signature, partitions_for, work_dir
from claimguard.sources.parquet import is_complete, write_table
from claimguard.sources.tables import read_raw, table_path

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ frames

def clean_inpatient_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_inpatient(read_raw(spark, root, "inpatient"))


def clean_outpatient_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_outpatient(read_raw(spark, root, "outpatient"))


def clean_beneficiary_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_beneficiary(read_raw(spark, root, "beneficiary"))


def clean_labels_frame(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_labels(read_raw(spark, root, "provider_labels"))


def merged_claims_frame(spark: SparkSession, root: str, labels: DataFrame | None = None) -> DataFrame:
    """Merged claims; ``labels`` (Provider, PotentialFraud) defaults to the clean label table."""
    return merging.merge_claims(
        clean_inpatient_frame(spark, root),
        clean_outpatient_frame(spark, root),
        clean_beneficiary_frame(spark, root),
        labels if labels is not None else clean_labels_frame(spark, root),
    )


MERGE_INPUTS = ["inpatient", "outpatient", "beneficiary", "provider_labels"]


def input_dir(spark: SparkSession, name: str, root: str, tables: list[str], *settings: str) -> str:
    """A folder for one job over the present files of ``tables``: changed
    inputs get another one, so nothing kept from older data is used again."""
    return work_dir(spark, name, root, input_signature(spark, [table_path(root, t) for t in tables]), *settings)


def cached_table(spark: SparkSession, name: str, root: str, tables: list[str], build) -> DataFrame:
    """A table written once for its inputs to the shared folder and read back.
    Its shuffles have as many partitions as the inputs need."""
    path = input_dir(spark, name, root, tables)
    if not is_complete(spark, path):
        with partitions_for(spark, [table_path(root, t) for t in tables]):
            build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _claims_by_patient(spark: SparkSession, root: str, columns: list[str] | None) -> DataFrame:
    """The rows of ``combine_claims`` dealt out by patient, ready to be joined to the patients;
    with ``columns``, only those of them that claims have."""
    def newest(name: str, of_kind: list[str], typed) -> DataFrame:
        wanted = [c for c in of_kind if columns is None or c in columns]
        raw = cleaning.working_columns(read_raw(spark, root, name), wanted)
        several = cached_table(spark, f"{name}_of_several_patients", root, [name], lambda: cleaning.several_owners(raw, "BeneID"))
        return typed(cleaning.latest_version_by_owner(raw, "BeneID", several), columns=wanted)

    return merging.combine_claims(newest("inpatient", CLEAN_INPATIENT_COLUMNS, cleaning.typed_inpatient),
                                  newest("outpatient", CLEAN_OUTPATIENT_COLUMNS, cleaning.typed_outpatient), disjoint=True)


def _labelled_and_other_claims(spark: SparkSession, root: str, name: str = "claims_with_patients", columns: list[str] | None = None) -> DataFrame:
    """Clean claims of both kinds with their clean patients, cached; ``_listed``
    tells whether the label table has the provider.

    The claim de-duplication and the patient join run once per input, and these wide
    rows (or only the ``columns`` wanted of them) are written once; both the labelled
    merge and the scoring of unlabelled providers start here.
    """
    def build():
        with_patients = merging.join_beneficiary(_claims_by_patient(spark, root, columns), clean_beneficiary_frame(spark, root))
        labels = clean_labels_frame(spark, root).select("Provider", "PotentialFraud", F.lit(True).alias("_listed"))
        labelled = with_patients.join(labels, "Provider", "left")
        return labelled if columns is None else labelled.select(*columns, "_listed")

    return cached_table(spark, name, root, MERGE_INPUTS, build)


def claims_with_patients_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean claims of both kinds joined to their clean patients, whatever the provider."""
    return _labelled_and_other_claims(spark, root).drop("PotentialFraud", "_listed")


def merged_claims_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged claims, read from the claims written once to the shared folder.

    Jobs fan out from this table into several aggregations; reading it (with
    column pruning) is much cheaper than re-running the claim de-duplication
    and joins per aggregation.
    """
    return _labelled_and_other_claims(spark, root).filter("_listed").select(*MERGED_COLUMNS)


def feature_claims_table(spark: SparkSession, root: str, labelled: bool = True) -> DataFrame:
    """The merged claims with only the columns that provider features are made of.

    Half of a claim's codes and dates are of no use there, so they are neither sorted
    nor joined nor written. Without ``labelled``, claims of all providers, and no label.
    """
    table = _labelled_and_other_claims(spark, root, "feature_claims", ["kind", *features.INPUT_COLUMNS])
    return table.filter("_listed").drop("_listed") if labelled else table.drop("PotentialFraud", "_listed")


def provider_feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """One row per labelled provider with claims: Provider, PotentialFraud and the
    features. Written once, since splits, scores and reports each read it several times."""
    return cached_table(spark, "provider_features", root, MERGE_INPUTS, lambda: features.provider_features(feature_claims_table(spark, root)))


# -------------------------------------------------------------------- jobs

def _out(spark: SparkSession, name: str, root: str, out: str | None) -> str:
    return out or work_dir(spark, name, root)


def clean_inpatient_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean inpatient claims, written as Parquet.

    Logs how many newest claim versions were dropped for lacking a provider
    or an amount.
    """
    from pyspark.sql import Observation

    seen = Observation("clean_inpatient")
    raw = read_raw(spark, root, "inpatient")
    written = write_table(cleaning.clean_inpatient(raw, seen), _out(spark, "clean_inpatient", root, out))
    m = seen.get
    log.info("clean_inpatient: dropped %d of %d claims lacking Provider or InscClaimAmtReimbursed",
             m.get("dropped", 0), m.get("claims", 0))
    return written


def clean_outpatient_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean outpatient claims, written as Parquet."""
    return write_table(clean_outpatient_frame(spark, root), _out(spark, "clean_outpatient", root, out))


def clean_beneficiaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean patients, written as Parquet."""
    return write_table(clean_beneficiary_frame(spark, root), _out(spark, "clean_beneficiary", root, out))


def clean_provider_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean provider labels, written as Parquet."""
    return write_table(clean_labels_frame(spark, root), _out(spark, "clean_labels", root, out))


def merge_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged claim-level table, written as Parquet (to ``out``, or the shared
    merged-claims table that provider jobs read)."""
    if out is None:
        return merged_claims_table(spark, root)
    return write_table(merged_claims_frame(spark, root), out)


def combine_claims(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Both clean claim kinds in one table, matched on every shared column; with
    ``columns``, only those of them that claims have."""
    wanted = lambda of_kind: [c for c in of_kind if columns is None or c in columns]
    return merging.combine_claims(
        cleaning.clean_inpatient(read_raw(spark, root, "inpatient"), columns=wanted(CLEAN_INPATIENT_COLUMNS)),
        cleaning.clean_outpatient(read_raw(spark, root, "outpatient"), columns=wanted(CLEAN_OUTPATIENT_COLUMNS)), disjoint=True)


def provider_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The provider feature table: key, label and every provider feature."""
    return provider_feature_frame(spark, root)


# ------------------------------------------------------ feature sub-tables

def _merged_features(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return provider_feature_frame(spark, root).select("Provider", *cols)


def provider_numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sum, mean, sample deviation, max and min of claim length, stay and deductible."""
    m = feature_claims_table(spark, root)
    return m.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(*features.numeric_stats_aggs())


def provider_annual_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and max over claims of the patients' annual amounts."""
    m = feature_claims_table(spark, root)
    return m.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(*features.annual_stats_aggs())


def provider_chronic_rates(spark: SparkSession, root: str) -> DataFrame:
    """Claims and share of claims whose patient has each chronic condition."""
    m = feature_claims_table(spark, root)
    return m.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(*features.chronic_rate_aggs())


def provider_diagnosis_counts(spark: SparkSession, root: str) -> DataFrame:
    """Claims carrying an admit code and each of the first three diagnosis codes."""
    m = feature_claims_table(spark, root)
    return m.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(*features.code_count_aggs())


def _value_block(spark: SparkSession, root: str, name: str, wanted: list[str]) -> DataFrame:
    # Written, since its counts of single values need as many partitions as the claims.
    # The filled physician role has a value on every claim, so no provider drops out.
    return cached_table(spark, name, root, MERGE_INPUTS, lambda: features.value_block(
        feature_claims_table(spark, root), wanted={*wanted, f"{features.PHYSICIAN_ROLES[0]}_filled"}))


def provider_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct diagnosis, procedure, physician and gender values per provider."""
    return _value_block(spark, root, "provider_distinct_counts", features.DISTINCT_COUNT_COLUMNS).select("Provider", *[f"{c}_nunique" for c in features.DISTINCT_COUNT_COLUMNS])


def provider_demographic_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent patient race, state and county per provider."""
    return _value_block(spark, root, "provider_demographic_modes", features.DEMOGRAPHIC_COLUMNS).select("Provider", *[f"{c}_mode" for c in features.DEMOGRAPHIC_COLUMNS])


def provider_top_codes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent admit and first three diagnosis codes per provider."""
    return _value_block(spark, root, "provider_top_codes", features.CODE_COUNT_COLUMNS).select(
        "Provider", *[f"{c}_Most_Frequent" for c in features.CODE_COUNT_COLUMNS]
    )


def provider_top_physicians(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent physician per role, a missing physician counting as '0'."""
    return _value_block(spark, root, "provider_top_physicians", [f"{c}_filled" for c in features.PHYSICIAN_ROLES]).select(
        "Provider", *[f"{c}_Most_Frequent" for c in features.PHYSICIAN_ROLES]
    )


def provider_physicians_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Distinct physicians per role, a missing physician counting as '0'."""
    return _value_block(spark, root, "provider_physicians_by_role", [f"{c}_filled" for c in features.PHYSICIAN_ROLES]).select("Provider", *[f"{c}_Count" for c in features.PHYSICIAN_ROLES])


def provider_physician_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct physicians over all roles, a missing physician counting as '0'."""
    return _value_block(spark, root, "provider_physician_count", ["AnyPhysician"]).select("Provider", "Prv_Physician_Count")


def beneficiary_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: budget and summed deductibles and reimbursements over merged claims."""
    return features.beneficiary_amounts(feature_claims_table(spark, root))


def provider_budget_averages(spark: SparkSession, root: str) -> DataFrame:
    """Claim-weighted averages of patients' budgets, deductibles, reimbursements, and budget use."""
    m = feature_claims_table(spark, root)
    alloc = (
        m.filter(F.col("Provider").isNotNull())
        .groupBy("Provider")
        .agg(F.avg(F.col("IPAnnualReimbursementAmt") + F.col("OPAnnualReimbursementAmt")).alias(
            "Avg_allocated_Amount_Per_Provider"))
    )
    joined = alloc.join(features.patient_block(m), "Provider", "left")
    return features.budget_utilisation(joined).select(
        "Provider", "Avg_allocated_Amount_Per_Provider", "Avg_Deductible_Amt_Paid_Per_Provider",
        "Avg_InscClaimAmtReimbursed_Per_Provider", "perc_allocated_used",
    )


def provider_cost_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Claims per patient and deviation of total reimbursement from the provider mean."""
    return _merged_features(spark, root, ["prv_avg_claim_cost_indicator", "prv_avg_claims_indicator"])


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Average reimbursement per claim and Alzheimer share of patients; zero divisors give 0."""
    f = features.ratio_features(provider_feature_frame(spark, root))
    return f.select("Provider", "avg_cost_per_claim", "perc_chronic_alz")


def claim_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Merged claims counted by provider and claim-start quarter (2008 is quarter 0)."""
    m = merged_claims_table(spark, root).withColumn("Quarter", cleaning.claim_quarter())
    return m.groupBy("Provider", "Quarter").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("InscClaimAmtReimbursed"), F.lit(0.0)).cast("double").alias("reimbursed"),
    )


def budget_utilisation_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Providers ranked by how far their budget use departs from the mean provider."""
    from claimguard.operators.ordering import with_rank

    f = provider_feature_frame(spark, root).filter(F.col("perc_allocated_used").isNotNull())
    cols = [
        "Provider", "TotalClaims", "Provider_Insurance_Claim_Reimbursement_Amt", "Provider_Total_Patients",
        "Avg_allocated_Amount_Per_Provider", "Avg_Deductible_Amt_Paid_Per_Provider",
        "Avg_InscClaimAmtReimbursed_Per_Provider", "perc_allocated_used",
    ]
    f = f.select(*cols)
    mean = f.select(F.avg("perc_allocated_used")).scalar()
    scored = f.withColumn("mean_utilisation", mean).withColumn(
        "distance", F.abs(F.col("perc_allocated_used") - F.col("mean_utilisation"))
    )
    return with_rank(scored, [F.col("distance").desc(), F.col("Provider").asc()], "rank_by_distance")


# ---------------------------------------------------- approximate summaries

def pooled_latest_claims(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Newest record per ClaimID of each raw claim table, both tables pooled."""
    keep = ["ClaimID", "received_at", *[c for c in cols if c not in ("ClaimID", "received_at")]]
    inp = cleaning.latest_version(read_raw(spark, root, "inpatient").select(*keep))
    outp = cleaning.latest_version(read_raw(spark, root, "outpatient").select(*keep))
    return inp.unionByName(outp)


def approx_patients_per_provider(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct patients (HyperLogLog++, mergeable across
    partitions, so a provider with a huge share of claims is summarised by
    many tasks) and the exact claim count per provider."""
    claims = pooled_latest_claims(spark, root, ["Provider", "BeneID"]).filter(F.col("Provider").isNotNull())
    return claims.groupBy("Provider").agg(
        F.approx_count_distinct("BeneID", rsd).cast("double").alias("approx_patients"),
        F.count(F.lit(1)).alias("exact_claims"),
    )


def approx_reimbursement_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amounts per
    provider from mergeable quantile sketches; rank error at most n / accuracy."""
    claims = pooled_latest_claims(spark, root, ["Provider", "InscClaimAmtReimbursed"]).filter(
        F.col("Provider").isNotNull() & F.col("InscClaimAmtReimbursed").isNotNull()
    )
    q = F.percentile_approx("InscClaimAmtReimbursed", [0.5, 0.9, 0.99], accuracy)
    agg = claims.groupBy("Provider").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("Provider", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in
                                          enumerate(["p50", "p90", "p99"])])

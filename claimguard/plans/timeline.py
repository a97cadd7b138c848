"""Jobs that follow claims through time and place: care during hospital stays,
episodes of care, totals as they were known, differences of deliveries, regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.functions.numeric import sum_or_zero
from claimguard.operators import history, stays
from claimguard.plans.claims import claims_with_patients_table, clean_inpatient_frame, clean_labels_frame, clean_outpatient_frame
from claimguard.sources.tables import read_raw

MONTHS = [*[f"2009-{m:02d}-01" for m in range(1, 13)], "2010-01-01"]


def claims_during_stay(spark: SparkSession, root: str) -> DataFrame:
    """Outpatient claims for days on which the patient lay in hospital elsewhere."""
    claims = clean_outpatient_frame(spark, root).select("ClaimID", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt", "InscClaimAmtReimbursed")
    found = stays.inside_stays(claims, clean_inpatient_frame(spark, root))
    return found.select("ClaimID", "stay_ClaimID", "BeneID", "Provider", "stay_Provider", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt",
                        "InscClaimAmtReimbursed")


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Hospital stays joined into episodes of care, with readmissions within 30 days."""
    return stays.care_episodes(clean_inpatient_frame(spark, root))


def _records(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """All versions of all claims, both kinds."""
    of = lambda table, kind: read_raw(spark, root, table).select(F.lit(kind).alias("kind"), *columns)
    return of("inpatient", "in").unionByName(of("outpatient", "out"))


def features_as_known(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """Claim totals of providers as they were known at the start of each month,
    so that a model for that month never learns from later corrections."""
    records = _records(spark, root, ["ClaimID", "received_at", "Provider", "BeneID", "InscClaimAmtReimbursed"])
    return history.totals_as_known(records, dates or MONTHS)


def delivery_differences(spark: SparkSession, root: str, before: tuple[str, str] = ("2008-07-01", "2009-07-01"),
                         after: tuple[str, str] = ("2009-01-01", "2010-01-01")) -> DataFrame:
    """Claims added, removed or changed between two deliveries of the claim
    tables, each of which holds what arrived in the year before it."""
    parts = [history.delivery_differences(read_raw(spark, root, table), before, after).select(F.lit(kind).alias("kind"), "*")
             for table, kind in (("inpatient", "in"), ("outpatient", "out"))]
    return parts[0].unionByName(parts[1])


def regional_costs(spark: SparkSession, root: str) -> DataFrame:
    """Claims, patients, providers and money by county, by state and in total.

    A patient lives in one county, so patients add up and are counted before the
    roll-up; only providers, who serve several, are counted anew at each level."""
    fraud = clean_labels_frame(spark, root).filter("PotentialFraud = 1").select("Provider", F.lit(True).alias("_fraud"))
    claims = claims_with_patients_table(spark, root).select("State", "County", "BeneID", "Provider", "InscClaimAmtReimbursed").join(fraud, "Provider", "left")
    by_patient = claims.groupBy("State", "County", "BeneID").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("InscClaimAmtReimbursed").alias("reimbursed"),
        F.sum(F.when(F.col("_fraud"), F.col("InscClaimAmtReimbursed"))).alias("fraud_reimbursed"))
    parts = by_patient.groupBy("State", "County").agg(
        F.sum("claims").alias("claims"), F.count("BeneID").alias("patients"), F.sum("reimbursed").alias("reimbursed"),
        F.sum("fraud_reimbursed").alias("fraud_reimbursed")).unionByName(claims.select("State", "County", "Provider").distinct(), allowMissingColumns=True)
    level = F.get(F.array(F.lit("county"), F.lit("state"), F.lit(None), F.lit("total")), F.grouping_id())
    return parts.rollup("State", "County").agg(
        level.alias("level"), F.sum("claims").alias("claims"), F.sum("patients").alias("patients"), F.count_distinct("Provider").alias("providers"),
        sum_or_zero("reimbursed").alias("reimbursed"), sum_or_zero("fraud_reimbursed").alias("fraud_reimbursed")).filter("claims > 0").select(
        "level", "State", "County", "claims", "patients", "providers", "reimbursed", "fraud_reimbursed")

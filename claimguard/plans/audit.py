"""Jobs that look at claims across providers: audit findings, physicians and
codes in plain language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from claimguard.functions.codes import normalize_code
from claimguard.operators.features import sum_or_zero
from claimguard.plans.claims import cached_table, clean_beneficiary_frame, combine_claims, merged_claims_table
from claimguard.schemas import DIAGNOSIS_SLOTS, PHYSICIAN_ROLES, PROCEDURE_SLOTS
from claimguard.sources.tables import read_raw

FINDING_COLUMNS = ["ClaimID", "finding", "kind", "Provider", "BeneID", "others"]


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Adds ``others``: the patient's stays at other providers that overlap.

    ``stays`` has whole days ``admitted`` <= ``discharged``. Stays that
    overlap one are those that begin before its end, less those that end by
    its begin. Both are running counts over the days, so a patient's stays are
    never paired.
    """
    days = F.array(F.struct(F.lit(0).alias("end"), F.col("admitted").alias("day")), F.struct(F.lit(1).alias("end"), F.col("discharged").alias("day")))
    events = stays.select("*", F.inline(days))

    def overlaps(*keys: str):
        by_day = Window.partitionBy(*keys).orderBy("day")
        begun = F.count_if(F.col("end") == 0).over(by_day.rangeBetween(Window.unboundedPreceding, -1))
        over = F.count_if(F.col("end") == 1).over(by_day.rangeBetween(Window.unboundedPreceding, 0))
        empty = F.count_if((F.col("end") == 1) & (F.col("admitted") == F.col("discharged"))).over(by_day.rangeBetween(0, 0))
        # A stay of no days has not begun before its end: those of that day count on neither side.
        return F.when(F.col("end") == 1, begun).otherwise(F.when(F.col("admitted") == F.col("discharged"), empty).otherwise(0) - over)

    counted = events.withColumn("others", overlaps("BeneID") - overlaps("BeneID", "Provider"))
    return counted.groupBy(*stays.columns).agg(F.sum("others").alias("others"))


def claim_audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """Claims that cannot be right or look billed twice: care in a month after
    the patient's death, hospital stays at two providers at once, and the same
    days billed again. Claims are cleaned once, without the columns that no finding needs."""
    columns = ["ClaimID", "kind", "Provider", "BeneID", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"]
    claims = cached_table(spark, "claim_days", root, ["inpatient", "outpatient"], lambda: combine_claims(spark, root, columns).select(columns))
    return cached_table(spark, "claim_audit_findings", root, ["inpatient", "outpatient", "beneficiary"],
                        lambda: audit_findings(claims, clean_beneficiary_frame(spark, root)))


def audit_findings(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """The findings of ``claim_audit_findings`` among clean claims and their clean patients."""
    deaths = patients.select("BeneID", "DOD").filter(F.col("DOD").isNotNull())
    late = (claims.join(deaths, "BeneID").filter(F.trunc("ClaimStartDt", "month") > F.trunc("DOD", "month"))
            .withColumns({"finding": F.lit("after_death"), "others": F.lit(0).cast("bigint")}))
    stays = claims.filter("kind = 'in' AND Provider IS NOT NULL AND BeneID IS NOT NULL AND AdmissionDt <= DischargeDt").select(
        "ClaimID", "kind", "Provider", "BeneID", F.unix_date("AdmissionDt").alias("admitted"), F.unix_date("DischargeDt").alias("discharged"))
    double = overlapping_stays(stays).filter("others > 0").withColumn("finding", F.lit("overlapping_stay"))
    same = ["kind", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt"]
    billed = claims.dropna(subset=same).select("ClaimID", *same)
    times = billed.groupBy(*same).agg((F.count("ClaimID") - 1).alias("others")).filter("others > 0")
    again = billed.join(times, same).withColumn("finding", F.lit("repeated_billing"))
    return late.select(FINDING_COLUMNS).unionByName(double.select(FINDING_COLUMNS)).unionByName(again.select(FINDING_COLUMNS))


def physician_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every physician across providers: claims, patients, money and how many
    of the providers are labelled fraudulent."""
    claims = merged_claims_table(spark, root)
    named = claims.select("Provider", "BeneID", "PotentialFraud", "InscClaimAmtReimbursed", "AttendingPhysician",
                          F.explode(F.array_distinct(F.array(*PHYSICIAN_ROLES))).alias("physician")).filter("physician IS NOT NULL")
    per_provider = named.groupBy("physician", "Provider").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("AttendingPhysician") == F.col("physician")).alias("attending_claims"),
        sum_or_zero("InscClaimAmtReimbursed").alias("reimbursed"), F.max("PotentialFraud").alias("fraud"))
    totals = per_provider.groupBy("physician").agg(
        F.sum("claims").alias("claims"), F.sum("attending_claims").alias("attending_claims"), F.count("Provider").alias("providers"),
        F.count_if(F.col("fraud") == 1).alias("fraud_providers"), F.sum("reimbursed").cast("double").alias("reimbursed"))
    patients = named.select("physician", "BeneID").distinct().groupBy("physician").agg(F.count("BeneID").alias("patients"))
    return totals.join(patients, "physician").select(
        "physician", "claims", "attending_claims", "providers", "patients", "fraud_providers", "reimbursed")


def translate_claim_codes(spark: SparkSession, root: str) -> DataFrame:
    """The diagnosis and procedure codes of merged claims with all their
    descriptions in the code catalogues."""
    claims = merged_claims_table(spark, root)
    slots = [F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("slot"), normalize_code(c).alias("code"))
             for kind, columns in (("diagnosis", DIAGNOSIS_SLOTS), ("procedure", PROCEDURE_SLOTS)) for i, c in enumerate(columns, 1)]
    found = claims.select("ClaimID", F.inline(F.filter(F.array(*slots), lambda s: s.code != "")))
    entries = [read_raw(spark, root, f"{kind}_catalog").select(
        F.lit(kind).alias("kind"), normalize_code(f"{kind}_code").alias("code"), "long_description") for kind in ("diagnosis", "procedure")]
    known = entries[0].unionByName(entries[1]).groupBy("kind", "code").agg(F.sort_array(F.collect_set("long_description")).alias("descriptions"))
    return found.join(known, ["kind", "code"], "left").select(
        "ClaimID", "kind", "slot", "code", F.coalesce("descriptions", F.array().cast("array<string>")).alias("descriptions"))

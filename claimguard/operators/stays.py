"""Hospital stays in time: claims that fall inside them, and episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from claimguard.functions.numeric import sum_or_zero


def inside_stays(claims: DataFrame, stays: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Pairs of a claim and a stay of the same patient at another provider, where
    the claim begins after the day of admission and ends before that of discharge.

    An interval join by equal keys: a stay is listed in every block of
    ``bucket_days`` that it touches, and a claim meets only the stays of the block
    that it begins in, so a patient with very many claims is dealt out over
    blocks. Missing days, patients or providers match nothing.
    """
    block = lambda day: F.floor(F.unix_date(day) / bucket_days)
    listed = (stays.filter(F.datediff("DischargeDt", "AdmissionDt") > 1)
              .select("BeneID", F.col("ClaimID").alias("stay_ClaimID"), F.col("Provider").alias("stay_Provider"), "AdmissionDt", "DischargeDt",
                      F.explode(F.sequence(block("AdmissionDt"), block("DischargeDt"))).alias("_block")))
    inside = ((F.col("Provider") != F.col("stay_Provider")) & (F.col("AdmissionDt") < F.col("ClaimStartDt"))
              & (F.col("ClaimStartDt") <= F.col("ClaimEndDt")) & (F.col("ClaimEndDt") < F.col("DischargeDt")))
    return claims.withColumn("_block", block("ClaimStartDt")).join(listed, ["BeneID", "_block"]).filter(inside).drop("_block")


def care_episodes(stays: DataFrame, gap_days: int = 30) -> DataFrame:
    """Episodes of care: stays of a patient that overlap or begin at most
    ``gap_days`` after the discharge of an earlier one, directly or through others.

    The islands are found on one row for each patient and day of admission, with
    the latest discharge so far carried along, so a short stay inside a long one
    ends nothing. ``readmissions`` are the days of admission, the first excepted,
    after everyone admitted before had left. Stays without both days, or with
    the days out of order, are no stays.
    """
    usable = stays.filter(F.col("AdmissionDt") <= F.col("DischargeDt"))
    days = usable.groupBy("BeneID", "AdmissionDt").agg(F.max("DischargeDt").alias("left"))
    earlier = Window.partitionBy("BeneID").orderBy("AdmissionDt").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("BeneID").orderBy("AdmissionDt").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.datediff("AdmissionDt", F.max("left").over(earlier))
    starts = days.select("*", gap.alias("gap")).select(
        "BeneID", "AdmissionDt", F.max(F.when(F.col("gap").isNull() | (F.col("gap") > gap_days), F.col("AdmissionDt"))).over(upto).alias("episode_start"),
        ((F.col("gap") > 0) & (F.col("gap") <= gap_days)).alias("again"))
    by_provider = usable.groupBy("BeneID", "AdmissionDt", "Provider").agg(
        F.max("DischargeDt").alias("left"), F.count(F.lit(1)).alias("stays"), F.sum("InscClaimAmtReimbursed").alias("reimbursed"))
    return by_provider.join(starts, ["BeneID", "AdmissionDt"]).groupBy("BeneID", "episode_start").agg(
        F.max("left").alias("episode_end"), F.sum("stays").alias("stays"), F.count_distinct("Provider").alias("providers"),
        F.count_distinct(F.when(F.col("again"), F.col("AdmissionDt"))).alias("readmissions"), sum_or_zero("reimbursed").alias("reimbursed"))

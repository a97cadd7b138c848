"""Known answers on hand-sized tables."""

from __future__ import annotations

import math

import pytest

from claimguard.operators import cleaning, features, merging

from golden import tables


@pytest.fixture(scope="module")
def merged(spark):
    t = tables(spark)
    return merging.merge_claims(
        cleaning.clean_inpatient(t["inpatient"]), cleaning.clean_outpatient(t["outpatient"]),
        cleaning.clean_beneficiary(t["beneficiary"]), cleaning.clean_labels(t["provider_labels"]),
    )


def test_beneficiary_age_and_alive(spark):
    b = {r.BeneID: r for r in cleaning.clean_beneficiary(tables(spark)["beneficiary"]).collect()}
    assert (b["B1"].Bene_Age, b["B1"].Bene_Alive) == (66, 1)
    assert (b["B2"].Bene_Age, b["B2"].Bene_Alive) == (73, 1)
    assert (b["B3"].Bene_Age, b["B3"].Bene_Alive) == (59, 0)
    assert b["B1"].ChronicCond_Alzheimer == 1 and b["B2"].ChronicCond_Alzheimer == 0


def test_merged_claims(merged):
    ids = sorted(r.ClaimID for r in merged.collect())
    assert ids == ["K1", "K3", "K4", "K5", "K6"]
    k1 = merged.filter("ClaimID = 'K1'").first()
    assert (k1.kind, k1.ClaimDuration, k1.HospitalDuration) == ("in", 6, 6)
    k5 = merged.filter("ClaimID = 'K5'").first()
    assert k5.ClaimStartDt is None and k5.ClaimDuration is None


def test_provider_features(merged):
    f = {r.Provider: r for r in features.provider_features(merged).collect()}
    assert sorted(f) == ["PRV00001", "PRV00002", "PRV00003"]
    p1, p2, p3 = f["PRV00001"], f["PRV00002"], f["PRV00003"]
    assert (p1.TotalClaims, p2.TotalClaims, p3.TotalClaims) == (3, 1, 1)
    assert (p1.Provider_Total_Patients, p2.Provider_Total_Patients) == (2, 1)
    assert p1.Provider_Insurance_Claim_Reimbursement_Amt == 26100
    assert (p1.Bene_Age_Sum, p2.Bene_Age_Sum, p3.Bene_Age_Sum) == (205, 73, 59)
    assert (p1.Provider_Total_ChronicCond_Alzheimer_Patients, p2.Provider_Total_ChronicCond_Alzheimer_Patients) == (2, 0)
    assert p1.ClaimDuration_sum == 8 and math.isclose(p1.ClaimDuration_mean, 8 / 3)
    assert math.isclose(p1.ClaimDuration_std, 3.0550504633, rel_tol=1e-9)
    assert (p2.ClaimDuration_sum, p2.ClaimDuration_mean, p2.ClaimDuration_std) == (0, None, None)
    assert (p3.ClaimDuration_sum, p3.ClaimDuration_mean, p3.ClaimDuration_std) == (0, 0, None)
    assert (p1.Prv_Physician_Count, p2.Prv_Physician_Count, p3.Prv_Physician_Count) == (3, 1, 1)
    assert (p1.OperatingPhysician_Most_Frequent, p3.OperatingPhysician_Most_Frequent) == ("0", "PHY3")
    assert math.isclose(p1.Avg_allocated_Amount_Per_Provider, 24073.333333333, rel_tol=1e-9)
    assert math.isclose(p1.Avg_Deductible_Amt_Paid_Per_Provider, 715.333333333, rel_tol=1e-9)
    assert math.isclose(p1.Avg_InscClaimAmtReimbursed_Per_Provider, 17406.666666667, rel_tol=1e-9)
    assert math.isclose(p1.perc_allocated_used, 0.714587, rel_tol=1e-5)
    assert p2.perc_allocated_used == 1.0 and p3.perc_allocated_used is None
    assert p1.PotentialFraud == 1 and p2.PotentialFraud == 0


def test_claim_quarter(merged):
    from pyspark.sql import functions as F

    q = {r.ClaimID: r.Q for r in merged.select("ClaimID", cleaning.claim_quarter().alias("Q")).collect()}
    assert (q["K1"], q["K3"], q["K6"]) == (2, 0, None)
    assert merged.select(F.count("*")).first()[0] == 5


def test_combine_claims_full_match_equals_union(spark):
    t = tables(spark)
    inp, outp = cleaning.clean_inpatient(t["inpatient"]), cleaning.clean_outpatient(t["outpatient"])
    a = sorted(map(tuple, merging.combine_claims(inp, outp, disjoint=False).collect()))
    b = sorted(map(tuple, merging.combine_claims(inp, outp, disjoint=True).collect()))
    assert a == b and len(a) == 7


def test_results_do_not_depend_on_partitioning(spark, merged):
    one = sorted(map(tuple, features.provider_features(merged.repartition(1)).collect()))
    many = sorted(map(tuple, features.provider_features(merged.repartition(7, "BeneID")).collect()))
    assert one == many

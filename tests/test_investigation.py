"""Case files and score history over an ordinary data folder, and running totals against all records at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimguard.operators import history
from claimguard.operators.quality import validate_provider_ids
from claimguard.plans import investigation, modeling, streaming_jobs
from compare import assert_same


def test_case_files(spark, sf001, tmp_path):
    got = {r.Provider: r for r in investigation.investigation_files(spark, sf001, str(tmp_path / "cases")).collect()}
    scored = {r.Provider: r.Fraud_Probability for r in modeling.score_unlabelled_providers(spark, sf001).collect()}
    assert {p: r.Fraud_Probability for p, r in got.items()} == scored
    for p, r in got.items():
        files = [f for f in os.listdir(tmp_path / "cases" / f"Provider={p}") if f.startswith("part-")]
        assert len(files) == 1 and len((tmp_path / "cases" / f"Provider={p}" / files[0]).read_text().splitlines()) == 1
        assert len(r.reasons) == 3 and abs(r.reasons[0].contribution) >= abs(r.reasons[2].contribution)
        keys = [(f.ClaimID, f.finding) for f in r.findings]
        assert keys == sorted(set(keys)) and r.finding_claims == len({c for c, _ in keys})
        assert r.finding_amount == sum({f.ClaimID: f.amount or 0.0 for f in r.findings}.values())
    assert any(r.findings for r in got.values())


def test_case_without_findings_stays(spark):
    scores = spark.createDataFrame([("P1", 0.5), ("P2", 0.1)], "Provider string, Fraud_Probability double")
    reasons = spark.createDataFrame([("P1", [("x", -1.0)])], "Provider string, reasons array<struct<feature:string,contribution:double>>")
    findings = spark.createDataFrame([("P1", "c", "b", 2.0), ("P1", "c", "a", 2.0), ("P1", "d", "a", None)], "Provider string, ClaimID string, finding string, amount double")
    got = {r.Provider: ([tuple(f) for f in r.findings], r.finding_claims, r.finding_amount) for r in investigation.case_files(scores, reasons, findings).collect()}
    assert got == {"P1": ([("c", "a", 2.0), ("c", "b", 2.0), ("d", "a", None)], 2, 2.0), "P2": ([], 0, 0.0)}


def test_one_table_of_versions_serves_every_date(spark):
    """Made-up records: a correction, a record that came twice, and a claim that arrives late."""
    rows = [("C1", "2009-01-05", 1), ("C1", "2009-05-05", 2), ("C2", "2009-02-01", 3), ("C2", "2009-02-01", 3), ("C3", "2009-07-01", 4)]
    records = spark.createDataFrame(rows, "ClaimID string, at string, v int").select("ClaimID", "v", F.concat("at", F.lit(" 00:00:00 UTC")).cast("timestamp").alias("received_at"))
    versions = history.with_replacement(records)
    at = lambda date: sorted((r.ClaimID, r.v) for r in history.known_at(versions, date).collect())
    assert at("2009-02-01") == [("C1", 1)] and at("2009-05-05") == [("C1", 1), ("C2", 3)]
    assert at("2009-05-06") == [("C1", 2), ("C2", 3)] and at("2010-01-01") == [("C1", 2), ("C2", 3), ("C3", 4)]


def test_history_ends_with_the_hold_out_predictions(spark, sf001):
    got = investigation.score_history(spark, sf001, ["2009-07-01"]).collect()
    last = max(r.as_of for r in got)
    now = {r.Provider: r.Fraud_Probability for r in got if r.as_of == last}
    want = {r.Provider: r.probability for r in modeling.train_classifier(spark, sf001).collect()}
    assert now.keys() == want.keys() and all(abs(now[p] - want[p]) < 1e-9 for p in want)
    claims = {(str(r.as_of), r.Provider): r.TotalClaims for r in got}
    assert any(claims[d, p] < claims[str(last), p] for d, p in claims if d == "2009-07-01")


TOTALS = """
WITH newest AS (
  SELECT * FROM (SELECT 'in' AS kind, ClaimID, Provider, InscClaimAmtReimbursed, received_at FROM inpatient
                 UNION ALL SELECT 'out', ClaimID, Provider, InscClaimAmtReimbursed, received_at FROM outpatient)
  QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
SELECT Provider, count(*) AS claims, count(*) FILTER (WHERE kind = 'in') AS inpatient_claims,
       coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed, max(received_at) AS last_received_at
FROM newest WHERE Provider IS NOT NULL GROUP BY Provider
"""


def test_streaming_totals_match_all_records(spark, sf001):
    assert_same(streaming_jobs.streaming_provider_totals(spark, sf001), sf001, TOTALS)


def test_ids_end_with_their_digits(spark):
    # Made up: line separators that are neither digits nor plain space.
    ids = spark.createDataFrame([("PRV12345",), ("PRV12345 ",), ("PRV12345\u0085",), (" prv12345\t",)], "Provider string")
    assert {r.raw_id: r.valid for r in validate_provider_ids(ids).collect()} == {
        "PRV12345": True, "PRV12345 ": False, "PRV12345\u0085": False, " prv12345\t": True}
    assert ids.filter(F.lit(False)).transform(validate_provider_ids).count() == 0

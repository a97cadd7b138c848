-- uses stages
, claims AS (
  SELECT 'in' AS kind, ClaimID, Provider, BeneID, ClaimStartDt, ClaimEndDt, AdmissionDt, DischargeDt FROM clean_inpatient
  UNION ALL SELECT 'out', ClaimID, Provider, BeneID, ClaimStartDt, ClaimEndDt, NULL, NULL FROM clean_outpatient)
SELECT ClaimID, 'after_death' AS finding, kind, Provider, BeneID, CAST(0 AS BIGINT) AS others
FROM claims JOIN clean_beneficiary USING (BeneID) WHERE date_trunc('month', ClaimStartDt) > date_trunc('month', DOD)
UNION ALL
SELECT a.ClaimID, 'overlapping_stay', a.kind, a.Provider, a.BeneID, count(*)
FROM claims a JOIN claims b ON a.BeneID = b.BeneID AND a.Provider <> b.Provider
  AND a.AdmissionDt < b.DischargeDt AND b.AdmissionDt < a.DischargeDt
  AND a.AdmissionDt <= a.DischargeDt AND b.AdmissionDt <= b.DischargeDt
GROUP BY ALL
UNION ALL
SELECT a.ClaimID, 'repeated_billing', a.kind, a.Provider, a.BeneID, count(*)
FROM claims a JOIN claims b ON a.kind = b.kind AND a.BeneID = b.BeneID AND a.Provider = b.Provider
  AND a.ClaimStartDt = b.ClaimStartDt AND a.ClaimEndDt = b.ClaimEndDt AND a.ClaimID <> b.ClaimID
GROUP BY ALL

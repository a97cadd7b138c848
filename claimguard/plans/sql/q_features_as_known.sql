WITH records AS (
  SELECT 'in' AS kind, ClaimID, received_at, Provider, BeneID, InscClaimAmtReimbursed FROM inpatient
  UNION ALL SELECT 'out', ClaimID, received_at, Provider, BeneID, InscClaimAmtReimbursed FROM outpatient)
, months AS (SELECT unnest(generate_series(DATE '2009-01-01', DATE '2010-01-01', INTERVAL 1 MONTH))::DATE AS as_of)
, known AS (
  SELECT * FROM months JOIN records ON received_at < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, kind, ClaimID ORDER BY received_at DESC) = 1)
SELECT as_of, Provider, count(*) AS claims, count(*) FILTER (WHERE kind = 'in') AS inpatient_claims, count(DISTINCT BeneID) AS patients,
       coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed
FROM known WHERE Provider IS NOT NULL GROUP BY as_of, Provider

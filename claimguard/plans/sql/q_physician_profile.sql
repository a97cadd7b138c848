-- uses stages
SELECT physician, count(*) AS claims, count(*) FILTER (AttendingPhysician = physician) AS attending_claims,
  count(DISTINCT Provider) AS providers, count(DISTINCT BeneID) AS patients,
  count(DISTINCT Provider) FILTER (PotentialFraud = 1) AS fraud_providers,
  CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS DOUBLE) AS reimbursed
FROM (SELECT *, unnest(list_distinct([AttendingPhysician, OperatingPhysician, OtherPhysician])) AS physician FROM merged)
WHERE physician IS NOT NULL GROUP BY physician

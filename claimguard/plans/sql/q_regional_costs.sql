-- uses stages
, claims AS (
  SELECT ClaimID, Provider, BeneID, InscClaimAmtReimbursed FROM clean_inpatient
  UNION ALL SELECT ClaimID, Provider, BeneID, InscClaimAmtReimbursed FROM clean_outpatient)
SELECT CASE grouping_id(State, County) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'total' END AS level, State, County,
       count(*) AS claims, count(DISTINCT BeneID) AS patients, count(DISTINCT c.Provider) AS providers,
       coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed,
       coalesce(sum(InscClaimAmtReimbursed) FILTER (WHERE PotentialFraud = 1), 0) AS fraud_reimbursed
FROM claims c JOIN clean_beneficiary USING (BeneID) LEFT JOIN clean_labels l ON l.Provider = c.Provider
GROUP BY ROLLUP (State, County)

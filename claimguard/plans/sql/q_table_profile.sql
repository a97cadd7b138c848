-- uses stages
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(59 AS BIGINT) AS columns,
  CAST(count(DISTINCT Provider) AS BIGINT) AS providers, CAST(count(DISTINCT ClaimID) AS BIGINT) AS claims,
  CAST(count(DISTINCT BeneID) AS BIGINT) AS patients, CAST(count(*) FILTER (WHERE kind = 'in') AS BIGINT) AS inpatient_claims,
  CAST(count(*) FILTER (WHERE PotentialFraud = 1) AS BIGINT) AS fraud_claims,
  CAST(count(*) FILTER (WHERE PotentialFraud IS NULL) AS BIGINT) AS unlabelled_claims FROM merged

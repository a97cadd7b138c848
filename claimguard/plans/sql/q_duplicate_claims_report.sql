SELECT 'inpatient' AS "table", CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS claims,
  CAST(sum(n) - sum(v) AS BIGINT) AS exact_copies, CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS corrected_claims,
  CAST(count(*) FILTER (WHERE v > 1 AND first_amt IS DISTINCT FROM last_amt) AS BIGINT) AS changed_amount_claims
FROM (SELECT ClaimID, count(*) AS n, count(DISTINCT received_at) AS v,
             first(InscClaimAmtReimbursed ORDER BY received_at ASC) AS first_amt,
             first(InscClaimAmtReimbursed ORDER BY received_at DESC) AS last_amt
      FROM inpatient GROUP BY ClaimID)
UNION ALL
SELECT 'outpatient' AS "table", CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS claims,
  CAST(sum(n) - sum(v) AS BIGINT) AS exact_copies, CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS corrected_claims,
  CAST(count(*) FILTER (WHERE v > 1 AND first_amt IS DISTINCT FROM last_amt) AS BIGINT) AS changed_amount_claims
FROM (SELECT ClaimID, count(*) AS n, count(DISTINCT received_at) AS v,
             first(InscClaimAmtReimbursed ORDER BY received_at ASC) AS first_amt,
             first(InscClaimAmtReimbursed ORDER BY received_at DESC) AS last_amt
      FROM outpatient GROUP BY ClaimID)

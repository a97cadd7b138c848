-- uses stages
SELECT Provider,
  CAST(CASE WHEN year(ClaimStartDt) = 2009 THEN quarter(ClaimStartDt) WHEN year(ClaimStartDt) = 2008 THEN 0 END AS INTEGER) AS Quarter,
  CAST(count(*) AS BIGINT) AS claims, CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS DOUBLE) AS reimbursed
FROM merged GROUP BY ALL

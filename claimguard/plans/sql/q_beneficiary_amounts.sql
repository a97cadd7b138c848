-- uses stages
SELECT BeneID, CAST(max(IPAnnualReimbursementAmt + OPAnnualReimbursementAmt) AS DOUBLE) AS AllocatedAmount,
  CAST(coalesce(sum(DeductibleAmtPaid), 0) AS DOUBLE) AS bene_DeductibleAmtPaid,
  CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS DOUBLE) AS bene_InscClaimAmtReimbursed
FROM merged GROUP BY BeneID

-- uses stages
SELECT Provider, TotalClaims, Provider_Insurance_Claim_Reimbursement_Amt, Provider_Total_Patients,
  Avg_allocated_Amount_Per_Provider, Avg_Deductible_Amt_Paid_Per_Provider, Avg_InscClaimAmtReimbursed_Per_Provider,
  perc_allocated_used, mean_utilisation, distance,
  CAST(row_number() OVER (ORDER BY distance DESC, Provider ASC) AS BIGINT) AS rank_by_distance
FROM (SELECT *, avg(perc_allocated_used) OVER () AS mean_utilisation,
             abs(perc_allocated_used - avg(perc_allocated_used) OVER ()) AS distance
      FROM provider_features WHERE perc_allocated_used IS NOT NULL)

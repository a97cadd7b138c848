-- uses stages
SELECT Provider,
  CASE WHEN TotalClaims = 0 THEN 0.0 ELSE Provider_Insurance_Claim_Reimbursement_Amt / TotalClaims END AS avg_cost_per_claim,
  CASE WHEN Provider_Total_Patients = 0 THEN 0.0 ELSE CAST(Provider_Total_ChronicCond_Alzheimer_Patients AS DOUBLE) / Provider_Total_Patients END AS perc_chronic_alz
FROM provider_features

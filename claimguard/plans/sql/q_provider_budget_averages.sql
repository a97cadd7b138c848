-- uses stages
SELECT Provider, Avg_allocated_Amount_Per_Provider, Avg_Deductible_Amt_Paid_Per_Provider, Avg_InscClaimAmtReimbursed_Per_Provider, perc_allocated_used FROM provider_features

-- uses stages
SELECT Provider, ClaimDuration_sum, ClaimDuration_mean, ClaimDuration_std, ClaimDuration_max, ClaimDuration_min, HospitalDuration_sum, HospitalDuration_mean, HospitalDuration_std, HospitalDuration_max, HospitalDuration_min, DeductibleAmtPaid_sum, DeductibleAmtPaid_mean, DeductibleAmtPaid_std, DeductibleAmtPaid_max, DeductibleAmtPaid_min FROM provider_features

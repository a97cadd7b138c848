-- uses stages
SELECT Provider, prv_avg_claim_cost_indicator, prv_avg_claims_indicator FROM provider_features

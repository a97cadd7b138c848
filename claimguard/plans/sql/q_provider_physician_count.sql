-- uses stages
SELECT Provider, Prv_Physician_Count FROM provider_features

-- uses stages
SELECT * FROM provider_features

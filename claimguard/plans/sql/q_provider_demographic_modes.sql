-- uses stages
SELECT Provider, Race_mode, State_mode, County_mode FROM provider_features

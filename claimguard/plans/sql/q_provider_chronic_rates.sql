-- uses stages
SELECT Provider, ChronicCond_Alzheimer_sum, ChronicCond_Alzheimer_mean, ChronicCond_Heartfailure_sum, ChronicCond_Heartfailure_mean, ChronicCond_KidneyDisease_sum, ChronicCond_KidneyDisease_mean, ChronicCond_Cancer_sum, ChronicCond_Cancer_mean, ChronicCond_ObstrPulmonary_sum, ChronicCond_ObstrPulmonary_mean, ChronicCond_Depression_sum, ChronicCond_Depression_mean, ChronicCond_Diabetes_sum, ChronicCond_Diabetes_mean, ChronicCond_IschemicHeart_sum, ChronicCond_IschemicHeart_mean, ChronicCond_Osteoporasis_sum, ChronicCond_Osteoporasis_mean, ChronicCond_rheumatoidarthritis_sum, ChronicCond_rheumatoidarthritis_mean, ChronicCond_stroke_sum, ChronicCond_stroke_mean FROM provider_features
